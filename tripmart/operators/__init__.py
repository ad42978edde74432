"""DataFrame building blocks: each takes and returns DataFrames."""

from tripmart.operators.transforms import (
    common_columns,
    dedupe,
    drop_null_keys,
    known_zones,
    limit_rows,
    normalize_timestamps,
    tag_service,
    union_trips,
    with_zone,
)
from tripmart.operators.quality import (
    Check,
    check_accepted_values,
    check_not_null,
    check_relationship,
    check_unique,
    run_checks,
)

__all__ = [
    "Check",
    "check_accepted_values",
    "check_not_null",
    "check_relationship",
    "check_unique",
    "common_columns",
    "dedupe",
    "drop_null_keys",
    "known_zones",
    "limit_rows",
    "normalize_timestamps",
    "run_checks",
    "tag_service",
    "union_trips",
    "with_zone",
]
