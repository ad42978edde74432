"""Scalar column functions of the trip models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for NULL inside a surrogate key.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# Payment type codes and their labels; any other code, NULL included, is 'EMPTY'.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_OTHER = "EMPTY"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(c: Column | str) -> Column:
    """Print a wall-clock timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``.

    Works on ``timestamp_ntz`` without going through the session time zone, so
    a wall-clock time that does not exist in the session zone (a daylight-saving
    gap) keeps its digits.
    """
    c = _col(c).cast(T.TimestampNTZType())
    whole = F.substring(c.cast("string"), 1, 19)
    millis = (F.floor(F.extract(F.lit("SECOND"), c) * 1000) % 1000).cast("int")
    return F.concat(whole, F.lit("."), F.lpad(millis.cast("string"), 3, "0"))


def _key_text(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        text = timestamp_text(c)
    elif isinstance(data_type, T.DateType):
        text = c.cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_KEY_TEXT))


def surrogate_key(*cols: tuple[Column | str, T.DataType]) -> Column:
    """Lower-case hex MD5 of the fields' text joined by ``-``.

    Each argument is ``(column, data_type)``; timestamps print with
    milliseconds and a NULL prints as a fixed placeholder.
    """
    parts = [_key_text(_col(c), t) for c, t in cols]
    return F.md5(F.concat_ws("-", *parts))


def to_int(c: Column | str) -> Column:
    """Integer cast that rounds half away from zero instead of truncating."""
    return _col(c).cast(T.DecimalType(38, 0)).cast(T.LongType())


def to_numeric(c: Column | str, scale: int = 0) -> Column:
    """Cast to ``decimal(38, scale)``; scale 0 rounds money to whole units."""
    return _col(c).cast(T.DecimalType(38, scale))


def to_wall_clock(c: Column | str) -> Column:
    """Cast to a wall-clock timestamp (``timestamp_ntz``)."""
    return _col(c).cast(T.TimestampNTZType())


def payment_code(c: Column | str) -> Column:
    """Payment type as an integer code; NULL and unreadable values become 0."""
    c = _col(c)
    return F.coalesce(c.try_cast(T.DecimalType(38, 0)).cast(T.LongType()), F.lit(0).cast("long"))


def payment_description(c: Column | str) -> Column:
    """Label of a payment code; codes outside 1..6 and NULL give 'EMPTY'."""
    code = _col(c).try_cast(T.DecimalType(38, 0))
    expr = None
    for value, label in PAYMENT_LABELS.items():
        expr = (F.when(code == value, label) if expr is None else expr.when(code == value, label))
    return expr.otherwise(PAYMENT_OTHER)


def shared_ride_description(c: Column | str) -> Column:
    """'Shared' when the flag reads as a number rounding to 1, else 'Non-Shared'."""
    code = _col(c).try_cast(T.DecimalType(38, 0))
    return F.when(code == 1, "Shared").otherwise("Non-Shared")


def green_service_zone(c: Column | str) -> Column:
    """Replace the literal text 'Boro' with 'Green' (case-sensitive)."""
    return F.replace(_col(c), F.lit("Boro"), F.lit("Green"))


def month_start(c: Column | str) -> Column:
    """First instant of the wall-clock timestamp's calendar month."""
    return F.trunc(_col(c).cast(T.DateType()), "MM").cast(T.TimestampNTZType())


def base_id(c: Column | str) -> Column:
    """Base id from a dispatching base number such as ``B02884``.

    Drops the first character; if the rest is ASCII digits with value ``n``,
    returns ``s/`` (n divisible by 7) or ``e/``, then ``n`` in lower-case hex
    with at least three digits. NULL, empty or non-digit rests (and values
    beyond 64 bits) give NULL.
    """
    rest = F.substring(_col(c), 2, 1 << 30)
    n = rest.try_cast(T.LongType())
    valid = rest.rlike("^[0-9]+$") & n.isNotNull()
    prefix = F.when(n % 7 == 0, F.lit("s/")).otherwise(F.lit("e/"))
    return F.when(valid, F.format_string("%s%03x", prefix, n))
