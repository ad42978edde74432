"""Python form of the base id, for users who call it as a UDF.

Pipelines use the native ``base_id`` column function; this Arrow-batched
pandas UDF exists for code that registers Python functions, and gives the
same answers.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _one(base: object) -> str | None:
    if base is None or not isinstance(base, str):
        return None
    rest = base[1:]
    if not rest or not all("0" <= ch <= "9" for ch in rest):
        return None
    n = int(rest)
    if n >= 1 << 63:
        return None
    return ("s/" if n % 7 == 0 else "e/") + format(n, "03x")


@F.pandas_udf(T.StringType())
def base_id_udf(bases: pd.Series) -> pd.Series:
    """Vectorised base id: one call per Arrow batch."""
    return bases.map(_one, na_action="ignore").astype(object).where(bases.notna(), None)
