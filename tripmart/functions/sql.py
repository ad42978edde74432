"""SQL functions for users who write queries instead of DataFrame code.

``register_functions`` defines session SQL functions with the same meaning as
the column functions, e.g. ``SELECT payment_type_description(payment_type)``.
They are SQL-bodied functions, so Catalyst inlines them and they run in the
JVM like any built-in expression.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripmart.functions.scalar import PAYMENT_LABELS, PAYMENT_OTHER


def _payment_sql() -> str:
    whens = " ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_LABELS.items())
    return f"CASE try_cast(code AS DECIMAL(38,0)) {whens} ELSE '{PAYMENT_OTHER}' END"


FUNCTIONS = {
    "payment_type_description": (
        "code STRING", "STRING", _payment_sql()),
    "shared_ride_description": (
        "flag STRING", "STRING",
        "CASE WHEN try_cast(flag AS DECIMAL(38,0)) = 1 THEN 'Shared' ELSE 'Non-Shared' END"),
    "payment_code": (
        "code STRING", "BIGINT",
        "coalesce(CAST(try_cast(code AS DECIMAL(38,0)) AS BIGINT), 0)"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}"
        )
    return list(FUNCTIONS)
