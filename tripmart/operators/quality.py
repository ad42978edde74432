"""Data-quality checks. Each check returns its violations as a DataFrame.

``run_checks`` turns a list of checks into one report with a failure count and
status per check. All counts are aggregates computed by Spark; only the small
report (one row per check) is ever brought to the driver, to decide whether an
error-severity check failed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their count."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).count()
              .where(F.col("count") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, every column kept."""
    return df.where(F.col(column).isNull())


def check_relationship(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``parent.field`` (an anti join)."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return (df.where(F.col(column).isNotNull())
              .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with how many rows hold each."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
              .groupBy(column).count())


@dataclass(frozen=True)
class Check:
    """One declared test: which relation and column, which test, which severity."""

    table_name: str
    column_name: str
    check_name: str   # unique | not_null | accepted_values | relationships
    severity: str     # warn | error
    relation: DataFrame
    values: tuple = ()
    parent: DataFrame | None = None
    parent_field: str | None = None

    def failures(self) -> DataFrame:
        """One-row frame holding the failure count of this check."""
        c = self.column_name
        if self.check_name == "unique":
            bad = check_unique(self.relation, c)
        elif self.check_name == "not_null":
            bad = check_not_null(self.relation.select(c), c)
        elif self.check_name == "accepted_values":
            bad = check_accepted_values(self.relation.select(c), c, self.values)
        elif self.check_name == "relationships":
            bad = check_relationship(self.relation.select(c), c, self.parent, self.parent_field)
        else:
            raise ValueError(f"unknown check {self.check_name}")
        return bad.agg(F.count(F.lit(1)).cast("long").alias("failures"))


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


class CheckFailed(RuntimeError):
    """Raised when an error-severity check has failures."""

    def __init__(self, report: list):
        self.report = report
        failed = [f"{r.table_name}.{r.column_name} {r.check_name}" for r in report if r.status == "fail"]
        super().__init__("error-severity checks failed: " + ", ".join(failed))


def run_checks(checks: Iterable[Check]) -> DataFrame:
    """Report (table_name, column_name, check_name, severity, failures, status).

    status is 'pass' with no failures, else 'warn' or 'fail' by severity.
    """
    parts = []
    for chk in checks:
        parts.append(chk.failures().select(
            F.lit(chk.table_name).alias("table_name"),
            F.lit(chk.column_name).alias("column_name"),
            F.lit(chk.check_name).alias("check_name"),
            F.lit(chk.severity).alias("severity"),
            F.col("failures"),
            F.when(F.col("failures") == 0, "pass")
             .when(F.lit(chk.severity) == "error", "fail")
             .otherwise("warn").alias("status"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce(report: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Fail when the report holds a failed error-severity check.

    The report is small (one row per check); it is materialised once so the
    returned frame does not re-run the checks.
    """
    rows = report.collect()
    if any(r.status == "fail" for r in rows):
        raise CheckFailed(rows)
    session = spark or report.sparkSession
    return session.createDataFrame(rows, REPORT_SCHEMA)
