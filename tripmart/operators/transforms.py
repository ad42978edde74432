"""Row and column transformations shared by the trip models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows whose key columns are NULL."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond)


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Keep one row per key: the first row by ``order_by``.

    Column names order ascending with NULLs last; column expressions order as
    they say themselves, e.g. ``F.col("batch").desc()``.

    Written as ``row_number() ... = 1`` so Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task already keeps one
    row per key, so a key repeated millions of times (a file delivered twice,
    a hot base) ships one row per task instead of all of its copies.
    Without ``order_by`` every non-key column orders the rows, which makes the
    survivor repeatable whatever the input order or partitioning.
    """
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    if not order:
        order = [F.lit(1)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def known_zones(zones: DataFrame, borough: str = "borough") -> DataFrame:
    """Zones whose borough is known: not 'Unknown' and not NULL ('N/A' is known)."""
    return zones.where(F.col(borough) != F.lit("Unknown"))


def with_zone(trips: DataFrame, zones: DataFrame, end: str) -> DataFrame:
    """Inner-join the zone dimension on ``{end}_locationid``.

    Adds ``{end}_borough`` and ``{end}_zone``; trips whose id is NULL or has no
    matching zone drop out. ``zones`` has columns locationid, borough, zone.
    Spark broadcasts it while it is within ``spark.sql.autoBroadcastJoinThreshold``,
    so the trips don't shuffle for it.
    """
    side = zones.select(
        F.col("locationid").alias(f"__{end}_id"),
        F.col("borough").alias(f"{end}_borough"),
        F.col("zone").alias(f"{end}_zone"),
    )
    joined = trips.join(side, F.col(f"{end}_locationid") == F.col(f"__{end}_id"), "inner")
    return joined.drop(f"__{end}_id")


def normalize_timestamps(df: DataFrame) -> DataFrame:
    """Rename ``lpep_``/``tpep_`` pickup and drop-off columns to plain names."""
    renames = {}
    for c in df.columns:
        for prefix in ("lpep_", "tpep_"):
            if c.startswith(prefix) and c[len(prefix):] in ("pickup_datetime", "dropoff_datetime"):
                renames[c] = c[len(prefix):]
    return df.withColumnsRenamed(renames) if renames else df


def common_columns(first: DataFrame, *rest: DataFrame) -> list[str]:
    """Columns present in every frame, in the first frame's order."""
    shared = [c for c in first.columns if all(c in other.columns for other in rest)]
    return shared


def tag_service(df: DataFrame, label: str, column: str = "service_type") -> DataFrame:
    """Add a constant service label column."""
    return df.withColumn(column, F.lit(label))


def union_trips(first: DataFrame, second: DataFrame, distinct: bool = False) -> DataFrame:
    """Union two frames by column name; ``distinct`` also removes repeated rows."""
    out = first.unionByName(second)
    return out.distinct() if distinct else out


def limit_rows(df: DataFrame, n: int | None, order_by: Sequence[str] | None = None) -> DataFrame:
    """Cap ``df`` at ``n`` rows (no cap for None), first by ``order_by`` if given."""
    if n is None:
        return df
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
