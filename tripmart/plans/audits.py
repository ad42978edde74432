"""Audits of the raw trip tables: what staging and the zone joins would drop,
where files deliver trips of other months, and when pickups happen.

All of them are grouped aggregates; Spark aggregates partially in every map
task, so hot keys (a file delivered twice, one busy base) are collapsed before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import schemas

TAXI_AUDITED = ("green", "yellow", "fhv")
ALL_SERVICES = ("green", "yellow", "fhv", "hvfhv")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dedupe_audit(raws: dict[str, DataFrame]) -> DataFrame:
    """Per service and file month: rows staging drops for a NULL or repeated key.

    Rows are first counted per distinct whole row (which also yields exact
    repeats), then per key, then per month: three aggregations, each shrinking
    the data before the next shuffle.
    """
    parts = []
    for name, raw in raws.items():
        svc = schemas.SERVICES[name]
        vendor, pickup = svc.key
        whole = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
        keys = whole.groupBy("source_month", vendor, pickup).agg(
            F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("exact"))
        no_key = F.col(vendor).isNull()
        month = keys.groupBy("source_month").agg(
            F.sum("n").alias("raw_rows"),
            F.sum(F.when(no_key, F.col("n")).otherwise(F.lit(0))).alias("null_key_rows"),
            F.count(F.when(~no_key, F.lit(1))).alias("distinct_keys"),
            F.sum(F.when(~no_key, F.col("n")).otherwise(F.lit(0))).alias("keyed_rows"),
            F.sum("exact").alias("exact_repeats"),
        )
        parts.append(month.select(
            F.lit(name).alias("service"), "source_month",
            F.col("raw_rows").cast("long"), F.col("null_key_rows").cast("long"),
            F.col("distinct_keys").cast("long"),
            (F.col("keyed_rows") - F.col("distinct_keys")).cast("long").alias("repeated_rows"),
            F.col("exact_repeats").cast("long"),
        ))
    return _union(parts)


def _month_text(ts: Column) -> Column:
    """'YYYY-MM' of a wall-clock timestamp, without the session time zone."""
    return F.substring(ts.cast("string"), 1, 7)


def late_file_rows(raws: dict[str, DataFrame]) -> DataFrame:
    """Per service and file month: rows whose pickup month is before or after it."""
    parts = []
    for name, raw in raws.items():
        pickup = F.col(schemas.SERVICES[name].pickup)
        pm = _month_text(pickup)
        parts.append(raw.groupBy("source_month").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(pm < F.col("source_month"), 1)).alias("earlier_rows"),
            F.count(F.when(pm > F.col("source_month"), 1)).alias("later_rows"),
            F.min(pickup).alias("min_pickup"),
            F.max(pickup).alias("max_pickup"),
        ).select(F.lit(name).alias("service"), "source_month", "rows", "earlier_rows", "later_rows",
                 "min_pickup", "max_pickup"))
    return _union(parts)


def zone_match_audit(raws: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Per service, end and reason: raw rows a zone join would drop.

    Location pairs are counted first (at most a few hundred squared groups),
    then joined to the broadcast zone lookup, so the trips themselves never
    take part in a join.
    """
    z = zones.select(F.col("LocationID").cast("long").alias("__zid"), F.col("Borough").alias("__borough"))
    parts = []
    for name, raw in raws.items():
        pairs = raw.groupBy(F.col("PULocationID").cast("long").alias("pu"),
                            F.col("DOLocationID").cast("long").alias("do")).agg(F.count(F.lit(1)).alias("n"))
        for end, col in (("pickup", "pu"), ("dropoff", "do")):
            per_id = pairs.groupBy(col).agg(F.sum("n").alias("n"))
            joined = per_id.join(z, F.col(col) == F.col("__zid"), "left")
            reason = (F.when(F.col(col).isNull(), "null_id")
                       .when(F.col("__zid").isNull(), "no_zone")
                       .when(F.col("__borough").isNull() | (F.col("__borough") == "Unknown"), "unknown_zone"))
            parts.append(joined.select(F.lit(name).alias("service"), F.lit(end).alias("end"),
                                       reason.alias("reason"), "n"))
    out = _union(parts).where(F.col("reason").isNotNull())
    return out.groupBy("service", "end", "reason").agg(F.sum("n").cast("long").alias("rows"))


def hourly_pickups(raws: dict[str, DataFrame]) -> DataFrame:
    """Pickups per service, calendar date and hour of day (wall clock)."""
    parts = [raw.select(F.lit(name).alias("service"), F.col(schemas.SERVICES[name].pickup).alias("ts"))
             for name, raw in raws.items()]
    return (_union(parts).where(F.col("ts").isNotNull())
            .groupBy("service", F.col("ts").cast("date").alias("pickup_date"),
                     F.hour("ts").cast("int").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("pickups")))


# Reference SQL (DuckDB dialect) of the audits.
def _dedupe_audit_sql(service: str, table: str, vendor: str, pickup: str) -> str:
    return f"""
SELECT '{service}' AS service, a.source_month, a.raw_rows, a.null_key_rows, a.distinct_keys,
       a.raw_rows - a.null_key_rows - a.distinct_keys AS repeated_rows,
       a.raw_rows - d.distinct_rows AS exact_repeats
FROM (SELECT source_month, count(*) AS raw_rows,
             count(*) FILTER (WHERE {vendor} IS NULL) AS null_key_rows,
             count(DISTINCT ({vendor}, {pickup})) FILTER (WHERE {vendor} IS NOT NULL) AS distinct_keys
      FROM {table} GROUP BY source_month) a
JOIN (SELECT source_month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY source_month) d
  USING (source_month)"""


DEDUPE_AUDIT_SQL = " UNION ALL ".join([
    _dedupe_audit_sql("green", "green_trips", "VendorID", "lpep_pickup_datetime"),
    _dedupe_audit_sql("yellow", "yellow_trips", "VendorID", "tpep_pickup_datetime"),
    _dedupe_audit_sql("fhv", "fhv_trips", "dispatching_base_num", "pickup_datetime"),
])

_PICKUPS = [("green", "green_trips", "lpep_pickup_datetime"), ("yellow", "yellow_trips", "tpep_pickup_datetime"),
            ("fhv", "fhv_trips", "pickup_datetime"), ("hvfhv", "hvfhv_trips", "pickup_datetime")]

LATE_FILE_ROWS_SQL = " UNION ALL ".join(f"""
SELECT '{s}' AS service, source_month, count(*) AS rows,
       count(*) FILTER (WHERE strftime({p}, '%Y-%m') < source_month) AS earlier_rows,
       count(*) FILTER (WHERE strftime({p}, '%Y-%m') > source_month) AS later_rows,
       min({p}) AS min_pickup, max({p}) AS max_pickup
FROM {t} GROUP BY source_month""" for s, t, p in _PICKUPS)

ZONE_MATCH_AUDIT_SQL = "SELECT service, \"end\", reason, count(*) AS rows FROM (" + " UNION ALL ".join(
    f"""
SELECT '{s}' AS service, '{end}' AS "end",
       CASE WHEN t.{col} IS NULL THEN 'null_id' WHEN z.LocationID IS NULL THEN 'no_zone'
            WHEN z.Borough IS NULL OR z.Borough = 'Unknown' THEN 'unknown_zone' END AS reason
FROM {tbl} t LEFT JOIN taxi_zones z ON t.{col} = z.LocationID"""
    for s, tbl in (("green", "green_trips"), ("yellow", "yellow_trips"), ("fhv", "fhv_trips"))
    for end, col in (("pickup", "PULocationID"), ("dropoff", "DOLocationID"))
) + ") x WHERE reason IS NOT NULL GROUP BY 1, 2, 3"

HOURLY_PICKUPS_SQL = " UNION ALL ".join(f"""
SELECT '{s}' AS service, CAST({p} AS DATE) AS pickup_date, CAST(hour({p}) AS INTEGER) AS pickup_hour,
       count(*) AS pickups
FROM {t} WHERE {p} IS NOT NULL GROUP BY 1, 2, 3""" for s, t, p in _PICKUPS)
