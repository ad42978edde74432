"""Refresh the trip fact and revenue mart after monthly files are re-delivered.

Re-delivered months replace their partitions in the raw tables (as a
backfill would). Deduplication spans all months, so a re-delivered month can
change which row of a trip key survives, even in another month. The refresh
therefore:

1. collects the affected trip keys: those in the replaced months' old rows
   and in the new files (written aside before the raw table changes);
2. re-stages only those keys, over all months of the raw tables (a semi join
   with the key set);
3. rewrites only the pickup months those keys touch, in a fact table and a
   mart partitioned by pickup month (dynamic partition overwrite).

Survivors are chosen by a fixed column order, so the result equals a full
rebuild. Affected keys are added to those that earlier runs of the same
delivery found, so a run after a stop still knows the trips whose rows the
stopped one had already replaced.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.plans import core, staging
from tripmart.plans.options import DEFAULT, Options
from tripmart.sources.catalog import Warehouse
from tripmart.sources.lake import RawTable, conform_month, overwrite_partitions, replace_months

MONTH = "pickup_month"
STAGERS = {"green": staging.stg_green, "yellow": staging.stg_yellow}
LABELS = {"green": "Green", "yellow": "Yellow"}


def _month_of(ts: str) -> F.Column:
    return F.substring(F.col(ts).cast("string"), 1, 7)


def _write_partitioned(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(MONTH).parquet(path)


def _fact_path(warehouse: Warehouse) -> str:
    return warehouse.path("fact_trips_by_month")


def _mart_path(warehouse: Warehouse) -> str:
    return warehouse.path("monthly_revenue_by_month")


def read_fact(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return spark.read.parquet(_fact_path(warehouse))


def read_mart(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return spark.read.parquet(_mart_path(warehouse)).select(*MART_COLUMNS)


def _mart(fact: DataFrame) -> DataFrame:
    return core.monthly_revenue(fact).withColumn(MONTH, F.substring(F.col("revenue_month").cast("string"), 1, 7))


def _publish(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Let reports that read ``fact_trips`` and ``monthly_revenue`` see the refreshed data; returns the mart."""
    others = [column for column in read_fact(spark, warehouse).columns if column not in (*core.FACT_COLUMNS, MONTH)]
    warehouse.publish("fact_trips", _fact_path(warehouse), core.FACT_COLUMNS + others)
    warehouse.publish("monthly_revenue", _mart_path(warehouse), MART_COLUMNS)
    return warehouse.table("monthly_revenue")


def build_from_raw(spark: SparkSession, green: RawTable, yellow: RawTable, zones: DataFrame,
                   warehouse: Warehouse, opts: Options = DEFAULT) -> DataFrame:
    """Full build of the month-partitioned fact and mart; returns the mart."""
    fact = core.fact_trips(staging.stg_green(green.read(spark), opts), staging.stg_yellow(yellow.read(spark), opts),
                           core.dim_zones(zones), opts).withColumn(MONTH, _month_of("pickup_datetime"))
    _write_partitioned(fact, _fact_path(warehouse))
    _write_partitioned(_mart(read_fact(spark, warehouse)), _mart_path(warehouse))
    return _publish(spark, warehouse)


def refresh_changed_months(spark: SparkSession, tables: dict[str, RawTable],
                           redelivered: Iterable[tuple[str, str, str]], zones: DataFrame,
                           warehouse: Warehouse, opts: Options = DEFAULT) -> DataFrame:
    """Replace each (service, month, path) in its raw table and refresh what it touches."""
    stash = f"{warehouse.root}/_refresh/{uuid.uuid4().hex[:12]}"
    redelivered = sorted(redelivered)
    delivery = f"{warehouse.root}/_refresh/keys_{hashlib.sha256(repr(redelivered).encode()).hexdigest()[:16]}"
    by_service: dict[str, list[tuple[str, str]]] = defaultdict(list)
    for service, month, path in redelivered:
        by_service[service].append((month, path))

    # 1. affected keys, saved before the raw tables change
    keyed = []
    for service, files in sorted(by_service.items()):
        table = tables[service]
        vendor, pickup = schemas.SERVICES[service].key
        months = sorted(m for m, _ in files)
        parts = [conform_month(spark, p, m, table.schema) for m, p in sorted(files)]
        new = parts[0]
        for part in parts[1:]:
            new = new.unionByName(part)
        old_keys = table.read(spark).where(F.col("source_month").isin(months)).select(vendor, pickup)
        keys = (old_keys.unionByName(new.select(vendor, pickup)).where(F.col(vendor).isNotNull()).distinct())
        keys.write.mode("append").parquet(f"{delivery}/{service}")
        new.write.mode("overwrite").parquet(f"{stash}/new_{service}")
        keyed.append(service)
    for service in keyed:
        replace_months(tables[service], spark.read.parquet(f"{stash}/new_{service}"), [m for m, _ in by_service[service]])

    # 2. re-stage the affected keys over all months
    staged = {}
    affected = []
    for service in ("green", "yellow"):
        vendor, pickup = schemas.SERVICES[service].key
        raw = tables[service].read(spark)
        if service in keyed:
            keys = spark.read.parquet(f"{delivery}/{service}").distinct()
            raw = raw.join(keys, [vendor, pickup], "left_semi")
            affected.append(keys.select(F.lit(LABELS[service]).alias("service_type"),
                                        F.col(vendor).alias("vendorid"), F.col(pickup).alias("pickup_datetime")))
        else:
            raw = raw.limit(0)
        staged[service] = STAGERS[service](raw, opts)
    if not affected:
        return read_mart(spark, warehouse)
    changed = core.fact_trips(staged["green"], staged["yellow"], core.dim_zones(zones), opts).withColumn(
        MONTH, _month_of("pickup_datetime"))
    changed.write.mode("overwrite").parquet(f"{stash}/fact_rows")
    changed = spark.read.parquet(f"{stash}/fact_rows")
    keys_all = affected[0]
    for k in affected[1:]:
        keys_all = keys_all.unionByName(k)

    # 3. pickup months the affected keys touch, before and after
    old_fact = read_fact(spark, warehouse)
    key_cols = ["service_type", "vendorid", "pickup_datetime"]
    touched = sorted(r[0] for r in old_fact.join(keys_all, key_cols, "left_semi").select(MONTH)
                     .union(changed.select(MONTH)).distinct().collect())
    if touched:
        kept = old_fact.where(F.col(MONTH).isin(touched)).join(keys_all, key_cols, "left_anti")
        months_fact = kept.unionByName(changed.select(*kept.columns))
        months_fact.write.mode("overwrite").parquet(f"{stash}/fact_months")
        overwrite_partitions(spark.read.parquet(f"{stash}/fact_months"), _fact_path(warehouse), MONTH, touched)
        mart_months = _mart(read_fact(spark, warehouse).where(F.col(MONTH).isin(touched)))
        overwrite_partitions(mart_months, _mart_path(warehouse), MONTH, touched)
    return _publish(spark, warehouse)


MART_COLUMNS = [
    "revenue_zone", "revenue_month", "service_type", "revenue_monthly_fare", "revenue_month_extra",
    "revenue_monthly_mta_tax", "revenue_monthly_tip_amount", "revenue_monthly_tolls_amount",
    "revenue_monthly_ehail_fee", "revenue_monthly_improvement_surcharge", "revenue_monthly_total_amount",
    "total_monthly_trips", "avg_monthly_passenger_count", "avg_monthly_trip_distance",
]
