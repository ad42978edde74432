"""Marts and reports built from the stored trip facts and revenue mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import month_start
from tripmart.plans.core import FACT_FHV_TRIPS_SQL, FACT_TRIPS_SQL, MONTHLY_REVENUE_SQL

TOP_K = 5


def fhv_monthly_zone_trips(fact_fhv: DataFrame) -> DataFrame:
    """FHV trips per pickup borough, zone name and calendar month."""
    return fact_fhv.groupBy(
        "pickup_borough", "pickup_zone", month_start("pickup_datetime").alias("trip_month"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("sr_flag_description") == "Shared", 1)).alias("shared_trips"),
    )


def borough_flows_monthly(fact: DataFrame) -> DataFrame:
    """Trips and total amount between boroughs per month and service."""
    return fact.groupBy(
        "service_type", month_start("pickup_datetime").alias("trip_month"), "pickup_borough", "dropoff_borough",
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount_sum"))


def payment_mix_monthly(fact: DataFrame) -> DataFrame:
    """Trips, tips and total amount by payment label per month and service."""
    return fact.groupBy(
        "service_type", month_start("pickup_datetime").alias("trip_month"), "payment_type_description",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_amount").alias("tip_amount_sum"),
        F.sum("total_amount").alias("total_amount_sum"),
    )


def top_revenue_zones(revenue: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` pickup zones with the highest revenue per month and service.

    Ties go to the smaller zone name (binary order). ``row_number() <= k``
    lets Spark keep only k rows per group in each map task before the shuffle.
    """
    w = Window.partitionBy("revenue_month", "service_type").orderBy(
        F.col("revenue_monthly_total_amount").desc_nulls_last(), F.col("revenue_zone").asc_nulls_last())
    ranked = revenue.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "revenue_month", "service_type", F.col("rank").cast("int"), "revenue_zone",
        "revenue_monthly_total_amount", "total_monthly_trips")


def revenue_statement(fact: DataFrame) -> DataFrame:
    """Revenue per month with subtotals by zone, borough and service and a grand total, told apart by ``level``.

    The fact is summed per zone first, so the subtotals are made from few rows.
    ``grouping_id`` keeps real NULL names apart from the NULLs of subtotals.
    """
    groups = ["service_type", "pickup_borough", "pickup_zone"]
    month = month_start("pickup_datetime").alias("revenue_month")
    zones = fact.groupBy(month, *groups).agg(F.sum("total_amount").alias("total_amount"), F.count(F.lit(1)).alias("trips"))
    sums = zones.groupingSets([["revenue_month", *groups[:n]] for n in range(4)], "revenue_month", *groups).agg(
        F.grouping_id().alias("rolled_up"), F.sum("total_amount").cast("decimal(38,0)").alias("total_amount"), F.sum("trips").alias("trips"))
    level = F.element_at(F.create_map(*[F.lit(x) for pair in ((0, "zone"), (1, "borough"), (3, "service"), (7, "total")) for x in pair]),
                         F.col("rolled_up").cast("int"))
    return sums.select("revenue_month", level.alias("level"), *groups, "total_amount", "trips")


def revenue_month_over_month(revenue: DataFrame) -> DataFrame:
    """Change in revenue and trips against the zone's previous month with revenue."""
    w = Window.partitionBy("revenue_zone", "service_type").orderBy("revenue_month")
    prev_month = F.lag("revenue_month").over(w)
    prev_total = F.lag("revenue_monthly_total_amount").over(w)
    prev_trips = F.lag("total_monthly_trips").over(w)
    return revenue.select(
        "revenue_zone", "service_type", "revenue_month",
        prev_month.alias("prev_month"),
        (F.col("revenue_monthly_total_amount") - prev_total).cast("decimal(38,0)").alias("total_amount_change"),
        (F.col("total_monthly_trips") - prev_trips).alias("trips_change"),
    )


def repeated_zone_names(zones: DataFrame) -> DataFrame:
    """Zone names held by two or more location ids, with the ids in order."""
    return (zones.where(F.col("Zone").isNotNull())
            .groupBy(F.col("Zone").alias("zone"))
            .agg(F.count_distinct("LocationID").alias("id_count"),
                 F.sort_array(F.collect_set(F.col("LocationID").cast("long"))).alias("location_ids"))
            .where(F.col("id_count") >= 2))


# Reference SQL (DuckDB dialect); the facts and mart come from the core SQL.

_MONTH = "CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP)"

FHV_MONTHLY_ZONE_TRIPS_SQL = f"""
SELECT pickup_borough, pickup_zone, {_MONTH} AS trip_month, count(*) AS trips,
       count(*) FILTER (WHERE sr_flag_description = 'Shared') AS shared_trips
FROM ({FACT_FHV_TRIPS_SQL}) f GROUP BY 1, 2, 3"""

BOROUGH_FLOWS_MONTHLY_SQL = f"""
SELECT service_type, {_MONTH} AS trip_month, pickup_borough, dropoff_borough,
       count(*) AS trips, sum(total_amount) AS total_amount_sum
FROM ({FACT_TRIPS_SQL}) f GROUP BY 1, 2, 3, 4"""

PAYMENT_MIX_MONTHLY_SQL = f"""
SELECT service_type, {_MONTH} AS trip_month, payment_type_description,
       count(*) AS trips, sum(tip_amount) AS tip_amount_sum, sum(total_amount) AS total_amount_sum
FROM ({FACT_TRIPS_SQL}) f GROUP BY 1, 2, 3"""

TOP_REVENUE_ZONES_SQL = f"""
SELECT revenue_month, service_type, CAST(rank AS INTEGER) AS rank, revenue_zone,
       revenue_monthly_total_amount, total_monthly_trips
FROM (SELECT *, row_number() OVER (PARTITION BY revenue_month, service_type
        ORDER BY revenue_monthly_total_amount DESC NULLS LAST, revenue_zone COLLATE C ASC) AS rank
      FROM ({MONTHLY_REVENUE_SQL}) m) r
WHERE rank <= {TOP_K}"""

REVENUE_MONTH_OVER_MONTH_SQL = f"""
SELECT revenue_zone, service_type, revenue_month,
       lag(revenue_month) OVER w AS prev_month,
       revenue_monthly_total_amount - lag(revenue_monthly_total_amount) OVER w AS total_amount_change,
       total_monthly_trips - lag(total_monthly_trips) OVER w AS trips_change
FROM ({MONTHLY_REVENUE_SQL}) m
WINDOW w AS (PARTITION BY revenue_zone, service_type ORDER BY revenue_month)"""

REPEATED_ZONE_NAMES_SQL = """
SELECT Zone AS zone, count(DISTINCT LocationID) AS id_count, list_sort(list(DISTINCT LocationID)) AS location_ids
FROM taxi_zones WHERE Zone IS NOT NULL GROUP BY Zone HAVING count(DISTINCT LocationID) >= 2"""

REVENUE_STATEMENT_SQL = f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       CASE grouping(service_type, pickup_borough, pickup_zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'service' ELSE 'total' END AS level,
       service_type, pickup_borough, pickup_zone, sum(total_amount) AS total_amount, count(*) AS trips
FROM ({FACT_TRIPS_SQL}) f
GROUP BY date_trunc('month', pickup_datetime), ROLLUP (service_type, pickup_borough, pickup_zone)"""
