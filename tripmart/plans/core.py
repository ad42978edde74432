"""Core models: the zone dimension, the trip facts and the revenue mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import green_service_zone, month_start
from tripmart.operators import known_zones, limit_rows, tag_service, with_zone
from tripmart.plans.options import DEFAULT, Options
from tripmart.plans.staging import STG_FHV_TRIPS_SQL, STG_GREEN_TRIPS_SQL, STG_YELLOW_TRIPS_SQL

FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

FHV_FACT_COLUMNS = [
    "tripid", "dispatching_base_num", "affiliated_base_number",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "sr_flag", "sr_flag_description",
]

# Fact columns summed by the revenue mart, with the mart's column names.
REVENUE_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_month_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("ehail_fee", "revenue_monthly_ehail_fee"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
]


def dim_zones(lookup: DataFrame) -> DataFrame:
    """Every zone lookup row, lower-case names, 'Boro' -> 'Green' in service_zone."""
    return lookup.select(
        F.col("LocationID").cast("long").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        green_service_zone("service_zone").alias("service_zone"),
    )


def _join_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Join known zones at both ends; the dimension's size is checked once."""
    known = known_zones(zones)
    return with_zone(with_zone(trips, known, "pickup"), known, "dropoff")


def fact_trips(stg_green: DataFrame, stg_yellow: DataFrame, zones: DataFrame,
               opts: Options = DEFAULT) -> DataFrame:
    """Green and yellow staged trips tagged by service and joined to known zones.

    Yellow's airport_fee fills the ehail_fee column (the slot both services
    share), unless ``separate_fees`` keeps it apart. The two inputs are
    already unique per key and carry different service tags, so the union
    needs no duplicate removal (and no shuffle for one).
    """
    green = tag_service(stg_green, "Green")
    yellow = tag_service(stg_yellow, "Yellow")
    columns = list(FACT_COLUMNS)
    if opts.separate_fees:
        green = green.withColumn("airport_fee", F.lit(None).cast(green.schema["ehail_fee"].dataType))
        yellow = yellow.withColumn("ehail_fee", F.lit(None).cast(yellow.schema["airport_fee"].dataType))
        columns.insert(columns.index("ehail_fee") + 1, "airport_fee")
    else:
        yellow = yellow.withColumnRenamed("airport_fee", "ehail_fee")
    trips = green.unionByName(yellow)
    out = _join_zones(trips, zones).select(*columns)
    return limit_rows(out, opts.test_run_limit, ["tripid", "service_type"])


def fact_fhv_trips(stg_fhv: DataFrame, zones: DataFrame, opts: Options = DEFAULT) -> DataFrame:
    """Staged FHV trips joined to known pickup and drop-off zones."""
    out = _join_zones(stg_fhv, zones).select(*FHV_FACT_COLUMNS)
    return limit_rows(out, opts.test_run_limit, ["tripid"])


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, calendar month and service.

    Sums keep the fact's decimal type, and a group of NULLs sums to NULL.
    Averages are exact sums over non-NULL counts, returned as doubles.
    Spark aggregates partially in each map task, so only one row per group
    and task crosses the shuffle.
    """
    aggs = [F.sum(src).alias(dst) for src, dst in REVENUE_SUMS]
    aggs += [
        F.count("tripid").alias("total_monthly_trips"),
        F.sum("passenger_count").alias("__pc_sum"), F.count("passenger_count").alias("__pc_n"),
        F.sum("trip_distance").alias("__td_sum"), F.count("trip_distance").alias("__td_n"),
    ]
    grouped = fact.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(*aggs)
    return grouped.select(
        "revenue_zone", "revenue_month", "service_type",
        *[dst for _, dst in REVENUE_SUMS],
        "total_monthly_trips",
        (F.col("__pc_sum").cast("double") / F.nullif(F.col("__pc_n"), F.lit(0))).alias("avg_monthly_passenger_count"),
        (F.col("__td_sum").cast("double") / F.nullif(F.col("__td_n"), F.lit(0))).alias("avg_monthly_trip_distance"),
    )


# Reference SQL (DuckDB dialect) of the core models, composed from the staging
# SQL; tests compare the models with it.

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones"""

_KNOWN_ZONES = f"SELECT * FROM ({DIM_ZONES_SQL}) z WHERE borough <> 'Unknown'"

def fact_trips_sql(green_sql: str, yellow_sql: str) -> str:
    """Reference SQL of the trip fact over the given staging queries."""
    return f"""
WITH trips AS (
  SELECT *, 'Green' AS service_type FROM ({green_sql}) g
  UNION ALL BY NAME
  SELECT * EXCLUDE (airport_fee), airport_fee AS ehail_fee, 'Yellow' AS service_type
  FROM ({yellow_sql}) y
), zones AS ({_KNOWN_ZONES})
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
       t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
       t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
       t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
       t.payment_type, t.payment_type_description
FROM trips t
JOIN zones pz ON t.pickup_locationid = pz.locationid
JOIN zones dz ON t.dropoff_locationid = dz.locationid"""


FACT_TRIPS_SQL = fact_trips_sql(STG_GREEN_TRIPS_SQL, STG_YELLOW_TRIPS_SQL)

FACT_FHV_TRIPS_SQL = f"""
WITH zones AS ({_KNOWN_ZONES})
SELECT t.tripid, t.dispatching_base_num, t.affiliated_base_number,
       t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.sr_flag, t.sr_flag_description
FROM ({STG_FHV_TRIPS_SQL}) t
JOIN zones pz ON t.pickup_locationid = pz.locationid
JOIN zones dz ON t.dropoff_locationid = dz.locationid"""

MONTHLY_REVENUE_SQL = f"""
SELECT pickup_zone AS revenue_zone,
       CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       service_type,
       sum(fare_amount) AS revenue_monthly_fare,
       sum(extra) AS revenue_month_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax,
       sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(ehail_fee) AS revenue_monthly_ehail_fee,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       count(tripid) AS total_monthly_trips,
       CAST(sum(passenger_count) AS DOUBLE) / nullif(count(passenger_count), 0) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / nullif(count(trip_distance), 0) AS avg_monthly_trip_distance
FROM ({FACT_TRIPS_SQL}) f
GROUP BY 1, 2, 3"""
