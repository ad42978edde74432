"""The project's declared data checks, attached to the models they test.

Six checks: green staging's trip key is unique and not NULL, its payment type
is one of the six known codes, its pickup and drop-off location ids have a
zone, and the revenue mart's monthly total is never NULL. Only the last one
is an error; a failure there fails the build after the tables are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.quality import Check, check_relationship, run_checks
from tripmart.plans.staging import STG_GREEN_TRIPS_SQL, STG_YELLOW_TRIPS_SQL

ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)
LOCATION_COLUMNS = ("PULocationID", "DOLocationID")


def declared_checks(stg_green: DataFrame, dim_zones: DataFrame, revenue: DataFrame) -> list[Check]:
    return [
        Check("stg_green_trips", "tripid", "unique", "warn", stg_green),
        Check("stg_green_trips", "tripid", "not_null", "warn", stg_green),
        Check("stg_green_trips", "payment_type", "accepted_values", "warn", stg_green,
              values=ACCEPTED_PAYMENT_TYPES),
        Check("stg_green_trips", "pickup_locationid", "relationships", "warn", stg_green,
              parent=dim_zones, parent_field="locationid"),
        Check("stg_green_trips", "dropoff_locationid", "relationships", "warn", stg_green,
              parent=dim_zones, parent_field="locationid"),
        Check("monthly_revenue", "revenue_monthly_total_amount", "not_null", "error", revenue),
    ]


def quality_report(stg_green: DataFrame, dim_zones: DataFrame, revenue: DataFrame) -> DataFrame:
    """One row per declared check with its failure count and status."""
    return run_checks(declared_checks(stg_green, dim_zones, revenue))


def unique_trip_keys(stg_green: DataFrame, stg_yellow: DataFrame) -> DataFrame:
    """Trip keys occurring more than once among staged green and yellow trips."""
    keys = stg_green.select("tripid").unionByName(stg_yellow.select("tripid"))
    return (keys.where(F.col("tripid").isNotNull()).groupBy("tripid").count()
            .where(F.col("count") > 1))


def missing_pickup_location(fhv_raw: DataFrame) -> DataFrame:
    """FHV rows without a pickup location id, all columns."""
    return fhv_raw.where(F.col("PULocationID").isNull())


def orphan_locations(green_raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Green rows (per checked column) whose location id has no zone."""
    parts = []
    for col in LOCATION_COLUMNS:
        bad = check_relationship(green_raw, col, zones, "LocationID")
        parts.append(bad.select(F.lit(col).alias("column_name"), F.col(col).cast("long").alias("location_id"),
                                "lpep_pickup_datetime", "source_month"))
    return parts[0].unionByName(parts[1])


def unaccepted_payment_types(green_raw: DataFrame) -> DataFrame:
    """Raw green payment codes outside 1..6 with their row counts."""
    return (green_raw.where(F.col("payment_type").isNotNull()
                            & ~F.col("payment_type").isin(list(ACCEPTED_PAYMENT_TYPES)))
            .groupBy("payment_type").count())


# Reference SQL (DuckDB dialect).

CHECK_UNIQUE_SQL = f"""
SELECT tripid, count(*) AS count
FROM (SELECT tripid FROM ({STG_GREEN_TRIPS_SQL}) g UNION ALL SELECT tripid FROM ({STG_YELLOW_TRIPS_SQL}) y) t
WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = "SELECT * FROM fhv_trips WHERE PULocationID IS NULL"

CHECK_RELATIONSHIP_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, CAST(g.{c} AS BIGINT) AS location_id, g.lpep_pickup_datetime, g.source_month
FROM green_trips g WHERE g.{c} IS NOT NULL AND g.{c} NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)"""
                                            for c in LOCATION_COLUMNS)

CHECK_ACCEPTED_VALUES_SQL = """
SELECT payment_type, count(*) AS count FROM green_trips
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY payment_type"""
