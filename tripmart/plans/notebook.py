"""Raw green and yellow trips in one table, and row counts per service.

This is the exploration path: no cleaning, no deduplication, every row kept.
Green and yellow are read with their declared source schemas, their
timestamps renamed, reduced to the columns they share (in yellow's order)
and stacked with a lower-case service tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators import common_columns, normalize_timestamps, tag_service, union_trips
from tripmart.sources.conform import conform

TRIPS_VIEW = "trips_data"
SQL_LIMIT = 100


def combined_trips(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Green and yellow rows stacked on their shared columns plus service_type."""
    green = normalize_timestamps(conform(green_raw, schemas.GREEN_SOURCE))
    yellow = normalize_timestamps(conform(yellow_raw, schemas.YELLOW_SOURCE))
    shared = common_columns(yellow, green)
    g = tag_service(green.select(*shared), "green")
    y = tag_service(yellow.select(*shared), "yellow")
    return union_trips(g, y)


def service_counts(trips: DataFrame) -> DataFrame:
    """Rows per service_type, DataFrame form."""
    return trips.groupBy("service_type").count()


def service_counts_sql(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Rows per service_type, asked in SQL against the view ``trips_data``."""
    trips.createOrReplaceTempView(TRIPS_VIEW)
    return spark.sql(
        f"SELECT service_type, count(1) AS total FROM {TRIPS_VIEW} GROUP BY service_type LIMIT {SQL_LIMIT}")


# Reference SQL (DuckDB dialect).
_SHARED = ("VendorID, {p}_pickup_datetime AS pickup_datetime, {p}_dropoff_datetime AS dropoff_datetime, "
           "passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, "
           "payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
           "total_amount, congestion_surcharge")

COMBINED_TRIPS_SQL = (f"SELECT {_SHARED.format(p='lpep')}, 'green' AS service_type FROM green_trips "
                      f"UNION ALL SELECT {_SHARED.format(p='tpep')}, 'yellow' AS service_type FROM yellow_trips")

SERVICE_COUNTS_SQL = f"SELECT service_type, count(*) AS count FROM ({COMBINED_TRIPS_SQL}) t GROUP BY 1"
SERVICE_COUNTS_SQL_SQL = f"SELECT service_type, count(*) AS total FROM ({COMBINED_TRIPS_SQL}) t GROUP BY 1"
