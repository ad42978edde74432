"""Staging models: raw trips deduplicated on their grain, keyed and typed.

Each staging model drops rows without a vendor (or base), keeps one row per
(vendor or base, pickup time) over all months, adds a trip key and types the
columns. Deduplication runs on raw values, before any zone join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.functions import (
    payment_code,
    payment_description,
    shared_ride_description,
    surrogate_key,
    to_int,
    to_numeric,
    to_wall_clock,
)
from tripmart.operators import dedupe, drop_null_keys, limit_rows
from tripmart.plans.options import DEFAULT, Options

MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]


def _as_long(raw: DataFrame, name: str) -> Column:
    """Integer column: kept as is when already integral, else rounded."""
    if isinstance(raw.schema[name].dataType, (T.LongType, T.IntegerType)):
        return F.col(name).cast(T.LongType())
    return to_int(name)


def taxi_columns(raw: DataFrame, service: schemas.Service, opts: Options, fee: str) -> list[Column]:
    """Typed staging columns of a deduplicated green or yellow frame (batch or stream)."""
    vendor, pickup = service.key
    dropoff = service.dropoff
    scale = opts.money_scale
    trip_type = _as_long(raw, "trip_type") if service is schemas.GREEN else F.lit(1).cast(T.LongType())
    return [
        surrogate_key((vendor, T.LongType()), (pickup, T.TimestampNTZType())).alias("tripid"),
        _as_long(raw, vendor).alias("vendorid"),
        _as_long(raw, "RatecodeID").alias("ratecodeid"),
        _as_long(raw, "PULocationID").alias("pickup_locationid"),
        _as_long(raw, "DOLocationID").alias("dropoff_locationid"),
        to_wall_clock(pickup).alias("pickup_datetime"),
        to_wall_clock(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        _as_long(raw, "passenger_count").alias("passenger_count"),
        to_numeric("trip_distance", scale).alias("trip_distance"),
        trip_type.alias("trip_type"),
        *[to_numeric(m, scale).alias(m) for m in MONEY],
        to_numeric(fee, scale).alias(fee),
        to_numeric("improvement_surcharge", scale).alias("improvement_surcharge"),
        to_numeric("total_amount", scale).alias("total_amount"),
        payment_code("payment_type").alias("payment_type"),
        payment_description("payment_type").alias("payment_type_description"),
    ]


def _raw_order(service: schemas.Service, fee: str) -> list[str]:
    """Non-key raw columns in staging-output order: the survivor's tie-break."""
    trip_type = ["trip_type"] if service is schemas.GREEN else []
    return ["RatecodeID", "PULocationID", "DOLocationID", service.dropoff, "store_and_fwd_flag",
            "passenger_count", "trip_distance", *trip_type, *MONEY, fee, "improvement_surcharge",
            "total_amount", "payment_type", "congestion_surcharge", "source_month"]


def _stage_taxi(raw: DataFrame, service: schemas.Service, fee: str, opts: Options) -> DataFrame:
    order = [c for c in _raw_order(service, fee) if c in raw.columns]
    kept = dedupe(drop_null_keys(raw, *service.key), list(service.key), order)
    out = kept.select(*taxi_columns(kept, service, opts, fee))
    return limit_rows(out, opts.test_run_limit, ["tripid"])


def stg_green(raw: DataFrame, opts: Options = DEFAULT) -> DataFrame:
    """Green staging, 21 columns keyed by tripid."""
    return _stage_taxi(raw, schemas.GREEN, "ehail_fee", opts)


def stg_yellow(raw: DataFrame, opts: Options = DEFAULT) -> DataFrame:
    """Yellow staging: as green, trip_type 1, airport_fee in the fee slot."""
    return _stage_taxi(raw, schemas.YELLOW, "airport_fee", opts)


def stg_fhv(raw: DataFrame, opts: Options = DEFAULT) -> DataFrame:
    """FHV staging, 9 columns keyed by tripid; base numbers compare exactly."""
    base, pickup = schemas.FHV.key
    order = [c for c in ["PULocationID", "DOLocationID", "affiliated_base_number", "dropoff_datetime",
                         "sr_flag", "source_month"] if c in raw.columns]
    kept = dedupe(drop_null_keys(raw, base, pickup), [base, pickup], order)
    out = kept.select(
        surrogate_key((base, T.StringType()), (pickup, T.TimestampNTZType())).alias("tripid"),
        F.col(base).cast("string").alias("dispatching_base_num"),
        _as_long(raw, "PULocationID").alias("pickup_locationid"),
        _as_long(raw, "DOLocationID").alias("dropoff_locationid"),
        F.col("affiliated_base_number").cast("string").alias("affiliated_base_number"),
        to_wall_clock(pickup).alias("pickup_datetime"),
        to_wall_clock("dropoff_datetime").alias("dropoff_datetime"),
        F.col("sr_flag").cast("string").alias("sr_flag"),
        shared_ride_description("sr_flag").alias("sr_flag_description"),
    )
    return limit_rows(out, opts.test_run_limit, ["tripid"])


# Reference SQL (DuckDB dialect, raw tables registered under their names) of
# the staging models; tests compare the models with it. The survivor of a key
# is the first row ordered by the remaining raw columns, as in ``dedupe``.
def _taxi_staging_sql(table: str, pickup: str, dropoff: str, fee: str, green: bool) -> str:
    money = ", ".join(f"CAST({m} AS DECIMAL(38,0)) AS {m}" for m in MONEY)
    trip_type = "CAST(trip_type AS BIGINT)" if green else "CAST(1 AS BIGINT)"
    order_cols = ["RatecodeID", "PULocationID", "DOLocationID", dropoff, "store_and_fwd_flag",
                  "passenger_count", "trip_distance", *(["trip_type"] if green else []), *MONEY, fee,
                  "improvement_surcharge", "total_amount", "payment_type", "congestion_surcharge",
                  "source_month"]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in order_cols)
    labels = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_SQL_LABELS)
    return f"""
SELECT
  md5(CAST(VendorID AS VARCHAR) || '-' || strftime({pickup}, '%Y-%m-%d %H:%M:%S.%g')) AS tripid,
  CAST(VendorID AS BIGINT) AS vendorid,
  CAST(RatecodeID AS BIGINT) AS ratecodeid,
  CAST(PULocationID AS BIGINT) AS pickup_locationid,
  CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
  {pickup} AS pickup_datetime,
  {dropoff} AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(passenger_count AS BIGINT) AS passenger_count,
  CAST(trip_distance AS DECIMAL(38,0)) AS trip_distance,
  {trip_type} AS trip_type,
  {money},
  CAST({fee} AS DECIMAL(38,0)) AS {fee},
  CAST(improvement_surcharge AS DECIMAL(38,0)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(38,0)) AS total_amount,
  coalesce(CAST(payment_type AS BIGINT), 0) AS payment_type,
  CASE payment_type {labels} ELSE 'EMPTY' END AS payment_type_description
FROM (
  SELECT *, row_number() OVER (PARTITION BY VendorID, {pickup} ORDER BY {order}) AS rn
  FROM {table}
  WHERE VendorID IS NOT NULL AND {pickup} IS NOT NULL
) ranked
WHERE rn = 1"""


PAYMENT_SQL_LABELS = [(1, "Credit card"), (2, "Cash"), (3, "No charge"), (4, "Dispute"),
                      (5, "Unknown"), (6, "Voided trip")]

STG_GREEN_TRIPS_SQL = _taxi_staging_sql(
    "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime", "ehail_fee", True)
STG_YELLOW_TRIPS_SQL = _taxi_staging_sql(
    "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime", "airport_fee", False)
STG_FHV_TRIPS_SQL = """
SELECT
  md5(dispatching_base_num || '-' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%g')) AS tripid,
  dispatching_base_num,
  CAST(PULocationID AS BIGINT) AS pickup_locationid,
  CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
  affiliated_base_number,
  pickup_datetime,
  dropoff_datetime,
  sr_flag,
  CASE WHEN TRY_CAST(sr_flag AS DECIMAL(38,0)) = 1 THEN 'Shared' ELSE 'Non-Shared' END AS sr_flag_description
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY dispatching_base_num, pickup_datetime
    ORDER BY PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST,
             affiliated_base_number ASC NULLS LAST, dropoff_datetime ASC NULLS LAST,
             sr_flag ASC NULLS LAST, source_month ASC NULLS LAST) AS rn
  FROM fhv_trips
  WHERE dispatching_base_num IS NOT NULL AND pickup_datetime IS NOT NULL
) ranked
WHERE rn = 1"""
