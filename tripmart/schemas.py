"""Declared schemas of the raw trip tables and the per-service descriptions.

Monthly trip files drift (column case, integer widths, missing columns), so
every load binds file columns to these declared schemas by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def struct(spec: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Green trips as delivered, 20 source columns (file order).
GREEN_SOURCE = struct(
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID bigint, PULocationID bigint, DOLocationID bigint, "
    "passenger_count bigint, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type bigint, trip_type bigint, "
    "congestion_surcharge double"
)

# Yellow trips as delivered, 18 source columns (file order).
YELLOW_SOURCE = struct(
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double"
)

FHV_SOURCE = struct(
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "PULocationID bigint, DOLocationID bigint, sr_flag string, affiliated_base_number string"
)

HVFHV_SOURCE = struct(
    "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, "
    "request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID int, "
    "DOLocationID int, trip_miles double, trip_time bigint, base_passenger_fare double, "
    "tolls double, bcf double, sales_tax double, congestion_surcharge double, "
    "airport_fee double, tips double, driver_pay double, shared_request_flag string, "
    "shared_match_flag string, access_a_ride_flag string, wav_request_flag string, "
    "wav_match_flag string"
)

ZONES = struct("LocationID bigint, Borough string, Zone string, service_zone string")


def _with_month(schema: T.StructType, *extra: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(extra) + [T.StructField("source_month", T.StringType(), True)])


# Raw tables: the source columns plus the month of the file a row came in.
GREEN_RAW = _with_month(GREEN_SOURCE)
YELLOW_RAW = _with_month(YELLOW_SOURCE, T.StructField("airport_fee", T.DoubleType(), True))
FHV_RAW = _with_month(FHV_SOURCE)
HVFHV_RAW = _with_month(HVFHV_SOURCE)


@dataclass(frozen=True)
class Service:
    """What differs between trip services: names, grain key and fee slot."""

    name: str            # lower-case service name used in paths and reports
    label: str           # service_type value in the trip fact
    raw: T.StructType    # declared raw table schema
    source: T.StructType  # columns of a delivered file, without source_month
    key: tuple[str, str]  # grain: (vendor or base, pickup time)
    pickup: str
    dropoff: str
    landed_prefix: str   # object name prefix in the lake


GREEN = Service("green", "Green", GREEN_RAW, GREEN_SOURCE, ("VendorID", "lpep_pickup_datetime"),
                "lpep_pickup_datetime", "lpep_dropoff_datetime", "green_taxi")
YELLOW = Service("yellow", "Yellow", YELLOW_RAW, YELLOW_SOURCE, ("VendorID", "tpep_pickup_datetime"),
                 "tpep_pickup_datetime", "tpep_dropoff_datetime", "yellow_taxi")
FHV = Service("fhv", "FHV", FHV_RAW, FHV_SOURCE, ("dispatching_base_num", "pickup_datetime"),
              "pickup_datetime", "dropoff_datetime", "fhv")
HVFHV = Service("hvfhv", "HVFHV", HVFHV_RAW, HVFHV_SOURCE, ("dispatching_base_num", "pickup_datetime"),
                "pickup_datetime", "dropoff_datetime", "fhvhv")

SERVICES = {s.name: s for s in (GREEN, YELLOW, FHV, HVFHV)}

# Table names of the raw sources in a source folder.
TABLES = {
    "green": "green_trips",
    "yellow": "yellow_trips",
    "fhv": "fhv_trips",
    "hvfhv": "hvfhv_trips",
    "zones": "taxi_zones",
    "csv_lines": "trip_csv_lines",
    "fhv_csv_lines": "fhv_csv_lines",
}
