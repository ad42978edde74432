"""Runnable jobs: each takes a session and the folder of raw source tables.

The folder holds one Parquet dataset per table (``green_trips``,
``yellow_trips``, ``fhv_trips``, ``hvfhv_trips``, ``taxi_zones``,
``trip_csv_lines``). Jobs that build warehouse tables write them under the
session's shared folder (see ``tripmart.sources.catalog``) and read them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.functions import register_functions
from tripmart.operators.graph import connected_components, weighted_pagerank
from tripmart.operators.quality import enforce
from tripmart.plans import audits, build, core, estimates, hvfhv, marts, notebook, quality, staging, traffic
from tripmart.plans.options import Options
from tripmart.sources import csv as trip_csv
from tripmart.sources.catalog import warehouse_for
from tripmart.sources.tables import read_raw, read_table, read_zones

TEST_RUN_LIMIT = 100


def _raws(spark: SparkSession, source_dir: str, services) -> dict[str, DataFrame]:
    return {s: read_raw(spark, source_dir, s) for s in services}


# --- audits of the raw tables -------------------------------------------------

def dedupe_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.dedupe_audit(_raws(spark, source_dir, audits.TAXI_AUDITED))


def late_file_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_file_rows(_raws(spark, source_dir, audits.ALL_SERVICES))


def zone_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.zone_match_audit(_raws(spark, source_dir, audits.TAXI_AUDITED), read_zones(spark, source_dir))


def hourly_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.hourly_pickups(_raws(spark, source_dir, audits.ALL_SERVICES))


def approx_distinct_trip_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_distinct_trip_keys(_raws(spark, source_dir, audits.TAXI_AUDITED))


def sample_trips_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.sample_rows(read_raw(spark, source_dir, "yellow"))


# --- reports over the stored facts and mart ------------------------------------

def fhv_monthly_zone_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.fhv_monthly_zone_trips(build.current(spark, source_dir, "fact_fhv_trips"))


def borough_flows_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.borough_flows_monthly(build.current(spark, source_dir, "fact_trips"))


def payment_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.payment_mix_monthly(build.current(spark, source_dir, "fact_trips"))


def top_revenue_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.top_revenue_zones(build.current(spark, source_dir, "monthly_revenue"))


def revenue_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.revenue_month_over_month(build.current(spark, source_dir, "monthly_revenue"))


def repeated_zone_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.repeated_zone_names(read_zones(spark, source_dir))


# --- high-volume for-hire trips --------------------------------------------------

def hvfhv_daily_license(spark: SparkSession, source_dir: str) -> DataFrame:
    return hvfhv.daily_license(read_raw(spark, source_dir, "hvfhv"))


def hvfhv_trip_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return hvfhv.trip_time_stats(read_raw(spark, source_dir, "hvfhv"))


def hvfhv_by_license(spark: SparkSession, source_dir: str) -> DataFrame:
    return hvfhv.trips_for_license(read_raw(spark, source_dir, "hvfhv"))


def hvfhv_base_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return hvfhv.hvfhv_base_ids(read_raw(spark, source_dir, "hvfhv"))


def base_id_daily_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return hvfhv.base_id_daily_trips(read_raw(spark, source_dir, "hvfhv"))


def approx_fare_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return hvfhv.fare_quantiles(read_raw(spark, source_dir, "hvfhv"))


def heavy_hitter_bases(spark: SparkSession, source_dir: str) -> DataFrame:
    return hvfhv.heavy_hitter_bases(read_raw(spark, source_dir, "hvfhv"))


# --- exploration path ------------------------------------------------------------

def combined_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return notebook.combined_trips(read_raw(spark, source_dir, "green"), read_raw(spark, source_dir, "yellow"))


def service_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return notebook.service_counts(combined_trips(spark, source_dir))


def service_counts_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    return notebook.service_counts_sql(spark, combined_trips(spark, source_dir))


def sql_functions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw payment code and shared-ride flag with its SQL label."""
    register_functions(spark)
    green = read_raw(spark, source_dir, "green").select("payment_type")
    yellow = read_raw(spark, source_dir, "yellow").select("payment_type")
    green.unionByName(yellow).createOrReplaceTempView("tripmart_payment_codes")
    read_raw(spark, source_dir, "fhv").select("sr_flag").createOrReplaceTempView("tripmart_shared_flags")
    return spark.sql("""
        SELECT 'payment' AS kind, CAST(payment_type AS STRING) AS raw_value,
               payment_type_description(CAST(payment_type AS STRING)) AS description
        FROM (SELECT DISTINCT payment_type FROM tripmart_payment_codes)
        UNION ALL
        SELECT 'shared_ride' AS kind, sr_flag AS raw_value, shared_ride_description(sr_flag) AS description
        FROM (SELECT DISTINCT sr_flag FROM tripmart_shared_flags)""")


# --- checks ---------------------------------------------------------------------

def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unique_trip_keys(build.stg_green_trips(spark, source_dir), build.stg_yellow_trips(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.missing_pickup_location(read_raw(spark, source_dir, "fhv"))


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_locations(read_raw(spark, source_dir, "green"), read_zones(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unaccepted_payment_types(read_raw(spark, source_dir, "green"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the six declared checks; raises if the error-severity check fails.

    The checked columns of green staging are stored once and read by all checks.
    """
    revenue = build.current(spark, source_dir, "monthly_revenue")
    checked = build.stg_green_trips(spark, source_dir).select("tripid", "payment_type", "pickup_locationid", "dropoff_locationid")
    green = warehouse_for(spark, source_dir).save(checked, "stg_green_trips_checked")
    report = quality.quality_report(green, build.dim_zones(spark, source_dir), revenue)
    return enforce(report, spark)


# --- traffic over all services -----------------------------------------------------

def revenue_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.revenue_statement(build.current(spark, source_dir, "fact_trips"))


def taxis_at_hand(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.taxis_at_hand(*_raws(spark, source_dir, ("hvfhv", "green", "yellow")).values())


def peak_trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.peak_trips_under_way(_raws(spark, source_dir, audits.ALL_SERVICES))


def pooling_savings(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.pooling_savings(read_raw(spark, source_dir, "hvfhv"))


def zone_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.zone_travel_times(read_raw(spark, source_dir, "hvfhv"))


def trip_speed_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.trip_speed_outliers(_raws(spark, source_dir, ("green", "yellow", "hvfhv")))


def suspect_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.suspect_days(_raws(spark, source_dir, audits.ALL_SERVICES))


def zone_service_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.zone_service_share(_raws(spark, source_dir, audits.ALL_SERVICES), read_zones(spark, source_dir))


def hvfhv_monthly_zone_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-volume revenue per zone and month, written as a table and read back."""
    revenue = traffic.hvfhv_monthly_zone_revenue(read_raw(spark, source_dir, "hvfhv"), read_zones(spark, source_dir))
    return warehouse_for(spark, source_dir).save(revenue, "hvfhv_monthly_zone_revenue")


# --- builds ----------------------------------------------------------------------

def test_run_limit(spark: SparkSession, source_dir: str, limit: int = TEST_RUN_LIMIT) -> DataFrame:
    """Quick build: staging models and the fact each capped at ``limit`` rows."""
    return build.fact_trips_frame(spark, source_dir, Options(test_run_limit=limit))


def build_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh: seed, staging views, fact and mart tables, then the checks.

    Returns (name, kind, row_count) per built relation. Raises after writing
    when the error-severity check fails.
    """
    raws = _raws(spark, source_dir, ("green", "yellow", "fhv"))
    built = build.build_models(*raws.values(), read_zones(spark, source_dir), warehouse_for(spark, source_dir))
    return spark.createDataFrame([relation[:3] for relation in built.values()], "name string, kind string, row_count long")


# --- text and graphs -------------------------------------------------------------

def csv_bad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_csv.bad_lines(read_table(spark, source_dir, schemas.TABLES["csv_lines"]))


def zone_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted PageRank of the pickup -> drop-off zone graph of high-volume trips."""
    trips = read_raw(spark, source_dir, "hvfhv")
    edges = trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ranks = weighted_pagerank(edges)
    return ranks.select(F.col("node").cast("int").alias("location_id"), "rank")


def base_affiliation_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of FHV bases linked by dispatching for one another."""
    fhv = read_raw(spark, source_dir, "fhv")
    nodes = (fhv.select(F.col("dispatching_base_num").alias("node"))
             .union(fhv.select(F.col("affiliated_base_number").alias("node")))
             .where(F.col("node").isNotNull()))
    edges = fhv.select(F.col("dispatching_base_num").alias("a"), F.col("affiliated_base_number").alias("b"))
    groups = connected_components(nodes, edges)
    return groups.select(F.col("node").alias("base_num"), F.col("label").alias("group_id"))


# --- learned models ----------------------------------------------------------------

def tip_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from tripmart.plans import learning
    return learning.tip_model(read_raw(spark, source_dir, "yellow"))


def trip_time_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from tripmart.plans import learning
    return learning.trip_time_model(read_raw(spark, source_dir, "hvfhv"))


def fare_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from tripmart.plans import learning
    return learning.fare_model(read_raw(spark, source_dir, "hvfhv"))


def zone_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from tripmart.plans import learning
    return learning.zone_demand_forecast(read_raw(spark, source_dir, "hvfhv"))


# Reference SQL (DuckDB dialect) of the SQL-function labels over every distinct raw code.
SQL_FUNCTIONS_SQL = """
SELECT 'payment' AS kind, CAST(payment_type AS VARCHAR) AS raw_value,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS description
FROM (SELECT DISTINCT payment_type FROM (SELECT payment_type FROM green_trips
                                         UNION ALL SELECT payment_type FROM yellow_trips) p) d
UNION ALL
SELECT 'shared_ride' AS kind, sr_flag AS raw_value,
       CASE WHEN TRY_CAST(sr_flag AS DECIMAL(38,0)) = 1 THEN 'Shared' ELSE 'Non-Shared' END AS description
FROM (SELECT DISTINCT sr_flag FROM fhv_trips) f"""


# --- building blocks run over whole tables ---------------------------------------

def scan_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Green trips as stored, schema from the Parquet footer."""
    return read_table(spark, source_dir, schemas.TABLES["green"])


def scan_parquet_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-volume trips bound by name to the declared 24-column schema."""
    from tripmart.sources.files import read_parquet
    from tripmart.sources.tables import table_path
    return read_parquet(spark, table_path(source_dir, schemas.TABLES["hvfhv"]), schemas.HVFHV_SOURCE)


def known_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone dimension rows whose borough is known ('N/A' included)."""
    from tripmart.operators import known_zones as keep_known
    return keep_known(build.dim_zones(spark, source_dir))


def dedupe_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw green trips, one row per (vendor, pickup), NULL vendors dropped."""
    from tripmart.operators import dedupe, drop_null_keys
    raw = read_raw(spark, source_dir, "green")
    key = list(schemas.GREEN.key)
    order = [c for c in staging._raw_order(schemas.GREEN, "ehail_fee") if c in raw.columns]
    return dedupe(drop_null_keys(raw, *key), key, order)


def union_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged green and yellow trips tagged by service, stacked with duplicate removal."""
    from tripmart.operators import tag_service, union_trips
    green = tag_service(build.stg_green_trips(spark, source_dir), "Green")
    yellow = tag_service(build.stg_yellow_trips(spark, source_dir), "Yellow").withColumnRenamed(
        "airport_fee", "ehail_fee")
    return union_trips(green, yellow, distinct=True)


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw green row with its trip key (NULL vendors print a placeholder)."""
    from tripmart.functions import surrogate_key as key_of
    raw = read_raw(spark, source_dir, "green")
    return raw.select(key_of(("VendorID", T.LongType()), ("lpep_pickup_datetime", T.TimestampNTZType())).alias("tripid"),
                      "VendorID", "lpep_pickup_datetime")


def typed_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw yellow row with ids rounded to integers, money to whole units."""
    from tripmart.functions import to_int, to_numeric, to_wall_clock
    raw = read_raw(spark, source_dir, "yellow")
    return raw.select(
        to_int("VendorID").alias("vendorid"), to_int("RatecodeID").alias("ratecodeid"),
        to_int("passenger_count").alias("passenger_count"),
        to_wall_clock("tpep_pickup_datetime").alias("pickup_datetime"),
        to_numeric("trip_distance").alias("trip_distance"), to_numeric("fare_amount").alias("fare_amount"),
        to_numeric("total_amount").alias("total_amount"))


def payment_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw green and yellow payment type with its code and label."""
    from tripmart.functions import payment_code, payment_description
    codes = (read_raw(spark, source_dir, "green").select("payment_type")
             .unionByName(read_raw(spark, source_dir, "yellow").select("payment_type")))
    return codes.select("payment_type", payment_code("payment_type").alias("payment_code"),
                        payment_description("payment_type").alias("payment_type_description"))


def shared_ride_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw FHV shared-ride flag with its label."""
    from tripmart.functions import shared_ride_description
    return read_raw(spark, source_dir, "fhv").select(
        "sr_flag", shared_ride_description("sr_flag").alias("sr_flag_description"))


def base_id_udf(spark: SparkSession, source_dir: str) -> DataFrame:
    """hvfhv_base_ids computed with the Python (Arrow-batched) UDF instead of built-ins."""
    from tripmart.functions import base_id_udf as udf
    raw = read_raw(spark, source_dir, "hvfhv")
    return raw.select(
        F.col("pickup_datetime").cast("date").alias("pickup_date"),
        F.col("dropoff_datetime").cast("date").alias("dropoff_date"),
        "PULocationID", "DOLocationID", "hvfhs_license_num", udf("dispatching_base_num").alias("base_id"))


def materialize_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Green staging exposed as the view stg_green_trips and read through it."""
    wh = warehouse_for(spark, source_dir)
    return wh.save(build.stg_green_trips(spark, source_dir), "stg_green_trips", "view")


def materialize_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone dimension written as a table, rebuilt in full, and read back."""
    wh = warehouse_for(spark, source_dir)
    return wh.save(build.dim_zones(spark, source_dir), "dim_zones")


# Reference SQL (DuckDB dialect) of the building blocks above.
SCAN_PARQUET_SQL = "SELECT * FROM green_trips"
SCAN_PARQUET_SCHEMA_SQL = "SELECT * EXCLUDE (source_month) FROM hvfhv_trips"
KNOWN_ZONES_SQL = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones WHERE Borough <> 'Unknown'"""
DEDUPE_TRIPS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime ORDER BY
    RatecodeID ASC NULLS LAST, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST,
    lpep_dropoff_datetime ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, passenger_count ASC NULLS LAST,
    trip_distance ASC NULLS LAST, trip_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST,
    mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST,
    improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, payment_type ASC NULLS LAST,
    congestion_surcharge ASC NULLS LAST, source_month ASC NULLS LAST) AS rn
  FROM green_trips WHERE VendorID IS NOT NULL AND lpep_pickup_datetime IS NOT NULL) r
WHERE rn = 1"""
SURROGATE_KEY_SQL = """
SELECT md5(coalesce(CAST(VendorID AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_')) AS tripid,
       VendorID, lpep_pickup_datetime
FROM green_trips"""
TYPED_CASTS_SQL = """
SELECT CAST(CAST(VendorID AS DECIMAL(38,0)) AS BIGINT) AS vendorid,
       CAST(CAST(RatecodeID AS DECIMAL(38,0)) AS BIGINT) AS ratecodeid,
       CAST(CAST(passenger_count AS DECIMAL(38,0)) AS BIGINT) AS passenger_count,
       tpep_pickup_datetime AS pickup_datetime,
       CAST(trip_distance AS DECIMAL(38,0)) AS trip_distance, CAST(fare_amount AS DECIMAL(38,0)) AS fare_amount,
       CAST(total_amount AS DECIMAL(38,0)) AS total_amount
FROM yellow_trips"""
PAYMENT_LABELS_SQL = """
SELECT payment_type, coalesce(payment_type, 0) AS payment_code,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END
         AS payment_type_description
FROM (SELECT payment_type FROM green_trips UNION ALL SELECT payment_type FROM yellow_trips) p"""
SHARED_RIDE_LABELS_SQL = """
SELECT sr_flag, CASE WHEN TRY_CAST(sr_flag AS DECIMAL(38,0)) = 1 THEN 'Shared' ELSE 'Non-Shared' END
         AS sr_flag_description
FROM fhv_trips"""

UNION_DISTINCT_SQL = f"""
SELECT *, 'Green' AS service_type FROM ({staging.STG_GREEN_TRIPS_SQL}) g
UNION BY NAME
SELECT * EXCLUDE (airport_fee), airport_fee AS ehail_fee, 'Yellow' AS service_type
FROM ({staging.STG_YELLOW_TRIPS_SQL}) y"""


# Reference SQL (DuckDB dialect) of the test-run build, the quality report and the full build.
TEST_RUN_LIMIT_SQL = f"""
SELECT * FROM ({core.fact_trips_sql(
    f"SELECT * FROM ({staging.STG_GREEN_TRIPS_SQL}) g ORDER BY tripid LIMIT {TEST_RUN_LIMIT}",
    f"SELECT * FROM ({staging.STG_YELLOW_TRIPS_SQL}) y ORDER BY tripid LIMIT {TEST_RUN_LIMIT}")}) f
ORDER BY tripid, service_type LIMIT {TEST_RUN_LIMIT}"""

QUALITY_REPORT_SQL = f"""
WITH g AS ({staging.STG_GREEN_TRIPS_SQL}), z AS ({core.DIM_ZONES_SQL}), m AS ({core.MONTHLY_REVENUE_SQL}),
counts AS (
  SELECT 'stg_green_trips' AS table_name, 'tripid' AS column_name, 'unique' AS check_name, 'warn' AS severity,
         (SELECT count(*) FROM (SELECT tripid FROM g WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_green_trips', 'tripid', 'not_null', 'warn', (SELECT count(*) FROM g WHERE tripid IS NULL)
  UNION ALL SELECT 'stg_green_trips', 'payment_type', 'accepted_values', 'warn',
         (SELECT count(DISTINCT payment_type) FROM g WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))
  UNION ALL SELECT 'stg_green_trips', 'pickup_locationid', 'relationships', 'warn',
         (SELECT count(*) FROM g WHERE pickup_locationid IS NOT NULL
            AND pickup_locationid NOT IN (SELECT locationid FROM z WHERE locationid IS NOT NULL))
  UNION ALL SELECT 'stg_green_trips', 'dropoff_locationid', 'relationships', 'warn',
         (SELECT count(*) FROM g WHERE dropoff_locationid IS NOT NULL
            AND dropoff_locationid NOT IN (SELECT locationid FROM z WHERE locationid IS NOT NULL))
  UNION ALL SELECT 'monthly_revenue', 'revenue_monthly_total_amount', 'not_null', 'error',
         (SELECT count(*) FROM m WHERE revenue_monthly_total_amount IS NULL)
)
SELECT table_name, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM counts"""

BUILD_ALL_SQL = f"""
SELECT 'zone_lookup' AS name, 'seed' AS kind, (SELECT count(*) FROM taxi_zones) AS row_count
UNION ALL SELECT 'dim_zones', 'view', (SELECT count(*) FROM ({core.DIM_ZONES_SQL}))
UNION ALL SELECT 'stg_green_trips', 'view', (SELECT count(*) FROM ({staging.STG_GREEN_TRIPS_SQL}))
UNION ALL SELECT 'stg_yellow_trips', 'view', (SELECT count(*) FROM ({staging.STG_YELLOW_TRIPS_SQL}))
UNION ALL SELECT 'stg_fhv_trips', 'view', (SELECT count(*) FROM ({staging.STG_FHV_TRIPS_SQL}))
UNION ALL SELECT 'fact_trips', 'table', (SELECT count(*) FROM ({core.FACT_TRIPS_SQL}))
UNION ALL SELECT 'fact_fhv_trips', 'table', (SELECT count(*) FROM ({core.FACT_FHV_TRIPS_SQL}))
UNION ALL SELECT 'monthly_revenue', 'table', (SELECT count(*) FROM ({core.MONTHLY_REVENUE_SQL}))"""

# Reachability by recursion: every node reaches the nodes of its group; the
# group is named by the smallest reachable node.
BASE_AFFILIATION_GROUPS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT dispatching_base_num AS node FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
  UNION SELECT affiliated_base_number FROM fhv_trips WHERE affiliated_base_number IS NOT NULL
), edges AS (
  SELECT dispatching_base_num AS a, affiliated_base_number AS b FROM fhv_trips
  WHERE dispatching_base_num IS NOT NULL AND affiliated_base_number IS NOT NULL
  UNION SELECT affiliated_base_number, dispatching_base_num FROM fhv_trips
  WHERE dispatching_base_num IS NOT NULL AND affiliated_base_number IS NOT NULL
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a
)
SELECT node AS base_num, min(other) AS group_id FROM reach GROUP BY node"""
