"""Model laws and edge cases on small inputs built here."""

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import duck
from tripmart import schemas
from tripmart.operators.quality import CheckFailed, enforce
from tripmart.operators.transforms import dedupe
from tripmart.plans import core, estimates, jobs, quality, staging
from tripmart.plans.options import Options


def _green(spark, rows):
    base = {f.name: None for f in schemas.GREEN_RAW.fields}
    full = []
    for r in rows:
        d = dict(base)
        d.update(source_month="2019-01", PULocationID=1, DOLocationID=1)
        d.update(r)
        full.append(tuple(d[f.name] for f in schemas.GREEN_RAW.fields))
    return spark.createDataFrame(full, schemas.GREEN_RAW)


def _zones(spark):
    return spark.createDataFrame([(1, "Manhattan", "A", "Boro Zone"), (2, "Unknown", "NV", "N/A"),
                                  (3, "N/A", "Out", "N/A"), (4, None, "Z", "Yellow Zone"), (5, "Queens", "A", "Boro Zone")],
                                 schemas.ZONES)


T0 = dt.datetime(2019, 1, 1, 8, 0, 0)


def test_dedupe_survivor_is_repeatable(spark):
    rows = [dict(VendorID=1, lpep_pickup_datetime=T0, fare_amount=float(f)) for f in (9, 3, 7)]
    first = staging.stg_green(_green(spark, rows)).collect()
    again = staging.stg_green(_green(spark, list(reversed(rows))).repartition(3)).collect()
    assert len(first) == 1 and first == again
    assert float(first[0].fare_amount) == 3.0


def test_dedupe_runs_before_zone_join(spark):
    # the survivor (smaller pickup id first) has an Unknown zone; its duplicate a known one
    rows = [dict(VendorID=1, lpep_pickup_datetime=T0, PULocationID=2),
            dict(VendorID=1, lpep_pickup_datetime=T0, PULocationID=5)]
    stg = staging.stg_green(_green(spark, rows))
    yellow = staging.stg_yellow(spark.createDataFrame([], schemas.YELLOW_RAW))
    fact = core.fact_trips(stg, yellow, core.dim_zones(_zones(spark)))
    assert fact.count() == 0


def test_known_zones(spark):
    rows = [dict(VendorID=1, lpep_pickup_datetime=T0 + dt.timedelta(seconds=i), PULocationID=z, DOLocationID=1)
            for i, z in enumerate([1, 2, 3, 4, None, 99])]
    stg = staging.stg_green(_green(spark, rows))
    yellow = staging.stg_yellow(spark.createDataFrame([], schemas.YELLOW_RAW))
    fact = core.fact_trips(stg, yellow, core.dim_zones(_zones(spark)))
    assert sorted(r.pickup_locationid for r in fact.collect()) == [1, 3]


def test_same_key_in_both_services(spark):
    g = staging.stg_green(_green(spark, [dict(VendorID=1, lpep_pickup_datetime=T0)]))
    yrow = {f.name: None for f in schemas.YELLOW_RAW.fields}
    yrow.update(VendorID=1, tpep_pickup_datetime=T0, PULocationID=1, DOLocationID=1, airport_fee=1.25)
    y = staging.stg_yellow(spark.createDataFrame([tuple(yrow[f.name] for f in schemas.YELLOW_RAW.fields)],
                                                 schemas.YELLOW_RAW))
    fact = core.fact_trips(g, y, core.dim_zones(_zones(spark))).collect()
    assert len(fact) == 2 and len({r.tripid for r in fact}) == 1
    assert [int(r.ehail_fee) for r in fact if r.service_type == "Yellow"] == [1]


def test_limit_option(spark):
    rows = [dict(VendorID=1, lpep_pickup_datetime=T0 + dt.timedelta(minutes=i)) for i in range(150)]
    yellow = spark.createDataFrame([], schemas.YELLOW_RAW)
    zones = core.dim_zones(_zones(spark))
    full = core.fact_trips(staging.stg_green(_green(spark, rows)), staging.stg_yellow(yellow), zones)
    capped_opts = Options(test_run_limit=100)
    capped = core.fact_trips(staging.stg_green(_green(spark, rows), capped_opts),
                             staging.stg_yellow(yellow, capped_opts), zones, capped_opts)
    assert full.count() == 150 and capped.count() == 100


def test_repeated_zone_name_is_one_revenue_row(spark):
    rows = [dict(VendorID=1, lpep_pickup_datetime=T0, PULocationID=1, total_amount=2.0),
            dict(VendorID=2, lpep_pickup_datetime=T0, PULocationID=5, total_amount=3.0)]
    fact = core.fact_trips(staging.stg_green(_green(spark, rows)),
                           staging.stg_yellow(spark.createDataFrame([], schemas.YELLOW_RAW)),
                           core.dim_zones(_zones(spark)))
    mart = core.monthly_revenue(fact).collect()
    assert len(mart) == 1 and mart[0].total_monthly_trips == 2 and int(mart[0].revenue_monthly_total_amount) == 5


def test_null_group_fails_error_check(spark):
    rows = [dict(VendorID=1, lpep_pickup_datetime=T0, PULocationID=1)]
    stg = staging.stg_green(_green(spark, rows))
    fact = core.fact_trips(stg, staging.stg_yellow(spark.createDataFrame([], schemas.YELLOW_RAW)),
                           core.dim_zones(_zones(spark)))
    mart = core.monthly_revenue(fact)
    assert mart.first().revenue_monthly_total_amount is None
    with pytest.raises(CheckFailed):
        enforce(quality.quality_report(stg, core.dim_zones(_zones(spark)), mart))


def test_mart_trips_add_up(spark, small_dir):
    mart = jobs.top_revenue_zones(spark, small_dir)
    assert mart.where(F.col("rank") > 5).count() == 0
    from tripmart.plans import build
    from tripmart.sources.catalog import warehouse_for
    revenue = build.monthly_revenue(spark, small_dir)
    fact = warehouse_for(spark, small_dir).table("fact_trips")
    assert revenue.agg(F.sum("total_monthly_trips")).first()[0] == fact.count()


def test_quality_report_passes_on_data(spark, small_dir):
    report = {(r.column_name, r.check_name): r for r in jobs.quality_report(spark, small_dir).collect()}
    assert len(report) == 6
    assert report[("revenue_monthly_total_amount", "not_null")].status == "pass"


def test_build_all_counts(spark, small_dir):
    counts = {r.name: r.row_count for r in jobs.build_all(spark, small_dir).collect()}
    con = duck(small_dir)
    assert counts["stg_green_trips"] == con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT VendorID, lpep_pickup_datetime FROM green_trips WHERE VendorID IS NOT NULL)"
    ).fetchone()[0]
    assert counts["zone_lookup"] == 265 and counts["dim_zones"] == 265


def test_approx_distinct_within_five_percent(spark, small_dir):
    got = {(r.service, r.source_month): r.approx_distinct_keys for r in jobs.approx_distinct_trip_keys(spark, small_dir).collect()}
    con = duck(small_dir)
    exact = dict(((s, m), n) for s, m, n in con.execute("""
        SELECT 'yellow', source_month, count(DISTINCT (VendorID, tpep_pickup_datetime)) FILTER (WHERE VendorID IS NOT NULL)
        FROM yellow_trips GROUP BY 2""").fetchall())
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n + 1e-9


def test_fare_quantile_ranks(spark, small_dir):
    got = jobs.approx_fare_quantiles(spark, small_dir).collect()
    con = duck(small_dir)
    for r in got[:40]:
        fares = sorted(x for (x,) in con.execute(
            "SELECT base_passenger_fare FROM hvfhv_trips WHERE PULocationID = ? AND source_month = ? "
            "AND base_passenger_fare IS NOT NULL", [r.PULocationID, r.source_month]).fetchall())
        n = len(fares)
        for value, q in ((r.fare_p50, 0.5), (r.fare_p90, 0.9)):
            lo = sum(f < value for f in fares)
            hi = sum(f <= value for f in fares)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_hitters_are_exact(spark, small_dir):
    got = {(r.source_month, r.dispatching_base_num): r.approx_trips for r in jobs.heavy_hitter_bases(spark, small_dir).collect()}
    con = duck(small_dir)
    want = {(m, b): float(n) for m, b, n in con.execute("""
        SELECT source_month, dispatching_base_num, count(*) FROM hvfhv_trips t
        WHERE dispatching_base_num IS NOT NULL GROUP BY 1, 2
        HAVING count(*) >= 0.01 * (SELECT count(*) FROM hvfhv_trips u WHERE u.source_month = t.source_month)""").fetchall()}
    assert got == want


def test_sample_is_the_same_however_files_are_split(spark, tmp_path):
    spark.range(20_000).coalesce(1).write.option("parquet.block.size", 16_384).parquet(str(tmp_path / "rows"))
    samples, key = [], "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for size in ("128m", "20k"):
            spark.conf.set(key, size)
            sample = estimates.sample_rows(spark.read.parquet(str(tmp_path / "rows")), fraction=0.1, seed=7)
            samples.append({r.id for r in sample.collect()})
    finally:
        spark.conf.set(key, before)
    assert samples[0] == samples[1]
    assert abs(len(samples[0]) - 2000) <= 4 * math.sqrt(20_000 * 0.1 * 0.9) + 1


def test_dedupe_keeps_the_order_it_is_given(spark):
    rows = spark.createDataFrame([(1, 1), (1, 3), (1, 2)], "key int, batch int")
    assert dedupe(rows, ["key"], [F.col("batch").desc()]).first().batch == 3
    assert dedupe(rows, ["key"], ["batch"]).first().batch == 1
