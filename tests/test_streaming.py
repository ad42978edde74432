"""Streams over files the tests write: restarts, windows and dedupe."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.plans import staging
from tripmart.sources import lake
from tripmart.sources.storage import write_single_file
from tripmart.streaming import jobs as streams

T0 = dt.datetime(2021, 3, 1, 8, 0, 0)


def _yellow(spark, month, n):
    rows = [(1, T0 + dt.timedelta(minutes=i), T0, 1, 1.0, 1, "N", 1, 2, 1, 5.0, 0.0, 0.5, 1.0, 0.0, 0.3, 6.8, 2.5, None)
            for i in range(n)]
    return spark.createDataFrame(rows, T.StructType([f for f in schemas.YELLOW_RAW.fields if f.name != "source_month"]))


def test_ingest_resumes_without_repeats(spark, tmp_path):
    landing, table = tmp_path / "landing", lake.RawTable(str(tmp_path / "raw"), schemas.YELLOW_RAW)
    ckpt = str(tmp_path / "ckpt")
    for wave in ((("2021-01", 3), ("2021-02", 4)), (("2021-03", 5),)):
        for month, n in wave:
            scratch = str(tmp_path / f"scratch_{month}")
            _yellow(spark, month, n).coalesce(1).write.parquet(scratch)
            part = [p for p in (tmp_path / f"scratch_{month}").iterdir() if p.name.endswith(".parquet")][0]
            landing.mkdir(exist_ok=True)
            part.rename(landing / lake.landed_name("yellow", month))
        out = streams.ingest_files(spark, str(landing), table, ckpt)
    counts = {r.source_month: r["count"] for r in out.groupBy("source_month").count().collect()}
    assert counts == {"2021-01": 3, "2021-02": 4, "2021-03": 5}
    again = streams.ingest_files(spark, str(landing), table, ckpt)
    assert again.count() == 12


def _hvfhv_folder(spark, path):
    base = {f.name: None for f in schemas.HVFHV_RAW.fields}
    rows = []
    for i, (zone, minutes, month) in enumerate([(1, 5, "2021-01"), (1, 50, "2021-01"), (1, 70, "2021-01"),
                                                (2, 5, "2021-01"), (1, 10, "2021-02")]):
        r = dict(base, hvfhs_license_num="HV0003", PULocationID=zone, DOLocationID=zone,
                 pickup_datetime=T0 + dt.timedelta(minutes=minutes), dropoff_datetime=T0, source_month=month)
        rows.append(tuple(r[f.name] for f in schemas.HVFHV_RAW.fields))
    spark.createDataFrame(rows, schemas.HVFHV_RAW).write.partitionBy("source_month").parquet(path)


def test_hourly_windows_count_late_rows(spark, tmp_path):
    _hvfhv_folder(spark, str(tmp_path / "hv"))
    got = {(r.PULocationID, r.window_start.hour): r.pickups for r in
           streams.zone_hourly_pickups_stream(spark, str(tmp_path / "hv"), str(tmp_path / "sink"),
                                              str(tmp_path / "ckpt")).collect()}
    assert got == {(1, 8): 3, (1, 9): 1, (2, 8): 1}       # the 2021-02 file's row joins an earlier window


def test_dedupe_stream_keeps_one_row_per_key(spark, tmp_path):
    base = {f.name: None for f in schemas.FHV_RAW.fields}
    rows = []
    for b, minutes, month in [("B00001", 0, "2021-01"), ("B00001", 0, "2021-01"), ("b00001", 0, "2021-01"),
                              ("B00001", 0, "2021-02"), (None, 0, "2021-02"), ("B00002", 5, "2021-02")]:
        r = dict(base, dispatching_base_num=b, pickup_datetime=T0 + dt.timedelta(minutes=minutes), source_month=month)
        rows.append(tuple(r[f.name] for f in schemas.FHV_RAW.fields))
    spark.createDataFrame(rows, schemas.FHV_RAW).write.partitionBy("source_month").parquet(str(tmp_path / "fhv"))
    out = streams.dedupe_fhv_stream(spark, str(tmp_path / "fhv"), str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    keys = sorted((r.dispatching_base_num, r.pickup_datetime.minute) for r in out.collect())
    assert keys == [("B00001", 0), ("B00002", 5), ("b00001", 0)]


def _fhv_file(spark, path, month, *rows):
    """A monthly FHV file of (base, pickup, pickup zone), made up for the test."""
    full = [tuple({"dispatching_base_num": base, "pickup_datetime": at, "PULocationID": zone, "source_month": month}.get(name)
                  for name in schemas.FHV_RAW.names) for base, at, zone in rows]
    write_single_file(spark.createDataFrame(full, schemas.FHV_RAW), f"{path}/{month}.parquet")


def test_staged_stream_keeps_the_batch_survivor_over_restarts(spark, tmp_path):
    """A key returns in a later file with a row that comes first in the order, after the stream was stopped."""
    deliveries = [("2021-03", [("B1", T0, 7), ("B2", T0, 5), (None, T0, 1)]), ("2021-04", [("B1", T0, 9)]), ("2021-05", [("B1", T0, 3), ("b1", T0, 8)])]
    for month, rows in deliveries:
        _fhv_file(spark, str(tmp_path / "landing"), month, *rows)
        found = streams.staged_fhv_stream(spark, str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    raw = spark.read.schema(schemas.FHV_RAW).parquet(str(tmp_path / "landing"))
    assert sorted(found.collect()) == sorted(staging.stg_fhv(raw).collect())
    assert {(row.dispatching_base_num, row.pickup_locationid) for row in found.collect()} == {("B1", 3), ("B2", 5), ("b1", 8)}


def test_revenue_stream_equals_a_batch_build_over_restarts(spark, tmp_path):
    zones = spark.createDataFrame([(1, "Queens", "Here", "Boro Zone"), (2, "Bronx", "There", "Boro Zone")], schemas.ZONES)
    (tmp_path / "green").mkdir()
    for month, n in (("2021-03", 3), ("2021-04", 5)):
        # the second file holds the first one's trips again
        write_single_file(_yellow(spark, month, n).withColumn("source_month", F.lit(month)), f"{tmp_path}/yellow/{month}.parquet")
        found = streams.monthly_revenue_stream(spark, str(tmp_path / "green"), str(tmp_path / "yellow"), zones, str(tmp_path / "sink"),
                                               str(tmp_path / "ckpt"))
    assert [(row.revenue_zone, row.total_monthly_trips) for row in found.collect()] == [("Here", 5)]


def test_spells_merge_across_files_and_forget_closed_ones(spark, tmp_path):
    def at(month, day, hour=0):
        return dt.datetime(2021, month, day, hour)

    deliveries = [("2021-01", [("B1", at(1, 30), 1), ("B1", at(1, 31, 20), 1), ("B1", at(1, 5), 1), (None, at(1, 5), 1)]),
                  ("2021-02", [("B1", at(2, 1, 19), 1), ("B1", at(1, 30, 23), 1), ("B1", at(2, 2, 19), 1)]),
                  ("2021-03", [("B1", at(1, 31), 1), ("B2", at(3, 1), 1)])]
    for month, rows in deliveries:
        _fhv_file(spark, str(tmp_path / "landing"), month, *rows)
        found = streams.base_spells_stream(spark, str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    assert set(map(tuple, found.collect())) == {("B1", at(1, 5), at(1, 5), 1), ("B1", at(1, 30), at(2, 1, 19), 4),
                                                ("B1", at(2, 2, 19), at(2, 2, 19), 1), ("B2", at(3, 1), at(3, 1), 1)}
    assert [row.pickup_datetime for row in spark.read.parquet(f"{tmp_path}/sink/out_of_time").collect()] == [at(1, 31)]
    last = spark.read.parquet(f"{tmp_path}/sink/spells/batch_id=2").collect()
    assert {row.spell_start for row in last if row.closed == "yes"} == {at(1, 5)}  # pickups from February on may still come
