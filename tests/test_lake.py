"""Loading drifted monthly files by name, backfill idempotence and landing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.sources import lake
from tripmart.sources.conform import AmbiguousColumns, conform

T0 = dt.datetime(2019, 1, 5, 8, 0, 0)


def _month_file(spark, path, n, drift):
    rows = [(i % 2 + 1, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i + 9), 1, 1.5, 1, "N", 10, 20,
             1, 7.5, 0.5, 0.5, 1.0, 0.0, 0.3, 9.8, 2.5, 1.25) for i in range(n)]
    df = spark.createDataFrame(rows, T.StructType([f for f in schemas.YELLOW_RAW.fields if f.name != "source_month"]))
    if drift == "lower":
        df = df.toDF(*[c.lower() for c in df.columns])
    elif drift == "widths":
        df = df.withColumn("VendorID", F.col("VendorID").cast("int")).withColumn("RatecodeID", F.col("RatecodeID").cast("double"))
    elif drift == "missing":
        df = df.drop("airport_fee").withColumn("unexpected", F.lit("x"))
    df.write.parquet(path)
    return path


def test_backfill_binds_by_name_and_is_idempotent(spark, tmp_path):
    files = [("2019-01", _month_file(spark, str(tmp_path / "m1"), 5, "lower")),
             ("2019-02", _month_file(spark, str(tmp_path / "m2"), 7, "widths")),
             ("2019-03", _month_file(spark, str(tmp_path / "m3"), 3, "missing")),
             ("2019-04", _month_file(spark, str(tmp_path / "m4"), 4, None))]
    table = lake.RawTable(str(tmp_path / "yellow"), schemas.YELLOW_RAW)
    first = lake.backfill(spark, table, files, "2019-01", "2019-03")
    counts = {r.source_month: r["count"] for r in first.groupBy("source_month").count().collect()}
    assert counts == {"2019-01": 5, "2019-02": 7, "2019-03": 3}
    assert first.where("source_month = '2019-03'").where(F.col("airport_fee").isNotNull()).count() == 0
    assert first.where("source_month = '2019-02'").agg(F.sum("VendorID")).first()[0] == 10
    again = lake.backfill(spark, table, files, "2019-01", "2019-04")
    counts = {r.source_month: r["count"] for r in again.groupBy("source_month").count().collect()}
    assert counts == {"2019-01": 5, "2019-02": 7, "2019-03": 3, "2019-04": 4}
    assert first.schema == again.schema == schemas.YELLOW_RAW


def test_load_month_adds_a_month_once(spark, tmp_path):
    path = _month_file(spark, str(tmp_path / "m1"), 6, "lower")
    table = lake.RawTable(str(tmp_path / "yellow"), schemas.YELLOW_RAW)
    assert table.read(spark).count() == 0
    assert lake.load_month(spark, table, path, "2019-01").count() == 6
    assert lake.load_month(spark, table, path, "2019-01").count() == 6


def test_case_only_duplicates_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "VendorID long, vendorid long")
    with pytest.raises(AmbiguousColumns):
        conform(df, schemas.YELLOW_SOURCE)


def test_land_reports_objects(spark, tmp_path):
    p1 = _month_file(spark, str(tmp_path / "m1"), 5, None)
    p2 = _month_file(spark, str(tmp_path / "m2"), 2, "lower")
    zones = tmp_path / "zones.csv"
    zones.write_bytes(b'"LocationID","Borough","Zone","service_zone"\r\n1,"A","B","N/A"\r\n2,"C","D","Airports"\r\n')
    out = {r.object_name: (r.service, r.month, r.row_count) for r in
           lake.land(spark, [("yellow", "2019-01", p1), ("yellow", "2019-02", p2)], str(tmp_path / "lake"),
                     str(zones)).collect()}
    assert out == {"yellow_taxi_2019-01.parquet": ("yellow", "2019-01", 5),
                   "yellow_taxi_2019-02.parquet": ("yellow", "2019-02", 2),
                   "taxi_zone_lookup.csv": ("zones", None, 2)}
    again = lake.land(spark, [("yellow", "2019-01", p1)], str(tmp_path / "lake"))
    assert again.first().row_count == 5


def test_landed_objects_are_single_files_with_the_source_rows(spark, tmp_path):
    source, empty = _month_file(spark, str(tmp_path / "m1"), 5, "lower"), _month_file(spark, str(tmp_path / "m2"), 0, None)
    root = str(tmp_path / "lake")
    report = lake.land(spark, [("yellow", "2019-01", source), ("yellow", "2019-02", empty)], root).collect()
    assert {row.month: row.row_count for row in report} == {"2019-01": 5, "2019-02": 0}
    landed = lake.landed_path(root, "yellow", "2019-01")
    assert sorted(p.name for p in (tmp_path / "lake" / "yellow" / "2019").glob("[!.]*")) == [
        "yellow_taxi_2019-01.parquet", "yellow_taxi_2019-02.parquet"]
    assert (tmp_path / "lake" / "yellow" / "2019" / "yellow_taxi_2019-01.parquet").is_file()
    assert sorted(spark.read.parquet(landed).collect()) == sorted(spark.read.parquet(source).collect())
    table = lake.RawTable(str(tmp_path / "yellow"), schemas.YELLOW_RAW)
    assert lake.load_month(spark, table, landed, "2019-01").count() == 5


def test_a_different_file_replaces_its_month(spark, tmp_path):
    first, second, none = (_month_file(spark, str(tmp_path / name), n, None) for name, n in (("a", 6), ("b", 2), ("c", 0)))
    table = lake.RawTable(str(tmp_path / "yellow"), schemas.YELLOW_RAW)
    lake.load_months(spark, table, [("2019-01", first), ("2019-02", first)])
    files = sorted((tmp_path / "yellow").glob("source_month*/*.parquet"))
    lake.load_months(spark, table, [("2019-01", first), ("2019-02", first)])
    assert sorted((tmp_path / "yellow").glob("source_month*/*.parquet")) == files  # nothing was written again
    lake.load_month(spark, table, second, "2019-01")
    months = [row.source_month for row in table.read(spark).collect()]
    assert (months.count("2019-01"), months.count("2019-02")) == (2, 6)
    assert lake.load_month(spark, table, none, "2019-01").where("source_month = '2019-01'").count() == 0
