"""Stored models are reused while their inputs are unchanged and rebuilt after."""

import os

from pyspark.sql import functions as F

from tripmart.plans import build
from tripmart.sources.catalog import warehouse_for


def _table_files(spark, source_dir, name):
    wh = warehouse_for(spark, source_dir)
    path = wh.path(name)
    return sorted((f, os.path.getmtime(os.path.join(path, f))) for f in os.listdir(path))


def test_reuse_then_rebuild(spark, small_dir, tmp_path):
    src = str(tmp_path / "source")
    for t in ("green_trips", "yellow_trips", "taxi_zones"):
        spark.read.parquet(f"{small_dir}/{t}.parquet").write.parquet(f"{src}/{t}.parquet")
    first = build.monthly_revenue(spark, src).agg(F.sum("total_monthly_trips")).first()[0]
    before = _table_files(spark, src, "monthly_revenue")
    reused = build.current(spark, src, "monthly_revenue").agg(F.sum("total_monthly_trips")).first()[0]
    assert reused == first and _table_files(spark, src, "monthly_revenue") == before

    yellow = spark.read.parquet(f"{small_dir}/yellow_trips.parquet").where(F.col("source_month") < "2020-01")
    yellow.write.mode("overwrite").parquet(f"{src}/yellow_trips.parquet")
    rebuilt = build.current(spark, src, "monthly_revenue").agg(F.sum("total_monthly_trips")).first()[0]
    assert rebuilt < first
    assert rebuilt == build.fact_trips(spark, src).count()
