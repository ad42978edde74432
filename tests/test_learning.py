"""Learned models meet their quality bounds on held-out months."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tripmart.plans import jobs
from tripmart.sources.tables import read_raw


@pytest.fixture(scope="module")
def mid_dir():
    return data_dir("sf0.01")


def test_tip_model(spark, mid_dir):
    p = jobs.tip_model(spark, mid_dir).toPandas()
    mean = read_raw(spark, mid_dir, "yellow").where(
        "payment_type = 1 AND tip_amount IS NOT NULL AND source_month < '2021-07'").agg(F.avg("tip_amount")).first()[0]
    assert p.predicted_tip.notna().all()
    assert np.mean(np.abs(p.tip_amount - p.predicted_tip)) <= 0.8 * np.mean(np.abs(p.tip_amount - mean))


def test_trip_time_model(spark, mid_dir):
    p = jobs.trip_time_model(spark, mid_dir).toPandas()
    train = read_raw(spark, mid_dir, "hvfhv").where("trip_time IS NOT NULL AND source_month <= '2021-09'")
    median = float(np.median(train.select("trip_time").toPandas().trip_time))
    assert np.mean(np.abs(p.trip_time - p.predicted_trip_time)) <= 0.6 * np.mean(np.abs(p.trip_time - median))


def test_fare_model(spark, mid_dir):
    p = jobs.fare_model(spark, mid_dir).toPandas()
    ss = ((p.base_passenger_fare - p.predicted_fare) ** 2).sum()
    st = ((p.base_passenger_fare - p.base_passenger_fare.mean()) ** 2).sum()
    assert 1 - ss / st >= 0.8


def test_zone_demand_forecast(spark, mid_dir):
    f = jobs.zone_demand_forecast(spark, mid_dir).toPandas()
    assert (f.forecast >= 0).all() and f.forecast.notna().all()
    hours = (read_raw(spark, mid_dir, "hvfhv")
             .select("PULocationID", F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("h"))
             .groupBy("PULocationID", "h").count().toPandas())
    counts = {(z, pd.Timestamp(h)): n for z, h, n in zip(hours.PULocationID, hours.h, hours["count"])}
    base = np.array([counts.get((z, pd.Timestamp(t) - pd.Timedelta(hours=168)), 0)
                     for z, t in zip(f.PULocationID, f.hour_start)])
    assert np.mean(np.abs(f.actual_pickups - f.forecast)) <= np.mean(np.abs(f.actual_pickups - base))
