"""Refreshing fact and mart after a month is delivered again."""

import datetime as dt

import pytest

from tripmart import schemas
from tripmart.plans import core, marts, refresh
from tripmart.sources.catalog import Warehouse
from tripmart.sources.lake import RawTable, backfill


def trips(spark, path, *pickups):
    """A monthly file of yellow trips from zone 1 to zone 2, made up for the test."""
    values = {"VendorID": 1, "PULocationID": 1, "DOLocationID": 2, "fare_amount": 5.0, "total_amount": 6.0}
    rows = [tuple((values | {"tpep_pickup_datetime": at, "tpep_dropoff_datetime": at}).get(name)
                  for name in schemas.YELLOW_RAW.names) for at in pickups]
    spark.createDataFrame(rows, schemas.YELLOW_RAW).drop("source_month").write.parquet(path)
    return path


def test_empty_file_empties_its_month(spark, tmp_path):
    table = RawTable(str(tmp_path / "yellow"), schemas.YELLOW_RAW)
    first = trips(spark, str(tmp_path / "first"), dt.datetime(2019, 1, 5))
    other = trips(spark, str(tmp_path / "other"), dt.datetime(2019, 2, 5))
    assert backfill(spark, table, [("2019-01", first), ("2019-02", other)], "2019-01", "2019-02").count() == 2
    left = backfill(spark, table, [("2019-01", trips(spark, str(tmp_path / "empty")))], "2019-01", "2019-02")
    assert [row.source_month for row in left.collect()] == ["2019-02"]


def test_refresh_after_a_stop_equals_a_full_build(spark, tmp_path, monkeypatch):
    """The new file lacks two trips, one of them the only one of its pickup month."""
    kept, withdrawn, alone = dt.datetime(2019, 1, 5), dt.datetime(2019, 1, 6), dt.datetime(2008, 12, 31)
    tables = {"green": RawTable(str(tmp_path / "green"), schemas.GREEN_RAW),
              "yellow": RawTable(str(tmp_path / "yellow"), schemas.YELLOW_RAW)}
    backfill(spark, tables["yellow"], [("2019-01", trips(spark, str(tmp_path / "old"), kept, withdrawn, alone))],
             "2019-01", "2019-01")
    zones = spark.createDataFrame([(1, "Queens", "Here", "Boro Zone"), (2, "Bronx", "There", "Boro Zone")],
                                  "LocationID long, Borough string, Zone string, service_zone string")
    store = Warehouse(spark, str(tmp_path / "refreshed"), "refresh_after_stop")
    assert refresh.build_from_raw(spark, *tables.values(), zones, store).count() == 2
    delivery = [("yellow", "2019-01", trips(spark, str(tmp_path / "new"), kept))]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(core, "fact_trips", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_changed_months(spark, tables, delivery, zones, store)
    mart = refresh.refresh_changed_months(spark, tables, delivery, zones, store).collect()
    assert [row.total_monthly_trips for row in mart] == [1]
    assert [row.total_monthly_trips for row in marts.top_revenue_zones(store.table("monthly_revenue")).collect()] == [1]
    assert store.table("fact_trips").columns == core.FACT_COLUMNS
    assert [row.pickup_datetime for row in refresh.read_fact(spark, store).collect()] == [kept]
    rebuilt = refresh.build_from_raw(spark, *tables.values(), zones, Warehouse(spark, str(tmp_path / "full"), "full_build"))
    assert mart == rebuilt.collect()


def test_a_full_build_replaces_the_refreshed_tables_and_back(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "store"), "published_names")
    first = spark.range(3)
    first.write.parquet(str(tmp_path / "data"))
    store.save(spark.range(2), "numbers")
    store.publish("numbers", str(tmp_path / "data"), ["id"])
    assert store.table("numbers").count() == 3
    assert store.save(spark.range(5), "numbers").count() == 5
