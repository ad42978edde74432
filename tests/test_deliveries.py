"""Comparing two deliveries of the same months, copies and NULLs included."""

from tripmart.plans.deliveries import compare_deliveries


def test_copies_nulls_and_signed_zeros(spark, tmp_path):
    schema = "a long, b double, source_month string"
    loaded = [(1, 0.0, "2019-01")] * 3 + [(None, None, "2019-01"), (2, 1.0, "2019-02")]
    again = [(1, -0.0, "2019-01")] * 2 + [(None, None, "2019-01"), (3, 1.0, "2019-01")]
    found = compare_deliveries(spark.createDataFrame(loaded, schema), spark.createDataFrame(again, schema), str(tmp_path / "differences"))
    assert sorted(map(tuple, found.collect())) == [("2019-01", 4, 4, 3, 1, 1), ("2019-02", 1, 0, 0, 1, 0)]
    assert sorted((row.a, row.change, row.copies) for row in spark.read.parquet(str(tmp_path / "differences")).collect()) == [
        (1, "removed", 1), (2, "removed", 1), (3, "added", 1)]
