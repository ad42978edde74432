"""Reading rules of FHV CSV files with quoted fields, on made-up lines."""

import datetime as dt

from tripmart import schemas
from tripmart.sources.fhv_csv import load_fhv_csv, parse_lines
from tripmart.sources.lake import RawTable

T = dt.datetime(2019, 1, 2, 3, 4, 5)
START = "B1 ,2019-01-02 03:04:05,"


def lines_of(spark, texts, path="data/raw/fhv/2019/01/fhv.csv.gz"):
    return spark.createDataFrame([(path, number + 1, text) for number, text in enumerate(["header", *texts])],
                                 "file_path string, line_number long, line string")


def test_quoted_fields_and_bad_lines(spark, tmp_path):
    good = [START + ',7.0, 8 ,1,"B1,B2"\r', '"B1 ","2019-01-02 03:04:05","","7","8.00","1","B1 ""night"""', START + ",,,,"]
    bad = [START + ",7,8,1", START + ",7,8,1,B1,x", START + ',7,8,1,"B1', START + ",x,8,1,B1", START + "2019-01-02,7,8,1,B1", "  "]
    lines = lines_of(spark, [*good, "", "\r", *bad])
    found = parse_lines(lines).orderBy("line_number").collect()
    assert [row.reason for row in found] == [None] * 3 + ["field_count", "field_count", "open_quote", "PULocationID", "dropoff_datetime", "field_count"]
    assert [tuple(row)[2:9] for row in found[:3]] == [
        ("B1 ", T, None, 7, 8, "1", "B1,B2"), ("B1 ", T, None, 7, 8, "1", 'B1 "night"'), ("B1 ", T, None, None, None, None, None)]

    table = RawTable(str(tmp_path / "fhv"), schemas.FHV_RAW)
    for _ in range(2):
        assert load_fhv_csv(lines, table, str(tmp_path / "bad")).count() == len(good)
        assert spark.read.parquet(str(tmp_path / "bad")).count() == len(bad)
    assert {row.source_month for row in table.read(spark).collect()} == {"2019-01"}
