"""CSV reading rules on lines written by the test (all made up for the test)."""

import datetime as dt
import gzip

from tripmart.sources import csv as trip_csv

HEADER = ("vendorid,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,ratecodeid,"
          "store_and_fwd_flag,pulocationid,dolocationid,payment_type,fare_amount,extra,mta_tax,tip_amount,"
          "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
GOOD = "1,2020-07-01 10:00:00,2020-07-01 10:15:00,1,2.5,1,N,10,20,1,12.5,0,0.5,2,0,0.3,15.3,2.5"
DOT_ZERO = '2.0,2020-07-02 11:00:00,2020-07-02 11:05:00,1.0,1.0,1.0,"N",11,21,2.0,6,0,0.5,0,6.12,0.3,9.42,2.5'
PADDED = "1, 2020-07-03 12:00:00 ,2020-07-03 12:30:00, 2 ,3,1,Y,12,22, 1 ,20,1,0.5,4,0,0.3,25.8,2.5"
JUNK = "1,2020-07-04 13:00:00,2020-07-04 13:10:00,1,1.2,1,N,13,23,x,7,0,0.5,0,0,0.3,7.8,2.5"
HALF = "1,2020-07-05 14:00:00,2020-07-05 14:10:00,1,1.5"
FRACTION = "1.5,2020-07-06 15:00:00,2020-07-06 15:10:00,1,1,1,N,14,24,1,5,0,0.5,1,0,0.3,6.8,2.5"


def _write(path, lines, crlf):
    end = "\r\n" if crlf else "\n"
    with gzip.open(path, "wt", newline="") as fh:
        fh.write(end.join(lines) + end)


def test_typed_reading(spark, tmp_path):
    month = tmp_path / "raw" / "yellow" / "2020" / "07"
    month.mkdir(parents=True)
    _write(month / "a.csv.gz", [HEADER, GOOD, DOT_ZERO, PADDED, "", JUNK], crlf=True)
    _write(month / "b.csv.gz", [HEADER.upper(), HALF, FRACTION, ""], crlf=False)
    rows = {(r.PULocationID, r.VendorID): r for r in
            trip_csv.read_month_csv(spark, str(month), "yellow").collect()}
    assert len(rows) == 6
    dot = rows[(11, 2)]
    assert dot.passenger_count == 1 and dot.RatecodeID == 1 and dot.payment_type == 2
    assert dot.store_and_fwd_flag == "N" and dot.tolls_amount == 6.12
    padded = rows[(12, 1)]
    assert padded.passenger_count == 2 and padded.payment_type == 1
    assert padded.tpep_pickup_datetime == dt.datetime(2020, 7, 3, 12, 0, 0)
    junk = rows[(13, 1)]
    assert junk.payment_type is None and junk.fare_amount == 7.0
    half = rows[(None, 1)]
    assert half.trip_distance == 1.5 and half.payment_type is None
    assert rows[(14, None)].fare_amount == 5.0             # 1.5 is no vendor id; the rest is kept


def test_bad_lines(spark):
    path = "data/raw/yellow/2020/07/yellow_tripdata_2020_07_000.csv.gz"
    lines = [HEADER, GOOD, DOT_ZERO, PADDED, JUNK, HALF, FRACTION, "", "\r"]
    df = spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(lines)],
                               "file_path string, line_number long, line string")
    got = {(r.line_number, r.reason, r.first_bad_column) for r in trip_csv.bad_lines(df).collect()}
    assert got == {(5, "bad_value", "payment_type"), (6, "field_count", None), (7, "bad_value", "VendorID")}
