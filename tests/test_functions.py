"""Column functions on small hand-written inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import (base_id, base_id_udf, clean_field, month_start, parse_field, payment_code,
                                payment_description, register_functions, shared_ride_description,
                                surrogate_key, to_numeric)


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.3,), (0.5,), (2.5,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(to_numeric("x")).collect()]
    assert got == [Decimal(0), Decimal(1), Decimal(3), Decimal(-3), None]
    kept = [r[0] for r in df.select(to_numeric("x", 2)).collect()]
    assert kept[:4] == [Decimal("0.30"), Decimal("0.50"), Decimal("2.50"), Decimal("-2.50")]


def test_payment_codes_and_labels(spark):
    df = spark.createDataFrame([("1",), ("5",), ("7",), (None,), ("x",)], "p string")
    rows = df.select(payment_code("p"), payment_description("p")).collect()
    assert [r[0] for r in rows] == [1, 5, 7, 0, 0]
    assert [r[1] for r in rows] == ["Credit card", "Unknown", "EMPTY", "EMPTY", "EMPTY"]


def test_shared_ride_flag(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("2",), ("Y",), (None,)], "f string")
    got = [r[0] for r in df.select(shared_ride_description("f")).collect()]
    assert got == ["Shared", "Shared", "Non-Shared", "Non-Shared", "Non-Shared"]


def test_trip_key(spark):
    df = spark.createDataFrame([(1, dt.datetime(2019, 1, 1, 0, 46, 40))], "v long, t timestamp_ntz")
    key = df.select(surrogate_key(("v", T.LongType()), ("t", T.TimestampNTZType()))).first()[0]
    assert key == "17cc964b58325bf46cb554b69ad4e58b"


def test_clock_change_keeps_key_and_month(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    df = spark.sql("SELECT 1L AS v, timestamp_ntz'2019-03-10 02:30:00' AS t")
    out = []
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        out.append(df.select(surrogate_key(("v", T.LongType()), ("t", T.TimestampNTZType())),
                             month_start("t").cast("string")).first())
    spark.conf.set("spark.sql.session.timeZone", old)
    assert out[0] == out[1]
    assert out[0][1] == "2019-03-01 00:00:00"


def test_base_id_native_and_udf_agree(spark):
    bases = ["B02884", "B02875", "B00007", "B99999", None, "Bxx", "B", "b00014", "B-12"]
    df = spark.createDataFrame([(b,) for b in bases], "b string")
    rows = df.select(base_id("b"), base_id_udf("b")).collect()
    assert [r[0] for r in rows] == ["s/b44", "e/b3b", "s/007", "e/1869f", None, None, None, "s/00e", None]
    assert all(r[0] == r[1] for r in rows)


def test_csv_fields(spark):
    df = spark.createDataFrame([(' "N" ',), ("1.0",), ("1.5",), (" 5 ",), ("x",), ("",), ("7\r",)], "s string")
    rows = df.select(clean_field(F.col("s")).alias("c")).select(
        "c", parse_field(F.col("c"), T.LongType()).alias("n")).collect()
    assert [r.c for r in rows] == ["N", "1.0", "1.5", "5", "x", None, "7"]
    assert [r.n for r in rows] == [None, 1, None, 5, None, None, 7]


def test_sql_functions(spark):
    register_functions(spark)
    row = spark.sql("SELECT payment_type_description('2'), shared_ride_description('1.0'), payment_code(NULL)").first()
    assert tuple(row) == ("Cash", "Shared", 0)


def test_whole_numbers_are_read_strictly(spark):
    texts = ["7", "-7", "+7", "7.0", "7.5", "1e3", "1.0000000001", "7.", "x", "99999999999999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(parse_field(F.col("t"), T.LongType())).collect()]
    assert got == [7, -7, 7, 7, None, None, None, None, None, None]
