"""Property checks on generated inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart import schemas
from tripmart.functions import base_id, base_id_udf
from tripmart.plans import core, staging
from tripmart.plans.options import Options

BASES = st.one_of(
    st.none(),
    st.text(alphabet="B0123456789x -", min_size=0, max_size=8),
    st.integers(min_value=0, max_value=10**12).map(lambda n: f"B{n:05d}"),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(BASES, min_size=1, max_size=40))
def test_base_id_native_matches_python(spark, bases):
    df = spark.createDataFrame([(b,) for b in bases], "b string")
    rows = df.select(base_id("b").alias("n"), base_id_udf("b").alias("p")).collect()
    assert all(r.n == r.p for r in rows)


def test_separate_fees_keeps_both_columns(spark):
    t0 = dt.datetime(2020, 5, 1, 12, 0, 0)
    y = {f.name: None for f in schemas.YELLOW_RAW.fields}
    y.update(VendorID=1, tpep_pickup_datetime=t0, PULocationID=1, DOLocationID=1, airport_fee=1.25, source_month="2020-05")
    yellow = spark.createDataFrame([tuple(y[f.name] for f in schemas.YELLOW_RAW.fields)], schemas.YELLOW_RAW)
    green = spark.createDataFrame([], schemas.GREEN_RAW)
    zones = spark.createDataFrame([(1, "Queens", "A", "Boro Zone")], schemas.ZONES)
    opts = Options(separate_fees=True, money_scale=2)
    fact = core.fact_trips(staging.stg_green(green, opts), staging.stg_yellow(yellow, opts), core.dim_zones(zones), opts)
    row = fact.first()
    assert "airport_fee" in fact.columns and row.ehail_fee is None and float(row.airport_fee) == 1.25
