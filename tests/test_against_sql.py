"""Every query with an exact answer matches its reference SQL run in DuckDB."""

import pytest

from compare import assert_same, duck
from tripmart.plans import build, staging


FAILING_ON_ODD = {"quality_report", "build_all"}


def test_new_york_session_keeps_keys(spark, small_dir):
    """Keys and months do not depend on the session time zone."""
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same(build.stg_green_trips(spark, small_dir), duck(small_dir), staging.STG_GREEN_TRIPS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
