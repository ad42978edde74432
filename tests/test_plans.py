"""Physical plans of the main models have the shape they are designed for."""

from tripmart.plans import build, core, jobs


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_plan(spark, small_dir):
    plan = _plan(core.monthly_revenue(build.fact_trips_frame(spark, small_dir)))
    assert plan.count("BroadcastHashJoin") >= 2          # zones never shuffle the trips
    assert "SortMergeJoin" not in plan
    assert "WindowGroupLimit" in plan                     # dedupe keeps one row per key before the shuffle
    assert "partial_sum" in plan                          # map-side partial aggregation
    assert "EvalPython" not in plan                       # no Python in the hot path


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.hvfhv_by_license(spark, small_dir))
    assert "PushedFilters: [IsNotNull(hvfhs_license_num), EqualTo(hvfhs_license_num,HV0003)]" in plan


def test_columns_are_pruned(spark, small_dir):
    plan = _plan(jobs.late_file_rows(spark, small_dir))
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,source_month:string>" in plan


def test_udf_only_where_asked(spark, small_dir):
    assert "EvalPython" not in _plan(jobs.hvfhv_base_ids(spark, small_dir))
    assert "ArrowEvalPython" in _plan(jobs.base_id_udf(spark, small_dir))
