"""Plan shape: joins to the channel dimension become broadcasts at run time, live views push
their time range into the scan, and scoring runs without Python workers."""

from __future__ import annotations

from chatlens.plans import live, warehouse


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_join_is_broadcast_after_measuring(spark, small_dir):
    plan = _final_plan(warehouse.report_by_channel_job(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_live_range_reaches_the_scan(spark, small_dir):
    df = live.live_items_job(spark, small_dir, now=1778457599)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(window_ts,1778457299)" in plan
    assert "LessThanOrEqual(window_ts,1778457599)" in plan


def test_reports_run_without_python(spark, small_dir):
    plan = _final_plan(warehouse.report_daily_job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan


def test_dedup_combines_copies_before_the_shuffle(spark, odd_dir):
    from chatlens.operators import silver
    from chatlens.tables import read_table

    df = silver.dedup_chat(read_table(spark, odd_dir, "chat_log"))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    # A partial aggregate runs on each map task before the exchange, and no window sorts a
    # whole duplicate group in one task.
    assert "partial_min" in plan
    assert "Window" not in plan
