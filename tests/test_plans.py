"""Plan checks: every batch job stays in the JVM (no Python UDF operators)
and keyed work never funnels through a single partition."""

import pytest

from tickstats.plans import batch

JOBS = [
    "parse_ticks", "rejected_messages", "reject_counts", "tick_points", "message_window_returns",
    "arrival_time_returns", "history_scan", "clean_history", "history_rejects", "history_seed",
    "newest_first", "risk_report", "return_correlations", "return_stats", "return_shape", "feed_quality", "bar_gaps", "history_coverage",
    "tick_returns", "derive_history", "daily_return_stats", "window_returns", "tumbling_returns",
    "window_fold", "rewindow_returns", "return_points", "union_history", "return_stats_global",
    "running_stats", "latest_stats", "stats_points",
]
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_and_no_single_partition(spark, data_dir, name):
    plan = physical_plan(getattr(batch, name)(spark, f"{data_dir}/sf0.001"))
    for op in PYTHON_OPERATORS:
        assert op not in plan, f"{name} runs Python: {op}"
    if name != "return_stats_global":
        assert "SinglePartition" not in plan, f"{name} has a single-partition exchange"


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = physical_plan(batch.window_returns(spark, f"{data_dir}/sf0.001"))
    assert "ingested_at" not in plan
    plan = physical_plan(batch.clean_history(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)" in plan or "GreaterThan(line_no,1)" in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = physical_plan(batch.newest_first(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_payloads_are_parsed_once(spark):
    from tickstats.operators import parse_ticks

    messages = spark.createDataFrame([(1, "{}")], "message_id long, value string")
    plan = parse_ticks(messages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert 0 < plan.count("RLIKE") <= 10


def test_window_returns_shuffle_bars_once(spark, data_dir):
    plan = physical_plan(batch.window_returns(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange") == 1
