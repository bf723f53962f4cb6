"""Physical plans stay on Spark's own operators: no Python evaluation, no
cartesian product, filters and column pruning reach the Parquet scan."""

import re

import pytest

from vintagelake.plans import jobs

READ_ONLY = [name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
             and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
             and name not in {"load_run", "backfill_run", "rerun_crashed_run", "catch_up_pending_runs",
                              "stream_landed_responses", "append_raw"}]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_uses_only_spark_operators(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert [op for op in FORBIDDEN if op in plan] == []


def test_series_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = plan_of(jobs.yield_curve(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*In\(series_id", plan)
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all("is_revised" not in r and "loaded_at" not in r for r in read)


def test_revision_history_shuffles_once(spark, data_dir):
    plan = plan_of(jobs.revision_history(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_windows_over_facts_are_partitioned_by_series(spark, data_dir):
    for name in ("rolling_avg", "momentum_signal", "surge_signal"):
        plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        windows = re.findall(r"Window \[[^\n]*?\], \[([^\]]*)\], \[", plan)
        assert windows and all("series_id" in w for w in windows), name


def test_gap_search_reads_two_fact_columns_and_windows_by_series(spark, data_dir):
    plan = plan_of(jobs.series_gaps(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<series_id:string,observation_date:date>" in plan
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(observation_date", plan)
    windows = re.findall(r"Window \[[^\n]*?\], \[([^\]]*)\], \[", plan)
    assert windows and all("series_id" in w for w in windows)


def test_staleness_combines_raw_rows_before_the_shuffle(spark, data_dir):
    plan = plan_of(jobs.stale_watermark_series(spark, f"{data_dir}/sf0.001"))
    first_exchange = plan.rindex("Exchange hashpartitioning")
    assert "partial_max" in plan[first_exchange:]
    windows = re.findall(r"Window \[[^\n]*?\], \[([^\]]*)\], \[", plan)
    assert windows and all(w.startswith("series_id") for w in windows)
