"""Tasks over large tables: what they hold and move does not grow with the table."""

import re

import pytest
from test_plans import plan_of
from vintagelake.functions import rows
from vintagelake.plans import jobs

DEALT_BY_ROWS = ["revision_history", "observation_versions", "first_release_revisions", "vintage_revision_summary", "point_in_time_panel",
                 "table_violations"]


@pytest.mark.parametrize("name", DEALT_BY_ROWS)
def test_partitions_follow_the_number_of_rows(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 100)
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert max(map(int, re.findall(r"hashpartitioning\(series_id#\d+, observation_date#\d+, (\d+)\), REPARTITION_BY_NUM", plan)), default=0) > 10


@pytest.mark.parametrize("name", ["observation_versions", "first_release_revisions", "vintage_revision_summary", "point_in_time_panel"])
def test_tasks_do_not_keep_the_rows_they_send_or_group(spark, data_dir, monkeypatch, name):
    # So many partitions that tasks would sort their whole input by partition; then one sort is all that holds rows.
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 10)
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert re.findall(r"hashpartitioning\(series_id#\d+, observation_date#\d+, (\d+)\), REPARTITION_BY_NUM", plan) == ["200"]
    assert not re.search(r"HashAggregate\(keys=\[series_id#\d+, observation_date#\d+, vintage_date", plan)


def test_forecasts_do_not_multiply_the_months(spark, data_dir):
    # One fills the holes of the panel, one makes the twelve months of a forecast.
    assert len(re.findall(r"Generate explode|Generate posexplode", plan_of(jobs.forecast_series(spark, f"{data_dir}/sf0.001")))) == 2


def test_median_distances_are_compiled(spark, data_dir):
    assert "lambda" not in plan_of(jobs.suspicious_values(spark, f"{data_dir}/sf0.001"))
