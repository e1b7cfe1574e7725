"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from shelfcast.cli import JOBS


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(job):
        JOBS[job](spark, sample_dir).explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", 100_000)
    # Disable AQE because an adaptive plan only shows reused exchanges after execution.
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield explain
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "job", ["event_demand_lift", "price_coverage_gaps", "series_model_comparison"]
)
def test_day_columns_are_scanned_once_and_processed_in_jvm(plan, job):
    plan_text = plan(job)
    assert sorted(map(int, re.findall(r"\bd_([0-9]+):int", plan_text))) == list(
        range(1, 1942)
    )
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan_text
    )


def test_no_shuffle_of_daily_rows_after_exploding_series(plan):
    assert (
        plan("event_demand_lift").count("Exchange hash")
        == plan("series_scale_profile").count("Exchange hash")
        == 2
    )


def test_item_levels_shuffle_once_and_upper_levels_reuse_exchange(plan):
    item_plan, upper_plan = re.split(
        r"\n\+- ",
        plan("hierarchy_rollup").partition("Union")[2].replace("\n      ", "\n"),
    )
    assert (
        item_plan.count("Exchange") == 1
        and "ReusedExchange" in upper_plan
        and "FileScan" not in upper_plan
    )


@pytest.mark.parametrize(
    "job", ["pinball_loss_by_level", "bottom_up_moments", "coherent_quantile_forecast"]
)
def test_tables_that_grow_with_input_are_not_broadcast(plan, job):
    assert "Broadcast" not in plan(job)


def test_free_text_column_is_pruned_from_till_scans(plan):
    assert "remark" not in plan("scan_history_reconcile")


@pytest.mark.parametrize("job", ["worst_forecast_series", "submission_preview"])
def test_top_n_limit_is_applied_before_shuffle(plan, job):
    assert re.search(r"WindowGroupLimit .*Partial", plan(job))
