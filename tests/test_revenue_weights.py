"""Tests that scoring computes revenue only for the days used to weight the series."""

from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size

from shelfcast.operators.hierarchy import roll_up
from shelfcast.operators.prices import with_daily_revenue
from shelfcast.plans import evaluation
from shelfcast.run import Run
from shelfcast.sources import schemas
from tests.shop import SETTINGS


def test_recent_revenue_handles_overlapping_and_out_of_range_windows(spark, shop_dir):
    run = Run(spark, shop_dir, settings=SETTINGS)
    last_day = SETTINGS.observed_end
    revenue_df = with_daily_revenue(
        run.inputs.history_spans(last_day),
        run.inputs.read(schemas.PRICES),
        run.calendar,
    )
    origins = [3, 100, 105, last_day, last_day + 5]
    expected = {
        (origin, row.lvl, row.id): sum(
            row.revenue[max(0, origin - SETTINGS.horizon) : origin]
        )
        for row in roll_up(revenue_df, last_day, ["revenue"], offset="offset").collect()
        for origin in origins
    }
    result = {
        row[:3]: sum(row.revenue)
        for row in evaluation._recent_revenue(run, origins).collect()
    }
    assert any(expected.values()) and result == pytest.approx(expected)
    assert evaluation._recent_revenue(run, []).collect() == []


def test_submission_score_rolls_up_one_horizon_of_revenue(spark, shop_dir):
    with mock.patch.object(evaluation, "roll_up", wraps=roll_up) as roll_up_spy:
        evaluation.submission_score(spark, shop_dir, settings=SETTINGS)
    assert (
        roll_up_spy.call_args.args[0].agg(F.max(array_size("revenue"))).first()[0]
        == SETTINGS.horizon
    )
