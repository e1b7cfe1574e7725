"""Tests that submission scoring shuffles only the history it needs."""

from unittest import mock

from shelfcast import run
from shelfcast.operators import forecasts
from shelfcast.plans import evaluation
from tests.shop import SETTINGS


def test_history_is_rolled_up_by_item_and_only_validation_days_are_joined_to_forecasts(
    spark, shop_dir
):
    with (
        mock.patch.object(
            run, "roll_up_history", wraps=run.roll_up_history
        ) as roll_up_history_spy,
        mock.patch.object(
            forecasts, "with_actuals", wraps=forecasts.with_actuals
        ) as with_actuals_spy,
    ):
        evaluation.submission_score(spark, shop_dir, settings=SETTINGS)
    roll_up_history_spy.assert_called_once()
    assert (
        with_actuals_spy.call_args.args[1]
        .selectExpr("max(array_size(units))")
        .first()[0]
        == SETTINGS.horizon
    )
