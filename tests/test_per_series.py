from dataclasses import replace

import numpy as np
import pytest
from shelfcast.operators.submission import require_complete
from shelfcast.plans import baselines
from shelfcast.sources.tables import Table
from shelfcast.streaming.refresh import stream_forecast_intervals
from tests.shop import SETTINGS, write_table
from tests.support import to_indexed_pandas

TRAIN_END = SETTINGS.train_end
HORIZON = SETTINGS.horizon


def test_autoregression_matches_direct_least_squares_fit(spark, shop, shop_dir):
    result = to_indexed_pandas(
        baselines.autoregressive_recursive_forecast(spark, shop_dir, settings=SETTINGS),
        "lvl",
        "id",
        "h",
    )
    trainable_series = {
        key: units
        for key, units in shop.series().items()
        if (units[: TRAIN_END - 4] > 0).any()
    }
    assert set(result.index.droplevel("h")) == set(trainable_series)
    for key, units in trainable_series.items():
        values = list(units[np.argmax(units > 0) : TRAIN_END])
        design_matrix = [[1, *values[day - 4 : day]] for day in range(4, len(values))]
        weights = np.linalg.lstsq(
            np.vstack([design_matrix, np.eye(5)[1:]]), [*values[4:], 0, 0, 0, 0]
        )[0]
        for _ in range(HORIZON):
            values.append(weights @ [1, *values[-4:]])
        np.testing.assert_allclose(result.loc[key, "mean"], values[-HORIZON:])
        assert set(result.loc[key, "n_train"]) == {len(design_matrix)}
