"""Tests for both forecast models on a sales file shorter than the configured history, with custom intervals."""

from dataclasses import replace

import numpy as np
import pytest

from shelfcast import Settings
from shelfcast.sources.tables import Table
from tests.shop import SETTINGS

HORIZON, LAST_DAY = SETTINGS.horizon, 259
TRAIN_END = LAST_DAY - HORIZON
INTERVALS = (99.5, 50, 97.5)
LABELS = "0.0025 0.0125 0.250 0.500 0.750 0.9875 0.9975".split()
LEVELS = np.array(LABELS, float)
MODELS = ("gaussian", "network")


def write_sales(shop, path, last_day):
    shop.with_counts(np.tile(shop.counts, 2)[:, :last_day]).history().to_csv(
        path, index=False
    )
    return str(path)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("sales_file")


def test_quantile_labels_use_three_decimals_or_more_when_needed():
    assert [
        quantile.label for quantile in Settings(intervals=INTERVALS).quantiles
    ] == LABELS
    assert [quantile.column for quantile in Settings(intervals=0.1).quantiles] == [
        "q4995",
        "q500",
        "q5005",
    ]
    assert Settings(intervals=[95.0, 99, 67, 50, 50]) == Settings()
    assert Settings(intervals=np.nextafter(100, 0)).quantiles[-1].z == pytest.approx(
        8.3, abs=0.1
    )
