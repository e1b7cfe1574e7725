"""Test helpers for inspecting stored output and simulating mid-job failures."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from shelfcast.functions.quantiles import QUANTILE_LEVELS
from shelfcast.sources.files import Folder

LEVELS = np.array(QUANTILE_LEVELS)


@contextmanager
def expect_crash_before_commit(table: str, commits_allowed: int = 0) -> Iterator[None]:
    """Simulate a crash just before a commit to the given table and assert that the block raises."""
    original_publish = Folder.publish_text
    commit_attempts = []

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}"):
            commit_attempts.append(name)
            if len(commit_attempts) > commits_allowed:
                raise RuntimeError("stopped by the test")
        original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped by the"
    ):
        yield


def to_indexed_pandas(df: DataFrame, *key_columns: str) -> pd.DataFrame:
    """Convert a DataFrame to pandas, indexed and sorted by the key columns. Keys must be unique."""
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(key_columns), verify_integrity=True)
        .sort_index()
    )


def read_csv_parts(folder: str | Path) -> pd.DataFrame:
    """Read and concatenate a folder's CSV part files in filename order."""
    parts = sorted(Path(folder).glob("part-*.csv"))
    return pd.concat(
        [pd.read_csv(part, float_precision="round_trip") for part in parts],
        ignore_index=True,
    )


def pinball_loss(error: np.ndarray, level: np.ndarray | float = LEVELS) -> np.ndarray:
    return np.maximum(level * error, (level - 1) * error)


def to_quantile_matrices(
    submission_df: DataFrame,
) -> dict[tuple[int, str, str], np.ndarray]:
    """Convert a wide submission to one (step, quantile) matrix per level, series and split."""
    submission = to_indexed_pandas(submission_df, "lvl", "id")
    keys = [(level, *row_id.rsplit("_", 2)[::2]) for level, row_id in submission.index]
    return {
        key: group.to_numpy().T
        for key, group in submission.groupby(pd.Series(keys, submission.index))
    }
