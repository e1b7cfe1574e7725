"""Tests that streaming jobs match their reference SQL regardless of batching, arrival order and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from shelfcast import Settings, StreamSettings
from shelfcast.cli import JOBS
from shelfcast.sources import schemas
from shelfcast.sources.keyed import KeyedTable
from tests.compare import assert_same_rows, run_named_query
from tests.shop import SETTINGS, build_scans, write_table
from tests.support import expect_crash_before_commit

ONE_FILE_PER_BATCH_SETTINGS = Settings(stream=StreamSettings(files_per_batch=1))


@pytest.fixture
def replay(spark, rough_dir, tmp_path, out):
    """Replay each input stream as three shuffled, overlapping files, optionally crashing the job during the second.

    The last file's modification time is backdated by 40 days to simulate a late upload moved into the source directory.
    """

    def run_replay(job_name, source_tables, crash_table=None, commits_allowed=2):
        input_dir = tmp_path / "inputs"
        shutil.copytree(
            rough_dir,
            input_dir,
            ignore=lambda *_: [f"{table}.parquet" for table in source_tables],
        )

        def write_part(part):
            for seed, table in enumerate(source_tables):
                rows = pq.read_table(Path(rough_dir) / f"{table}.parquet")
                shuffled_indices = np.random.default_rng(seed).permutation(len(rows))
                part_indices = np.append(
                    np.array_split(shuffled_indices, 3)[part], shuffled_indices[:10]
                )
                (input_dir / f"{table}.parquet").mkdir(exist_ok=True)
                pq.write_table(
                    rows.take(part_indices),
                    input_dir / f"{table}.parquet" / f"{part}.parquet",
                )
                if part == 2:
                    os.utime(
                        input_dir / f"{table}.parquet" / "2.parquet",
                        (time.time() - 40 * 86_400,) * 2,
                    )

        def run_job():
            return JOBS[job_name](
                spark, str(input_dir), out, settings=ONE_FILE_PER_BATCH_SETTINGS
            )

        write_part(0)
        write_part(1)
        if crash_table:
            with expect_crash_before_commit(f"{crash_table}/changes", commits_allowed):
                run_job()
        else:
            run_job()
        write_part(2)
        result = run_job().toArrow()
        assert result.num_rows > 0
        assert_same_rows(result, run_named_query(job_name, rough_dir))
        return result.to_pandas()

    return run_replay


def test_daily_units(spark, replay, rough_dir, out):
    totals = replay("stream_daily_units", ["till_scans"], "daily_units")
    uncounted = spark.read.parquet(f"{out}/uncounted_scans").toPandas()
    n_scans = pd.read_parquet(Path(rough_dir) / "till_scans.parquet")[
        "scan_id"
    ].nunique()
    assert (
        set(uncounted["reason"]) == {"null_units", "no_day"}
        and totals["n_scans"].sum() + len(uncounted) == n_scans
    )


def test_hierarchy_rollup(replay):
    replay("stream_hierarchy_rollup", ["till_scans"], "series_units")


def test_day_close(spark, replay, out):
    store_days = replay("stream_day_close", ["till_scans"], "store_days")
    late_scans = spark.read.parquet(f"{out}/late_scans").toPandas()
    assert (
        late_scans["scan_id"].is_unique
        and len(late_scans) == store_days["late_scans"].sum()
    )


def test_lag_window(replay):
    replay("stream_lag_window", ["till_scans"], "lag_windows")


def test_forecast_breaches(replay):
    replay("stream_forecast_breaches", ["till_scans"], "open_alerts")


def test_scale_refresh_recovers_from_crash_between_table_commits(spark, replay, out):
    replay("stream_scale_refresh", ["count_revisions"], "revised_cells")
    assert "unknown_day" in {
        row.reason
        for row in KeyedTable(spark, f"{out}/refused_revisions").read().collect()
    }


def test_price_refresh_recovers_from_crash_between_table_commits(spark, replay, out):
    replay("stream_price_refresh", ["csv_lines"], "state_prices")
    malformed = spark.read.parquet(f"{out}/malformed_price_lines").collect()
    assert {"bad_price", "bad_week"} < {row.reason for row in malformed}


def test_forecast_intervals(replay):
    replay("stream_forecast_intervals", ["past_means", "past_variances"])


def test_state_prices_update_when_initial_prices_change(spark, tmp_path, out):
    line = {
        "line_id": 1,
        "kind": "prices",
        "file_name": "f",
        "issued_at": pd.Timestamp(0),
        "raw_line": "S_1,a,7,2",
    }
    write_table(pd.DataFrame([line]), tmp_path / "csv_lines.parquet")
    for price, expected_mean in ((4.0, 3.0), (8.0, 5.0)):
        initial_price_row = {
            "store_id": "S_2",
            "item_id": "a",
            "wm_yr_wk": 7,
            "sell_price": price,
        }
        write_table(
            pd.DataFrame([initial_price_row]), tmp_path / "weekly_prices.parquet"
        )
        assert JOBS["stream_price_refresh"](spark, str(tmp_path), out).collect() == [
            ("S", "a", 7, expected_mean, 2, 1)
        ]


def test_product_return_retracts_alert(spark, shop, tmp_path, out):
    forecast = {
        "id": "TEA_1_001_NO_1",
        "lvl": 12,
        "origin_day": 280,
        "h": 1,
        "scaled_quantiles": [1.0] * 9,
    }
    input_dir = shop.write(tmp_path, past_quantiles=pd.DataFrame([forecast]))
    source_dir = tmp_path / "till_scans.parquet"
    source_dir.mkdir()
    open_alert_counts = []
    for scan_id, units in enumerate((500, -499)):
        write_table(
            build_scans(shop, (scan_id, "TEA_1_001", 281, units)),
            source_dir / f"{scan_id}.parquet",
        )
        open_alert_counts.append(
            JOBS["stream_forecast_breaches"](
                spark, input_dir, out, settings=SETTINGS
            ).count()
        )
    assert open_alert_counts == [1, 0]


def test_polling_job_starts_on_empty_source_and_ingests_csv_files_until_stopped(
    spark, shop, tmp_path, out
):
    input_dir = shop.write(tmp_path)
    source_dir = tmp_path / "till_scans.csv"
    source_dir.mkdir()
    assert (
        JOBS["stream_daily_units"](spark, input_dir, out, settings=SETTINGS).count()
        == 0
    )

    polling_settings = replace(SETTINGS, stream=StreamSettings(poll_seconds=1))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_daily_units"], spark, input_dir, out, settings=polling_settings
        )
        try:
            for scan_number in (1, 2):
                rows = build_scans(shop, (scan_number, "TEA_1_001", 281, 5))
                rows[list(schemas.TABLE_SCHEMAS[schemas.SCANS])].to_csv(
                    tmp_path / "upload", index=False
                )
                (tmp_path / "upload").rename(source_dir / f"{scan_number}.csv")
                deadline = time.monotonic() + 120
                while (
                    KeyedTable(spark, f"{out}/daily_units")
                    .read()
                    .where(f"n_scans = {scan_number}")
                    .isEmpty()
                ):
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result().collect() == [("TEA_1_001", "NO_1", 281, 10, 2)]
