"""Test the sort order and layout of files exported for downstream tools."""

from pathlib import Path

import pandas as pd
import pytest

from shelfcast.plans import evaluation, exploration, publishing
from shelfcast.sources.tables import Table
from tests.shop import SETTINGS, write_table
from tests.support import to_indexed_pandas, read_csv_parts

RUN_KEYS = ["id", "lvl", "origin_day"]


@pytest.fixture
def many_files(spark):
    """Disable AQE partition coalescing so that sort order is tested across multiple files."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def runs(shop):
    """Build two past runs of both models, including one series with missing variances and one unknown series."""
    series = [*shop.series(), (12, "nobody")]
    keys = pd.DataFrame(
        [(name, level, origin) for level, name in series for origin in (200, 214)],
        columns=RUN_KEYS,
    )
    return {
        "past_means": keys.assign(means=[[5.0, None]] * len(keys)),
        "past_variances": keys.assign(variances=[[4.0, 4.0]] * len(keys))[1:],
        "past_quantiles": keys.assign(h=15, scaled_quantiles=[[0.5] * 9] * len(keys)),
    }


def test_gaussian_files_are_sorted_by_level_and_audited(
    spark, shop, runs, tmp_path, out, many_files
):
    result = publishing.gaussian_submission(
        spark, shop.write(tmp_path, **runs), out, settings=SETTINGS
    ).toPandas()
    result[["series", "quantile", "split"]] = result["id"].str.rsplit(
        "_", n=2, expand=True
    )
    for origin, expected in result.groupby("origin_day"):
        written = read_csv_parts(
            f"{Table(spark, f'{out}/gaussian_files').locations[0]}/origin_day={origin}"
        )
        expected = expected.sort_values(
            ["split", "lvl", "series", "quantile"], ascending=[False, True, True, True]
        )
        assert written.equals(
            expected.loc[:, "id":"f14"]
            .reset_index(drop=True)
            .set_axis(written.columns, axis=1)
        )
        assert list(written.columns[:3]) == ["id", "F1", "F2"]

    audit = to_indexed_pandas(
        Table(spark, f"{out}/gaussian_file_audit").read(), "origin_day", "h"
    )
    assert audit.loc[200, "all_non_negative"].tolist() == [True] + [False] * 13
    assert Table(spark, f"{out}/unpaired_forecasts").read().select(
        RUN_KEYS
    ).collect() == [("Total_X", 1, 200)]


def test_network_files_are_sorted_by_id_and_exclude_unknown_series(
    spark, shop, runs, tmp_path, out, many_files
):
    publishing.rescaled_quantile_submission(
        spark, shop.write(tmp_path, **runs), out, settings=SETTINGS
    )
    ids = list(
        read_csv_parts(
            f"{Table(spark, f'{out}/network_files').locations[0]}/origin_day=214"
        )["id"]
    )
    assert ids == sorted(
        ids, key=lambda row_id: (row_id.endswith("evaluation"), row_id)
    )
    assert len(ids) == 18 * len(shop.series())
    assert {
        row.id for row in Table(spark, f"{out}/unknown_series").read().collect()
    } == {"nobody"}


def test_invalid_quantile_arrays_are_quarantined_without_duplicates(
    spark, tmp_path, out
):
    arrays = [[1.0] * 9, [1.0] * 8, None, [1.0] * 8 + [float("inf")]]
    forecasts = pd.DataFrame(
        {
            "id": "a_X",
            "lvl": 10,
            "origin_day": 9,
            "h": [1, 2, 3, 4],
            "scaled_quantiles": arrays,
        }
    )
    write_table(pd.concat([forecasts, forecasts]), tmp_path / "past_quantiles.parquet")
    assert [
        row.h
        for row in publishing.quantile_crossing_repair(
            spark, str(tmp_path), out
        ).collect()
    ] == [1]
    reasons = to_indexed_pandas(Table(spark, f"{out}/unusable_quantiles").read(), "h")[
        "reason"
    ]
    assert reasons.to_dict() == {2: "wrong_length", 3: "wrong_length", 4: "not_finite"}


def test_reloading_run_overwrites_only_that_run(spark, shop, runs, tmp_path, out):
    def archive_and_count_by_run():
        archive_df = evaluation.quantile_archive(
            spark, str(tmp_path), out, settings=SETTINGS
        )
        return archive_df.toPandas().groupby(["model", "origin_day"]).size().to_dict()

    shop.write(tmp_path, **runs)
    before = archive_and_count_by_run()
    for name, table in runs.items():
        write_table(table[:1], tmp_path / f"{name}.parquet")
    assert len(before) == 4 and archive_and_count_by_run() == before | {
        ("network", 200): 9
    }


def test_export_is_globally_sorted_across_part_files(spark, shop_dir, out, many_files):
    exploration.active_panel_export(spark, shop_dir, out, settings=SETTINGS)
    parts = sorted(
        Path(Table(spark, f"{out}/active_panel").locations[0]).glob("part-*")
    )
    panel = pd.concat(map(pd.read_parquet, parts), ignore_index=True)
    assert len(parts) > 1 and panel.equals(panel.sort_values(["id", "lvl", "day"]))
    assert list(panel["position"]) == list(range(1, len(panel) + 1))


def test_sample_has_complete_series_and_weights_sum_to_population_size(
    spark, shop, shop_dir, out
):
    sample = to_indexed_pandas(
        exploration.series_trial_sample(
            spark, shop_dir, out, settings=SETTINGS, per_level=2
        ),
        "lvl",
        "id",
    )
    stored = to_indexed_pandas(
        Table(spark, f"{out}/trial_sample").read(), "lvl", "id", "day"
    )["units"].unstack()
    assert len(sample) == 23 and sample["weight"].sum() == len(shop.series())
    assert stored.values.tolist() == [list(shop.series()[key]) for key in sample.index]
