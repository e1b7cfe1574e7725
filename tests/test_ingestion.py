"""Test the tables written by the ingestion and merge jobs. All CSV lines and scans are synthetic."""

import time
from pathlib import Path

import numpy as np
import pandas as pd

from shelfcast.plans import ingestion
from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.tables import Table
from tests.shop import SETTINGS, build_revisions, build_scans, write_table
from tests.support import to_indexed_pandas, read_csv_parts, expect_crash_before_commit

CELL = ["item_id", "store_id", "day"]


def build_incoming_lines(kind, *rows):
    """Build incoming CSV lines from (id, text) tuples. Higher ids get later timestamps."""
    table = pd.DataFrame(rows, columns=["line_id", "raw_line"])
    return table.assign(
        kind=kind,
        file_name="inbox.csv",
        issued_at=pd.to_datetime(table["line_id"], unit="D"),
    )


def test_incremental_sales_load_ignores_duplicate_and_stale_lines(spark, tmp_path, out):
    def make_line(item, count):
        return ",".join(
            [
                "label",
                item,
                "d",
                "c",
                "NO_1",
                "NO",
                "",
                *[count] * (SETTINGS.observed_end - 1),
            ]
        )

    for batch in (
        [(5, make_line("a", "2")), (6, "cut,off")],
        [(4, make_line("a", "1")), (6, "cut,off"), (7, make_line("b", "3"))],
    ):
        write_table(
            build_incoming_lines("history", *batch), tmp_path / "csv_lines.parquet"
        )
        ingestion.history_csv_ingest(spark, str(tmp_path), out, settings=SETTINGS)

    stored = to_indexed_pandas(
        KeyedTable(spark, f"{out}/incoming_history").read(), *CELL
    )["units"].unstack()
    assert stored.shape == (2, SETTINGS.observed_end) and stored[1].isna().all()
    assert stored.mean(axis=1).tolist() == [2, 3]
    rejected_df = KeyedTable(spark, f"{out}/rejected_history_lines").read()
    assert rejected_df.select("file_name", "raw_line", "reason").collect() == [
        ("inbox.csv", "cut,off", "field_count")
    ]


def test_price_ingest_is_idempotent(spark, tmp_path, out):
    write_table(
        build_incoming_lines("prices", (1, "s,i,7,1.5"), (2, "s,i,7,free"), (3, None)),
        tmp_path / "csv_lines.parquet",
    )
    for _ in range(2):
        ingestion.price_csv_ingest(spark, str(tmp_path), out)
    assert KeyedTable(spark, f"{out}/incoming_prices").read().select(
        "sell_price"
    ).collect() == [(1.5,)]
    rejected = to_indexed_pandas(
        KeyedTable(spark, f"{out}/rejected_price_lines").read(), "line_id"
    )
    assert rejected["reason"].to_dict() == {2: "bad_price", 3: "field_count"}


def test_price_upsert_is_crash_safe_and_ignores_stale_updates(
    spark, shop, tmp_path, out
):
    input_dir = shop.write(
        tmp_path, csv_lines=build_incoming_lines("prices", (9, "s,i,7,9.0"))
    )
    with expect_crash_before_commit("store_prices/changes"):
        ingestion.price_upsert(spark, input_dir, out)
    assert KeyedTable(spark, f"{out}/store_prices").read().count() == len(shop.prices)
    ingestion.price_upsert(spark, input_dir, out)

    write_table(
        build_incoming_lines("prices", (1, "s,i,7,1.0"), (2, "s,i,8,2.0")),
        tmp_path / "csv_lines.parquet",
    )
    merged_df = ingestion.price_upsert(spark, input_dir, out)
    assert sorted(
        merged_df.where("action != 'kept'").select("wm_yr_wk", "sell_price").collect()
    ) == [(7, 9.0), (8, 2.0)]

    write_table(
        shop.prices[:1].assign(store_id="s", item_id="i", wm_yr_wk=7),
        tmp_path / "weekly_prices.parquet",
    )
    merged_df = ingestion.price_upsert(spark, input_dir, out).select(
        "sell_price", "action"
    )
    assert sorted(merged_df.collect()) == [(2.0, "inserted"), (9.0, "updated")]


def test_revision_merge_handles_out_of_order_revisions(spark, shop, tmp_path, out):
    newer = build_revisions(
        (5, "TEA_1_001", "NO_1", 3, 77),
        (6, "TEA_1_001", "NO_2", 9, None),
        (7, "gone", "NO_1", 3, 1),
    )
    older = build_revisions(
        (1, "TEA_1_001", "NO_1", 3, 11),
        (2, "nobody", "NO_1", 3, 1),
        (3, "TEA_1_001", "NO_1", 999, 1),
    )
    input_dir = shop.write(tmp_path)
    for batch in (newer, older):
        write_table(batch, tmp_path / "count_revisions.parquet")
        change_log_df = ingestion.history_revision_merge(
            spark, input_dir, out, settings=SETTINGS
        )
    assert sorted(change_log_df.select("revision_id", "n_revisions").collect()) == [
        (5, 2),
        (6, 1),
    ]

    expected = shop.counts.copy()
    expected[0, 2], expected[1, 8] = 77, np.nan
    stored = to_indexed_pandas(KeyedTable(spark, f"{out}/daily_history").read(), *CELL)[
        "units"
    ].unstack()
    np.testing.assert_array_equal(
        stored.loc[list(zip(shop.keys["item_id"], shop.keys["store_id"]))], expected
    )
    rejected = to_indexed_pandas(
        Table(spark, f"{out}/rejected_revisions").read(), "revision_id"
    )
    assert rejected["reason"].to_dict() == {
        2: "unknown_pair",
        3: "unknown_day",
        7: "unknown_pair",
    }


def test_incremental_rollup_matches_full_rollup_with_overlapping_batches(
    spark, shop, tmp_path, out
):
    input_dir = shop.write(tmp_path)
    replayed_revision = (2, "TEA_1_001", "SU_1", 11, 5)
    for new_revision in (
        (1, "TEA_1_001", "SU_2", 3, 77),
        (3, "TEA_2_001", "SU_1", 3, None),
    ):
        write_table(
            build_revisions(new_revision, replayed_revision),
            tmp_path / "count_revisions.parquet",
        )
        ingestion.rollup_incremental_refresh(spark, input_dir, out, settings=SETTINGS)
    counts = shop.counts.copy()
    counts[3, 2], counts[2, 10], counts[6, 2] = 77, 5, 0
    expected = [units for _, units in sorted(shop.with_counts(counts).series().items())]
    stored = to_indexed_pandas(KeyedTable(spark, f"{out}/rollup").read(), "lvl", "id")
    np.testing.assert_array_equal(list(stored["units"]), expected)


def test_rerun_on_changed_history_matches_fresh_run(spark, shop, tmp_path, out):
    def run_and_collect(output_dir):
        for job in (
            ingestion.rollup_incremental_refresh,
            ingestion.history_revision_merge,
        ):
            job(spark, str(tmp_path), output_dir, settings=SETTINGS)
        rollup_df, daily_df = (
            KeyedTable(spark, f"{output_dir}/{name}").read()
            for name in ("rollup", "daily_history")
        )
        return sorted(rollup_df.select("lvl", "id", "units").collect()), sorted(
            daily_df.select(*CELL, "units").collect()
        )

    shop.write(
        tmp_path,
        count_revisions=build_revisions(
            (1, "TEA_1_001", "NO_1", 3, 77), (2, "TEA_2_001", "NO_1", 3, 55)
        ),
    )
    before = run_and_collect(out)
    changed_history = (
        shop.history().drop(index=0).replace({"dept_id": {"TEA_2": "TEA_3"}})
    )
    write_table(changed_history, tmp_path / "unit_history.parquet")
    assert run_and_collect(out) == run_and_collect(f"{out}-fresh") != before


def test_line_with_million_inner_spaces_parses_within_time_limit(spark, tmp_path):
    spaces = " " * 1_000_000
    write_table(
        build_incoming_lines(
            "prices", (1, f"s,i,7,1{spaces}5"), (2, f"s{spaces},i, 7 ,{spaces}2")
        ),
        tmp_path / "csv_lines.parquet",
    )
    start_time = time.monotonic()
    report = to_indexed_pandas(
        ingestion.price_csv_ingest(spark, str(tmp_path)), "line_id"
    )
    assert (
        list(report["status"]) == ["bad_price", "ok"]
        and time.monotonic() - start_time < 60
    )


def test_downcasting_changes_types_and_preserves_values(spark, shop, tmp_path, out):
    counts = shop.counts.copy()
    counts[0, :5], counts[:, 5] = [126, 127, -128, 32_767, 2**31 - 1], np.nan
    ingestion.history_narrow_types(
        spark, shop.with_counts(counts).write(tmp_path), out, settings=SETTINGS
    )
    downcast_df = Table(spark, f"{out}/narrow_unit_history").read()
    assert [dtype for _, dtype in downcast_df.dtypes[6:12]] == [
        "tinyint",
        "smallint",
        "smallint",
        "int",
        "bigint",
        "int",
    ]
    np.testing.assert_array_equal(
        to_indexed_pandas(downcast_df, "id").filter(regex="^d_"), counts
    )
    assert (
        dict(Table(spark, f"{out}/narrow_retail_calendar").read().dtypes)["year"]
        == "smallint"
    )


def test_validation_report_identifies_offending_keys(spark, shop_dir, out):
    ingestion.input_validation_report(spark, shop_dir, out, settings=SETTINGS)
    findings_df = (
        Table(spark, f"{out}/input_findings")
        .read()
        .select("check_name", "item_id", "store_id", "n_found")
    )
    assert sorted(findings_df.collect()) == [
        ("negative_cells", "TEA_1_001", "SU_1", 1),
        ("never_sold_rows", "JAM_1_001", "SU_1", 1),
        ("null_cells", "TEA_1_001", "SU_1", 2),
        ("null_key_rows", "TEA_1_001", "SU_2", 1),
    ]


def test_every_scan_is_in_panel_or_quarantined(spark, shop, tmp_path, out):
    item = "TEA_1_001"
    rows = [
        (1, item, 290, 2),
        (2, item, 290, None),
        (3, item, -5, 1),
        (4, item, 9, 1),
        (5, "nobody", 290, 1),
    ]
    input_dir = shop.write(tmp_path, till_scans=build_scans(shop, *rows, *rows))
    panel_df = ingestion.scans_to_dense_panel(spark, input_dir, out, settings=SETTINGS)
    assert panel_df.where("n_scans > 0").collect() == [(item, "NO_1", 290, 2, 1)]
    ignored = to_indexed_pandas(Table(spark, f"{out}/ignored_scans").read(), "scan_id")
    assert ignored["reason"].to_dict() == {
        2: "null_units",
        3: "no_day",
        4: "outside_window",
        5: "unknown_pair",
    }


def test_appending_days_preserves_existing_days_and_column_order(
    spark, shop, tmp_path, out
):
    train_shop = shop.with_counts(shop.counts[:, : SETTINGS.train_end])
    input_dir = train_shop.write(
        tmp_path,
        till_scans=build_scans(
            shop, (1, "TEA_1_001", 282, 5), (2, "TEA_1_001", 282, -1)
        ),
    )
    ingestion.history_append_days(spark, input_dir, out, settings=SETTINGS)
    expected = np.pad(train_shop.counts, ((0, 0), (0, SETTINGS.horizon)))
    expected[0, 281] = 4
    written = read_csv_parts(
        Path(Table(spark, f"{out}/unit_history").locations[0])
    ).sort_values("id")
    assert list(written.columns) == list(shop.history().columns)
    np.testing.assert_array_equal(written.filter(regex="^d_"), expected)


def test_revision_of_duplicate_pair_applies_full_delta_to_lowest_id(
    spark, shop, tmp_path
):
    history = shop.history()
    duplicate_row = history[:1].assign(id="a twin", dept_id="ZZZ_1", d_5=7)
    revisions = build_revisions((1, "TEA_1_001", "NO_1", 5, shop.counts[0, 4] + 10))
    input_dir = shop.write(
        tmp_path,
        unit_history=pd.concat([history, duplicate_row]),
        count_revisions=revisions,
    )
    changes = to_indexed_pandas(
        ingestion.rollup_incremental_refresh(spark, input_dir, settings=SETTINGS),
        "lvl",
        "id",
    )
    assert changes.loc[5].reset_index().values.tolist() == [["ZZZ_1_X", 5, 7, 10]]
