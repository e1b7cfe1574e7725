"""Test that consolidated inputs match the original inputs with all corrections applied manually."""

import numpy as np
import pandas as pd

from shelfcast.plans.ingestion import consolidate_inputs
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.tables import Table
from tests.shop import SETTINGS, build_revisions
from tests.support import to_indexed_pandas

N_DAYS = SETTINGS.observed_end
PRICE_KEY = ["store_id", "item_id", "wm_yr_wk"]


def build_sales_line(item, store, count):
    return "history", ",".join(
        ["label", item, item[:5], item[:3], store, store[:2], *[count] * N_DAYS]
    )


def test_consolidation_applies_corrections_and_is_idempotent(
    spark, shop, tmp_path, out
):
    # Synthetic test data, including the malformed lines.
    raw_lines = [
        build_sales_line("TEA_1_001", "NO_2", "9"),
        build_sales_line("TEA_1_001", "NO_2", "3"),
        build_sales_line("TEA_1_001", "NO_2", "three"),
        build_sales_line("ZIP_1_001", "SU_1", ""),
        ("prices", "NO_1,TEA_1_001,900,7.5"),
        ("prices", "SU_1,ZIP_1_001,900,1"),
        ("prices", None),
    ]
    lines = pd.DataFrame(raw_lines, columns=["kind", "raw_line"]).reset_index(
        names="line_id"
    )
    revisions = build_revisions(
        (2, "TEA_1_001", "NO_1", 1, None),
        (1, "TEA_1_001", "NO_1", 1, 50),
        (3, "ZIP_1_001", "SU_1", N_DAYS, 4),
        (3, "ZIP_1_001", "SU_1", N_DAYS, 4),
        (4, "TEA_1_001", "NO_1", N_DAYS + 1, 8),
        (5, "unknown", "NO_1", 1, 8),
    )
    lines = lines.assign(file_name="inbox.csv", issued_at=pd.Timestamp("2021-01-01"))
    raw_dir = shop.write(tmp_path / "raw", csv_lines=lines, count_revisions=revisions)

    expected_counts = pd.DataFrame(
        shop.counts.copy(), pd.MultiIndex.from_frame(shop.keys[["item_id", "store_id"]])
    )
    expected_counts.loc[("TEA_1_001", "NO_2"), :] = 3
    expected_counts.loc[("TEA_1_001", "NO_1"), 0] = np.nan
    expected_counts.loc[("ZIP_1_001", "SU_1"), N_DAYS - 1] = 4
    expected_counts = expected_counts.sort_index()
    expected_prices = shop.prices.set_index(PRICE_KEY)["sell_price"].to_dict()
    expected_prices |= {
        ("NO_1", "TEA_1_001", 900): 7.5,
        ("SU_1", "ZIP_1_001", 900): 1.0,
    }

    for _ in range(2):
        report = to_indexed_pandas(
            consolidate_inputs(spark, f"{out},{raw_dir}", out, settings=SETTINGS),
            "item_id",
            "store_id",
        )
        assert list(report.query("source == 'line'").index) == [
            ("TEA_1_001", "NO_2"),
            ("ZIP_1_001", "SU_1"),
        ]
        assert (
            report["n_revised_cells"].sum() == 2
            and (report["total_units"] == expected_counts.sum(axis=1)).all()
        )

        stored = Inputs(spark, out)
        history = to_indexed_pandas(stored.wide_history(N_DAYS), "item_id", "store_id")
        np.testing.assert_array_equal(history.loc[:, "d_1":], expected_counts)
        assert list(history[history["state_id"].isna()].index) == [
            ("TEA_1_001", "SU_2")
        ]
        assert (
            to_indexed_pandas(stored.read("weekly_prices"), *PRICE_KEY)[
                "sell_price"
            ].to_dict()
            == expected_prices
        )

        quarantine_tables = [
            KeyedTable(spark, f"{out}/rejected_{kind}_lines")
            for kind in ("history", "price")
        ]
        quarantine_tables.append(Table(spark, f"{out}/rejected_revisions"))
        reasons = [
            sorted(row.reason for row in table.read().collect())
            for table in quarantine_tables
        ]
        assert reasons == [
            ["bad_count"],
            ["field_count"],
            ["unknown_day", "unknown_pair"],
        ]
