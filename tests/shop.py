"""A small synthetic retail dataset with a short date range, known weekly seasonality and edge-case rows."""

from __future__ import annotations

from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pandas as pd

from shelfcast import BoostingSettings, NetworkSettings, Settings
from shelfcast.operators.hierarchy import LEVELS

SETTINGS = Settings(
    train_end=280,
    horizon=14,
    base_year=2020,
    start_day=30,
    seasonal_lags=(14, 21),
    scan_days=20,
    boosting=BoostingSettings(trees=40),
    network=NetworkSettings(
        width=16,
        embedding_size=4,
        code_range=50,
        batch_size=64,
        learning_rate=0.01,
        max_epochs=3,
    ),
)
WEEKLY_PATTERN = np.array([3.0, 2.0, 0.5, 0.5, 0.5, 0.5, 1.0])
# Rows with enough history to learn the weekly pattern. The others are new, constant or have no sales.
REGULAR_SELLERS = slice(5)


@dataclass(frozen=True)
class Shop:
    keys: pd.DataFrame
    counts: np.ndarray
    calendar: pd.DataFrame
    prices: pd.DataFrame

    @classmethod
    def build(cls) -> Shop:
        rng = np.random.default_rng(7)
        days = np.arange(1, SETTINGS.observed_end + 1)

        def generate_sales(base_rate: float, first_day: int = 1) -> np.ndarray:
            counts = rng.poisson(base_rate * WEEKLY_PATTERN[(days - 1) % 7]) + (
                days == first_day
            )
            return np.where(days >= first_day, counts, 0).astype(float)

        dirty_sales = generate_sales(3)
        dirty_sales[[10, 100]], dirty_sales[50] = np.nan, -2
        rows = [
            ("TEA_1_001", "NO_1", "NO", generate_sales(20)),
            ("TEA_1_001", "NO_2", "NO", generate_sales(8, first_day=60)),
            ("TEA_1_001", "SU_1", "SU", dirty_sales),
            ("TEA_1_001", "SU_2", None, generate_sales(5)),
            ("TEA_2_001", "NO_1", "NO", generate_sales(10)),
            (
                "TEA_2_001",
                "NO_2",
                "NO",
                generate_sales(4, first_day=SETTINGS.train_end - 1),
            ),
            ("TEA_2_001", "SU_1", "SU", np.full(len(days), 2.0)),
            ("JAM_1_001", "SU_1", "SU", np.zeros(len(days))),
        ]
        keys = pd.DataFrame(
            [
                (f"row {n}", item, item[:5], item[:3], store, state)
                for n, (item, store, state, _) in enumerate(rows)
            ],
            columns=["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"],
        )
        calendar = build_calendar(SETTINGS.forecast_end)
        prices = keys[["store_id", "item_id"]].merge(
            calendar[["wm_yr_wk"]].drop_duplicates(), how="cross"
        )
        prices["sell_price"] = rng.choice([1.99, 2.49], len(prices))
        return cls(
            keys,
            np.array([row[-1] for row in rows]),
            calendar,
            prices.sample(frac=0.9, random_state=1),
        )

    def with_counts(self, counts: np.ndarray) -> Shop:
        return replace(self, counts=counts)

    def history(self) -> pd.DataFrame:
        day_columns = [f"d_{day}" for day in range(1, self.counts.shape[1] + 1)]
        return pd.concat(
            [self.keys, pd.DataFrame(self.counts, columns=day_columns).astype("Int32")],
            axis=1,
        )

    def members(self) -> dict[tuple[int, str], list[int]]:
        """Return the member row indices of each series, computed without Spark."""
        indices_by_series: dict[tuple[int, str], list[int]] = {}
        for level, keys in LEVELS.items():
            for row_index, row in self.keys.iterrows():
                id_parts = [row[key] for key in keys] or ["Total"]
                if None not in id_parts:
                    indices_by_series.setdefault(
                        (level, "_".join([*id_parts, "X"][:2])), []
                    ).append(row_index)
        return indices_by_series

    def series(self) -> dict[tuple[int, str], np.ndarray]:
        return {
            key: np.nansum(self.counts[indices], axis=0)
            for key, indices in self.members().items()
        }

    def write(self, folder: Path, **extra_tables: pd.DataFrame) -> str:
        """Write the three input tables, plus any additions or overrides, as Parquet."""
        folder.mkdir(exist_ok=True)
        tables = {
            "unit_history": self.history(),
            "retail_calendar": self.calendar,
            "weekly_prices": self.prices,
        }
        for name, table in (tables | extra_tables).items():
            write_table(table, folder / f"{name}.parquet")
        return str(folder)


def write_table(table: pd.DataFrame, path: Path) -> None:
    table.to_parquet(path, index=False, coerce_timestamps="us")


def build_calendar(n_days: int) -> pd.DataFrame:
    dates = pd.date_range("2020-06-06", periods=n_days)
    day_index = np.arange(n_days)
    is_civic_event = day_index % 30 == 9
    is_folk_event = day_index % 90 == 9
    return pd.DataFrame(
        {
            "date": dates.strftime("%Y-%m-%d"),
            "wm_yr_wk": 900 - day_index // 7,
            "weekday": dates.day_name(),
            "wday": day_index % 7 + 1,
            "month": dates.month,
            "year": dates.year,
            "d": [f"d_{day + 1}" for day in day_index],
            "event_name_1": np.where(is_civic_event, "Weaver's fair", None),
            "event_type_1": np.where(is_civic_event, "Civic", None),
            "event_name_2": np.where(is_folk_event, "Éclair day", None),
            "event_type_2": np.where(is_folk_event, "Folk", None),
            "snap_NO": (dates.day <= 10).astype(int),
            "snap_SU": (dates.day >= 25).astype(int),
        }
    )


def build_revisions(*rows: tuple[int, str, str, int, int | None]) -> pd.DataFrame:
    """Build revisions from (id, item, store, day, units) tuples. Higher ids get later timestamps."""
    table = pd.DataFrame(
        rows, columns=["revision_id", "item_id", "store_id", "day_num", "units"]
    )
    return table.astype({"units": "Int32"}).assign(
        revised_at=pd.to_datetime(table["revision_id"], unit="h")
    )


def build_scans(shop: Shop, *rows: tuple[int, str, int, int | None]) -> pd.DataFrame:
    """Build scans for store NO_1 from (id, item, day, units) tuples."""
    table = pd.DataFrame(rows, columns=["scan_id", "item_id", "day", "units"]).astype(
        {"units": "Int32"}
    )
    sold_at = pd.Timestamp(shop.calendar["date"][0]) + pd.to_timedelta(
        table.pop("day") - 0.5, unit="D"
    )
    return table.assign(
        dept_id="d",
        cat_id="c",
        store_id="NO_1",
        state_id="NO",
        sold_at=sold_at,
        sent_at=sold_at,
    )
