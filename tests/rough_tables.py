"""Synthetic edge-case rows appended to the sample tables for testing."""

from __future__ import annotations

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources import schemas

_DAYS = 1941
_NOON = datetime(2016, 4, 1, 12)
_ITEM, _STORE = "Épice__1_001", "QQ_12"
_RAMP = [0.1 * k for k in range(9)]


def _build_history_row(
    item: str,
    store: str,
    state: str | None,
    counts_by_day: dict[int, int | None],
    rest: int | None = 0,
) -> list:
    daily_counts = [counts_by_day.get(day, rest) for day in range(1, _DAYS + 1)]
    return [f"{item}/{store}", item, "Épice_1", "Épice", store, state, *daily_counts]


def _build_history_csv_line(item: str, first_count: str) -> str:
    return ",".join(
        [
            "label",
            item,
            "",
            "C",
            " AV_1",
            "AV",
            first_count,
            *["1"] * (_DAYS - 2),
            " \r",
        ]
    )


def _build_edge_case_rows(week: int) -> dict[str, list[list]]:
    lines = [
        ("prices", f" {_STORE} ,{_ITEM},{week},2.5\r"),
        ("prices", f"{_STORE},{_ITEM},{week},3.5"),
        ("prices", f"AV_1,x,{week},1.5\n"),
        ("prices", f"AV_1,x,{week},1."),
        ("prices", "AV_1,x,1234567890,1"),
        ("prices", ",,,"),
        ("history", _build_history_csv_line("new", "-0")),
        ("history", _build_history_csv_line("new", "999999999")),
        ("history", _build_history_csv_line("bad", "+1")),
        ("history", _build_history_csv_line("bad", "-")),
        ("other", "a,b,1,1"),
    ]
    scans = [
        (5, _NOON, datetime(2016, 4, 4, 23, 59, 59, 999999)),
        (-5, _NOON, datetime(2016, 4, 5)),
        (2**31 - 1, datetime(2016, 3, 31), _NOON),
        (2**31 - 1, datetime(2016, 3, 31), _NOON),
        (1, datetime(2012, 1, 1), _NOON),
        (1, datetime(2030, 1, 1), _NOON),
    ]
    losses = [nan, -inf, None, inf, nan, 1.0]
    series_id = f"{_ITEM}_{_STORE}"
    return {
        schemas.HISTORY: [
            _build_history_row(
                _ITEM, _STORE, "QQ", {5: 2, 900: 127, 1500: -128, 1890: 40_000}
            ),
            _build_history_row(_ITEM, "av_1 ", "av", {1911: 3}),
            _build_history_row("late", _STORE, "QQ", {1930: 1}),
            _build_history_row("recent", _STORE, None, {1870: 4, 1909: 1}),
            _build_history_row("one_label", _STORE, "QQ", {1909: 1}),
            _build_history_row("steady", _STORE, "QQ", {}, rest=2),
            _build_history_row("returns", _STORE, "QQ", {1000: -1}),
            _build_history_row("blank", "depot", "QQ", {}, rest=None),
        ],
        schemas.PRICES: [
            [store, _ITEM, week, price]
            for store in (_STORE, "depot")
            for price in (nan, inf, -1.0, 4.0)
        ],
        schemas.LINES: [
            [line_id, kind, "inbox/late.csv", _NOON, text]
            for line_id, (kind, text) in enumerate(lines)
        ],
        schemas.SCANS: [
            [scan_id, _ITEM, None, "Épice", _STORE, None, *scan, None]
            for scan_id, scan in enumerate(scans)
        ],
        schemas.REVISIONS: [
            [1, _ITEM, _STORE, 5, None, _NOON],
            [2, "blank", "depot", 1941, 7, _NOON],
            [3, "blank", "depot", 1941, 9, _NOON],
            [4, "steady", _STORE, 7, 3, _NOON],
            [5, "returns", _STORE, 7, -1, _NOON],
            [6, "steady", _STORE, 0, 1, _NOON],
        ],
        schemas.MEANS: [
            [series_id, 12, 1930, [0.0] * 30],
            [series_id, 12, -3, [1.0] * 28],
            ["Total_X", 1, 1885, [50.0, -inf, None]],
            [f"steady_{_STORE}", 12, 1885, [2.0] * 28],
        ],
        schemas.VARIANCES: [
            [series_id, 12, 1930, [1.0] * 30],
            [series_id, 12, -3, [0.0] * 28],
            ["Total_X", 1, 1885, [9.0, 1.0]],
        ],
        schemas.SCALED_QUANTILES: [
            [series_id, 12, 1930, 1, _RAMP[::-1]],
            [series_id, 12, 1930, 56, _RAMP],
            [series_id, 12, 1930, 2, [*_RAMP, 1.0]],
            [series_id, 13, 1930, 1, []],
            [f"steady_{_STORE}", 12, 1857, 3, _RAMP],
        ],
        schemas.EPOCH_LOGS: [
            [1, epoch, None, 1.0, loss] for epoch, loss in enumerate(losses)
        ],
    }


def write(source: Path, target: Path) -> str:
    """Copy the tables from ``source`` to ``target``, appending the edge-case rows."""
    tables = {
        name: pq.read_table(source / f"{name}.parquet")
        for name in schemas.TABLE_SCHEMAS
    }
    edge_case_rows = _build_edge_case_rows(
        max(tables[schemas.CALENDAR]["wm_yr_wk"].to_pylist())
    )
    for name, table in tables.items():
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in edge_case_rows.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target / f"{name}.parquet",
        )
    return str(target)
