"""Declared schemas for all input tables."""

from __future__ import annotations

import re

HISTORY = "unit_history"
CALENDAR = "retail_calendar"
PRICES = "weekly_prices"
LINES = "csv_lines"
SCANS = "till_scans"
REVISIONS = "count_revisions"
MEANS = "past_means"
VARIANCES = "past_variances"
SCALED_QUANTILES = "past_quantiles"
WEIGHTS = "network_weights"
EPOCH_LOGS = "epoch_logs"
QUANTILE_LINES = "submission_lines"

# The calendar also has one SNAP benefit flag column per state, named with this prefix followed by the state.
SNAP_COLUMN_PREFIX = "snap_"

HIERARCHY_KEYS = dict.fromkeys(
    ["item_id", "dept_id", "cat_id", "store_id", "state_id"], "string"
)
_RUN_KEYS = {"id": "string", "lvl": "int", "origin_day": "int"}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    HISTORY: {"id": "string", **HIERARCHY_KEYS},
    CALENDAR: {
        "date": "string",
        "wm_yr_wk": "bigint",
        "weekday": "string",
        "wday": "int",
        "month": "int",
        "year": "int",
        "d": "string",
        "event_name_1": "string",
        "event_type_1": "string",
        "event_name_2": "string",
        "event_type_2": "string",
    },
    PRICES: {
        "store_id": "string",
        "item_id": "string",
        "wm_yr_wk": "bigint",
        "sell_price": "double",
    },
    LINES: {
        "line_id": "bigint",
        "kind": "string",
        "file_name": "string",
        "issued_at": "timestamp_ntz",
        "raw_line": "string",
    },
    SCANS: {
        "scan_id": "bigint",
        **HIERARCHY_KEYS,
        "units": "int",
        "sold_at": "timestamp_ntz",
        "sent_at": "timestamp_ntz",
    },
    REVISIONS: {
        "revision_id": "bigint",
        "item_id": "string",
        "store_id": "string",
        "day_num": "int",
        "units": "int",
        "revised_at": "timestamp_ntz",
    },
    MEANS: {**_RUN_KEYS, "means": "array<double>"},
    VARIANCES: {**_RUN_KEYS, "variances": "array<double>"},
    SCALED_QUANTILES: {**_RUN_KEYS, "h": "int", "scaled_quantiles": "array<double>"},
    WEIGHTS: {"tensor": "string", "row_index": "int", "weights": "array<double>"},
    EPOCH_LOGS: {
        "run_id": "bigint",
        "epoch": "int",
        "start_lr": "double",
        "loss": "double",
        "val_loss": "double",
    },
    QUANTILE_LINES: {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
}


def day_columns(first_day: int, last_day: int) -> dict[str, str]:
    """Return the wide sales history's column names and types for an inclusive day range."""
    return {f"d_{day}": "int" for day in range(first_day, last_day + 1)}


def parse_day_number(column: str) -> int | None:
    """Parse the day number from a ``d_<day>`` column name, or return None for any other column."""
    return int(column[2:]) if re.fullmatch("d_[0-9]+", column) else None


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
