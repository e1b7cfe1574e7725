"""The validated, size-bounded calendar dimension and the features derived from it."""

from __future__ import annotations

import datetime
from collections import defaultdict
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    datediff,
    dayofyear,
    expr,
    greatest,
    lit,
    regexp_extract,
    to_date,
    transform,
    when,
)

from shelfcast.cluster import create_small_df
from shelfcast.errors import InputError
from shelfcast.sources.schemas import SNAP_COLUMN_PREFIX

# About 100 years. Enforcing this limit makes the calendar safe to broadcast.
MAX_DAYS = 36_600

EVENT_SLOTS = ("event_name_1", "event_name_2")
EVENT_COLUMNS = ("event_name_1", "event_type_1", "event_name_2", "event_type_2")
INDICATOR_PREFIX = "is_event_"
ANY_SNAP = "snap_all"

# The mean and population standard deviation of the numbers 1 to 365.
_DAY_OF_YEAR_MEAN = 183
_DAY_OF_YEAR_STDDEV = ((365**2 - 1) / 12) ** 0.5


class Week(NamedTuple):
    key: int
    first_day: int
    last_day: int


def get_state_flag_columns(rows: DataFrame) -> list[str]:
    """Return the names of the per-state SNAP benefit-day flag columns."""
    return [
        name
        for name in rows.columns
        if name.startswith(SNAP_COLUMN_PREFIX) and name != ANY_SNAP
    ]


class Calendar:
    """A calendar validated to be complete through ``last_day`` and no longer than ``MAX_DAYS``.

    ``days`` has the input columns, with ``date`` parsed and an integer ``day`` added. Only the time axis and the
    event vocabularies are held in driver memory, for use as literals.
    """

    def __init__(self, rows: DataFrame, last_day: int) -> None:
        day = regexp_extract("d", r"\Ad_([0-9]+)\z", 1).try_cast("int")
        self.days = rows.withColumns({"day": day, "date": col("date").try_cast("date")})
        day_rows = (
            self.days.select("day", "date", "wm_yr_wk", "wday", *EVENT_COLUMNS)
            .limit(MAX_DAYS + 1)
            .collect()
        )
        if not last_day <= len(day_rows) <= MAX_DAYS:
            raise InputError(
                f"the calendar must have between {last_day} and {MAX_DAYS} days"
            )
        if any(None in (row.day, row.date, row.wm_yr_wk, row.wday) for row in day_rows):
            raise InputError(
                "every calendar row needs a day label, a valid date, a week and a weekday"
            )
        day_rows.sort(key=lambda row: row.day)

        self.n_days = len(day_rows)
        self.first_date: datetime.date = day_rows[0].date
        for expected_day, row in enumerate(day_rows, start=1):
            if (
                row.day != expected_day
                or (row.date - self.first_date).days != expected_day - 1
            ):
                raise InputError(
                    f"the calendar has a gap or a repeat at day {expected_day}"
                )

        week_groups = [
            list(group) for _, group in groupby(day_rows, key=lambda row: row.wm_yr_wk)
        ]
        self.weeks = [
            Week(group[0].wm_yr_wk, group[0].day, group[-1].day)
            for group in week_groups
        ]
        if len({week.key for week in self.weeks}) < len(self.weeks):
            raise InputError("a calendar week must be one unbroken run of days")

        self.days_by_weekday: dict[int, list[int]] = defaultdict(list)
        for row in day_rows:
            self.days_by_weekday[row.wday].append(row.day)
        self.event_codes = {
            name: sorted({row[name] for row in day_rows} - {None})
            for name in EVENT_COLUMNS
        }
        self.event_names = sorted(
            {name for slot in EVENT_SLOTS for name in self.event_codes[slot]}
        )

    def day_of(self, timestamp: Column | str) -> Column:
        """Return the day number of a timestamp, or null if it is outside the calendar."""
        day = (
            datediff(to_date(timestamp), lit(self.first_date.isoformat()).cast("date"))
            + 1
        )
        return when(day.between(1, self.n_days), day)

    def week_spans(self) -> DataFrame:
        """Return each week's key, one-based ``week`` number, ``first_day`` and ``n_days``."""
        spans = [
            (key, number, first, last - first + 1)
            for number, (key, first, last) in enumerate(self.weeks, 1)
        ]
        return create_small_df(
            self.days.sparkSession,
            spans,
            "wm_yr_wk bigint, week int, first_day int, n_days int",
        )


def per_series_features(calendar: Calendar, base_year: int) -> DataFrame:
    """Build the date, SNAP and event features shared by all per-series models.

    There is one indicator column per event name, counting the day's slots that hold it. The columns are numbered
    rather than named, because event names are free text; ``event_flags`` concatenates their values as digits.
    """
    snap_columns = get_state_flag_columns(calendar.days)
    names = lit(calendar.event_names).cast("array<string>")
    counts = transform(
        names,
        lambda name: sum(
            col(slot).eqNullSafe(name).cast("int") for slot in EVENT_SLOTS
        ),
    )
    indicators = (
        expr(f"counts[{position}] as {_indicator_name(position)}")
        for position in range(len(calendar.event_names))
    )
    return calendar.days.withColumn("counts", counts).select(
        "day",
        "wm_yr_wk",
        "wday",
        "month",
        (col("year") - base_year).alias("year_frm"),
        dayofyear("date").alias("day_of_year"),
        *snap_columns,
        greatest(lit(0), *snap_columns).alias(ANY_SNAP),
        array_join(col("counts").cast("array<string>"), "").alias("event_flags"),
        sum(col(slot).isNotNull().cast("int") for slot in EVENT_SLOTS).alias(
            "num_events"
        ),
        *indicators,
    )


def drop_event_indicators(rows: DataFrame) -> DataFrame:
    """Drop the per-event columns, whose number depends on the calendar; ``event_flags`` holds the same information."""
    return rows.select(
        [name for name in rows.columns if not name.startswith(INDICATOR_PREFIX)]
    )


def event_vocabulary(calendar: Calendar) -> DataFrame:
    """Return a lookup table mapping each indicator column and ``event_flags`` position to its event name."""
    entries = [
        (position, name, _indicator_name(position))
        for position, name in enumerate(calendar.event_names)
    ]
    return create_small_df(
        calendar.days.sparkSession,
        entries,
        "position int, event_name string, column_name string",
    )


def pooled_features(
    calendar: Calendar, base_year: int, event_codes: dict[str, list[str]]
) -> DataFrame:
    """Build the calendar features for the pooled models, which are trained across all series.

    Event columns are label-encoded by their zero-based index in ``event_codes``, or -1 for a missing or unknown event.
    """

    def encode_event(column: str) -> Column:
        position = array_position(
            lit(event_codes[column]).cast("array<string>"), col(column)
        )
        return (coalesce(position, lit(0)) - 1).cast("int").alias(column)

    return calendar.days.select(
        "day",
        "wday",
        "month",
        (col("year") - base_year).alias("year_frm"),
        *map(encode_event, EVENT_COLUMNS),
        *get_state_flag_columns(calendar.days),
        ((dayofyear("date") - _DAY_OF_YEAR_MEAN) / _DAY_OF_YEAR_STDDEV).alias(
            "day_of_year_s"
        ),
    )


def _indicator_name(position: int) -> str:
    return f"{INDICATOR_PREFIX}{position}"
