"""Column expressions over day arrays, where element k (1-based) holds the value for day k.

Each series is one row with such an array. The array size is bounded by the calendar, regardless of the number of
items and stores, so lags and per-series statistics need no sort or shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    named_struct,
    nullif,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def pack_integers(names: Iterable[str]) -> Column:
    """Pack integer columns, such as the day columns of the wide history, into one array, preserving nulls.

    The ``transform`` keeps thousands of columns out of generated code, which halves scan time.
    """
    return transform(
        expr(f"array({', '.join(f'`{name}`' for name in names)})"),
        lambda x: x.cast("bigint"),
    )


def unpack_array(values: str, names: Iterable[str]) -> list[str]:
    """Return SQL expressions that unpack an array into the named columns. Inverse of :func:`pack_integers`."""
    return [f"get({values}, {index}) as `{name}`" for index, name in enumerate(names)]


def value_on_day(values: Column | str, day: Column | int) -> Column:
    """Return the value on ``day``, or null if it is out of bounds."""
    return get(values, lit(day) - 1)


def day_range(first_day: Column | int, last_day: Column | int) -> Column:
    """Return the days from ``first_day`` through ``last_day``. An empty range is null, which explodes to no rows."""
    first_day = lit(first_day)
    last_day = lit(last_day)
    return when(first_day <= last_day, sequence(first_day, last_day))


def explode_days(
    first_day: Column | int,
    last_day: Column | int,
    columns_fn: Callable[[Column], Mapping[str, Column]],
) -> Column:
    """Generate one row per ``day`` from ``first_day`` through ``last_day``, with the columns from ``columns_fn(day)``.

    Rows are built before the explode, so day arrays are not copied into them. This also stops Spark from fusing the
    explode with a wide join or projection into one loop, which the JVM would take many seconds to compile.
    """

    def build_row(day: Column) -> Column:
        return struct(
            day.alias("day"),
            *(column.alias(name) for name, column in columns_fn(day).items()),
        )

    return inline(transform(day_range(first_day, last_day), build_row))


def slice_days(
    values: Column | str, first_day: Column | int, last_day: Column | int
) -> Column:
    """Return the values from ``first_day`` through ``last_day``."""
    first_day = lit(first_day)
    last_day = lit(last_day)
    return F.slice(values, first_day, greatest(last_day - first_day + 1, lit(0)))


def trailing_days(values: Column | str, last_day: Column, n_days: int) -> Column:
    """Return the trailing window of ``n_days`` values ending on ``last_day``, truncated at day 1."""
    return slice_days(values, greatest(last_day - n_days + 1, lit(1)), last_day)


def total(values: Column | str, dtype: str = "bigint") -> Column:
    """Sum an array, treating null elements as 0."""
    return aggregate(
        values, lit(0).cast(dtype), lambda acc, value: acc + coalesce(value, lit(0))
    )


def exp_smoothing_level(values: Column, alpha: float) -> Column:
    """Return the final exponential smoothing level of an array, initialized with its first element."""
    return aggregate(
        values,
        lit(None).cast("double"),
        lambda level, value: coalesce(level + alpha * (value - level), value),
    )


def first_sale_day(units: Column | str) -> Column:
    """Return the first day with positive units, or null if there is none."""
    return nullif(array_position(transform(units, lambda u: u > 0), True), lit(0)).cast(
        "int"
    )


def last_sale_day(units: Column | str) -> Column:
    """Return the last day with positive units, or null if there is none."""
    return array_size(units) + 1 - first_sale_day(reverse(units))


def mean_abs_change(units: Column | str, last_day: int) -> Column:
    """Return the series scale ``wt``: the mean absolute day-to-day change from day 1 through ``last_day``."""
    return total_abs_change(units, last_day) / (last_day - 1)


def total_abs_change(units: Column | str, last_day: Column | int) -> Column:
    """Sum the absolute day-to-day changes from day 1 through ``last_day``."""
    changes = zip_with(
        slice_days(units, 2, last_day),
        slice_days(units, 1, last_day - 1),
        lambda current, previous: F.abs(current - previous),
    )
    return total(changes)


def collect_runs(
    start: Column | str, value: Column | str, length: Column | int = 1
) -> Column:
    """Collect rows that each cover ``length`` positions from ``start`` into sorted runs for :func:`expand_runs`."""
    run = named_struct(
        lit("start"), start, lit("length"), lit(length), lit("value"), value
    )
    return sort_array(collect_list(run))


def expand_runs(runs: Column | str) -> Column:
    """Expand sorted, non-overlapping runs into a dense array that ends with the last run. Gaps are filled with null."""

    def expand_run(run: Column, index: Column) -> Column:
        previous = get(runs, index - 1)
        gap = run["start"] - coalesce(previous["start"] + previous["length"], lit(1))
        return concat(
            array_repeat(lit(None), gap), array_repeat(run["value"], run["length"])
        )

    return flatten(transform(runs, expand_run))
