"""Compute coherent quantiles at every hierarchy level from one joint distribution of demand.

Quantiles are not additive, but scenarios are. Each item-store pair gets the same number of demand scenarios,
spaced evenly over its forecast distribution. Scenarios are ranked by the series' own week-over-week residuals,
with each scenario using the same historical day for all series, so that historically correlated series stay
correlated in the scenarios (an empirical copula; Ben Taieb, Taylor and Hyndman, 2017). The scenarios are then
summed up the hierarchy, and each series' quantiles are computed from its sums.

Random errors cancel in those sums, but bias and underestimated weekly seasonality do not. So for each weekday,
a run's quantiles are scaled by the ratio of actual sales to the forecasts of earlier runs. That ratio is noisy when
those runs cover few series, so it is combined with a second one by inverse-variance weighting: sales in the weeks
before the origin, divided by the run's own forecast for as many weeks after it. The error of the second ratio is the
drift in total demand over such a span. The correction varies across scenarios according to its standard error.
A run with no earlier run is left uncorrected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.cluster import materialize, create_small_df, compute_task_count
from shelfcast.functions.days import day_range, value_on_day, total, trailing_days
from shelfcast.functions.numeric import clip_negative, int_array_literal
from shelfcast.functions.quantiles import QUANTILES, clip_and_sort_quantiles
from shelfcast.operators.aggregates import sum_arrays
from shelfcast.operators.calibration import select_calibration_points
from shelfcast.operators.forecasts import RUN_KEY, with_actuals
from shelfcast.operators.hierarchy import (
    ITEM_LEVEL,
    KEYS,
    LEVELS,
    PAIR_LEVEL,
    STATE_ITEM_LEVEL,
    find_items_with_id_collisions,
    roll_up,
    series_id,
)
from shelfcast.operators.joins import shuffle_join
from shelfcast.settings import ScenarioSettings

_DAYS_PER_WEEK = 7
# A pair's scenarios are about 50 times the size of its input, so they are emitted in small batches.
_PAIRS_PER_BATCH, _PAIRS_PER_TASK = 100, 2000
# Smoothing prior added to both actual and expected units per weekday, so a few earlier forecasts cannot scale a run by much.
_PRIOR_UNITS = 100 / _DAYS_PER_WEEK
_SAMPLER_INPUT_COLUMNS = ["units", "wt", "corrections", "steps", "seed"]
_STATISTIC_COLUMNS = ["mean", *(quantile.column for quantile in QUANTILES)]


def coherent_quantiles(
    history: DataFrame,
    usable_forecasts: DataFrame,
    origins: list[int],
    n_steps: int,
    settings: ScenarioSettings,
) -> DataFrame:
    """Compute the mean and nine quantiles of every series for each origin and step.

    ``history`` is a materialized table of the item-store series with all five keys and ``wt``, and ``usable_forecasts``
    holds their scaled quantiles. A pair with no forecast for a step falls back to its recent units on that weekday, so
    no sum is partial; ``n_forecast`` counts the members that had a forecast.
    """
    forecasts = usable_forecasts.where(
        (col("lvl") == PAIR_LEVEL) & col("h").between(1, n_steps)
    )
    sampler = _ScenarioSampler(settings, n_steps)
    corrections = _compute_bias_corrections(forecasts, history, origins, sampler)

    forecast_steps = forecasts.groupBy("origin_day", "id").agg(
        collect_list(struct("h", "values")).alias("steps")
    )
    flagged_history = history.join(
        materialize(_find_cross_partition_items(history)), "item_id", "left"
    ).fillna({"spread": False})
    runs = flagged_history.withColumn("origin_day", explode(int_array_literal(origins)))
    pairs = runs.withColumn(
        "units", trailing_days("units", col("origin_day"), sampler.n_days)
    )
    joined = shuffle_join(pairs, forecast_steps, ["origin_day", "id"], "left").join(
        corrections, "origin_day", "left"
    )
    inputs = materialize(
        joined.withColumn("seed", crc32("id")).select(
            "origin_day", *KEYS, "spread", *_SAMPLER_INPUT_COLUMNS
        )
    )
    n_tasks = compute_task_count(inputs.sparkSession, inputs.count(), _PAIRS_PER_TASK)
    # Recomputing a pair's scenarios is far cheaper than shuffling them.
    return _aggregate_from_cells(inputs, sampler, n_tasks).unionByName(
        _aggregate_within_items(inputs, sampler, n_tasks)
    )


def _find_cross_partition_items(history: DataFrame) -> DataFrame:
    """Find items that cannot be aggregated in one partition because they have too many stores or a series ID collision."""
    oversized_items = (
        history.groupBy("item_id")
        .count()
        .where(col("count") > _PAIRS_PER_TASK)
        .select("item_id")
    )
    return (
        oversized_items.union(find_items_with_id_collisions(history))
        .distinct()
        .withColumn("spread", lit(True))
    )


def _aggregate_within_items(
    inputs: DataFrame, sampler: _ScenarioSampler, n_tasks: int
) -> DataFrame:
    """Compute per-step statistics for every pair, and for the item and state-item series of items not flagged ``spread``.

    Scenarios are aggregated within each partition and never shuffled.
    """
    is_cross_partition = col("spread")
    partitioned = inputs.repartition(
        n_tasks, "origin_day", "item_id", when(is_cross_partition, col("store_id"))
    )
    sorted_pairs = partitioned.sortWithinPartitions(
        "origin_day", "item_id", "state_id"
    ).select(
        "origin_day",
        when(~is_cross_partition, series_id(ITEM_LEVEL)).alias("item"),
        when(~is_cross_partition, series_id(STATE_ITEM_LEVEL)).alias("state_item"),
        series_id(PAIR_LEVEL).alias("pair"),
        *_SAMPLER_INPUT_COLUMNS,
    )

    def roll_up_draws(pairs: Iterator[dict]) -> Iterator[tuple]:
        for (origin, item), item_pairs in groupby(
            pairs, itemgetter("origin_day", "item")
        ):
            item_sum = 0
            for state_item, state_pairs in groupby(
                item_pairs, itemgetter("state_item")
            ):
                state_sum = 0
                for pair in state_pairs:
                    state_sum += pair["draws"]
                    yield origin, PAIR_LEVEL, pair["pair"], pair["draws"]
                item_sum += state_sum
                yield origin, STATE_ITEM_LEVEL, state_item, state_sum
            yield origin, ITEM_LEVEL, item, item_sum

    def summarize_partition(pairs: Iterator[dict]) -> Iterator[tuple]:
        for origin, level, series_key, draws in roll_up_draws(pairs):
            if series_key is not None:
                yield origin, level, series_key, int(draws[-1]), *sampler.summary(
                    draws[:-1]
                )

    array_fields_ddl = ", ".join(
        [
            "n_forecast array<bigint>",
            *(f"{name} array<double>" for name in _STATISTIC_COLUMNS),
        ]
    )
    summaries = _map_partitions_with_draws(
        sorted_pairs,
        sampler,
        summarize_partition,
        f"origin_day int, lvl int, id string, n_members bigint, {array_fields_ddl}",
    )
    steps = summaries.withColumn("h", explode(day_range(1, sampler.n_steps)))
    return steps.withColumns(
        {
            name: value_on_day(name, col("h"))
            for name in ("n_forecast", *_STATISTIC_COLUMNS)
        }
    )


def _aggregate_from_cells(
    inputs: DataFrame, sampler: _ScenarioSampler, n_tasks: int
) -> DataFrame:
    """Compute per-step statistics for all series not covered by :func:`_aggregate_within_items`.

    Each task pre-aggregates its pairs into department-store cells, and only those partial sums are rolled up. Each pair
    of an item flagged ``spread`` forms its own cell.
    """
    cell_key = ["origin_day", *KEYS]
    n_scenarios = sampler.settings.count
    # Range partitioning avoids skew from large cells while co-locating a cell's items, so each task emits few partial sums.
    cells = inputs.repartitionByRange(n_tasks, *cell_key).withColumn(
        "item_id", when(col("spread"), col("item_id"))
    )
    cells = cells.sortWithinPartitions(*cell_key).select(
        *cell_key, *_SAMPLER_INPUT_COLUMNS
    )

    def sum_by_cell(pairs: Iterator[dict]) -> Iterator[tuple]:
        return (
            (*cell, sum(pair["draws"] for pair in members))
            for cell, members in groupby(pairs, itemgetter(*cell_key))
        )

    partial_sums = _map_partitions_with_draws(
        cells,
        sampler,
        sum_by_cell,
        f"{cells.select(cell_key).schema.toDDL()}, draws array<double>",
    )
    array_length = sampler.n_steps * (n_scenarios + 1) + 1
    levels = sorted(LEVELS.keys() - {PAIR_LEVEL})
    rolled_up = roll_up(
        partial_sums, array_length, ["draws"], by=["origin_day"], levels=levels
    )
    step_offset = (col("h") - 1) * (n_scenarios + 1)
    steps = rolled_up.withColumn("h", explode(day_range(1, sampler.n_steps))).select(
        *RUN_KEY,
        "h",
        get("draws", step_offset).cast("bigint").alias("n_forecast"),
        get("draws", array_length - 1).cast("bigint").alias("n_members"),
        sort_array(F.slice("draws", step_offset + 2, n_scenarios)).alias("draws"),
    )
    quantiles = (
        col("draws")[index].alias(q.column)
        for index, q in zip(sampler.places, QUANTILES)
    )
    return steps.select(
        "*", (total("draws", "double") / n_scenarios).alias("mean"), *quantiles
    ).drop("draws")


def _map_partitions_with_draws(
    inputs: DataFrame,
    sampler: _ScenarioSampler,
    partition_fn: Callable[[Iterator[dict]], Iterator[tuple]],
    columns: str,
) -> DataFrame:
    """Add ``draws`` to each pair and stream each partition's pairs through ``partition_fn``, in order.

    A pair's ``draws`` are its concatenated steps plus a trailing 1, which gives the member count when summed.
    ``columns`` is the output schema as a DDL string.
    """
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def iter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _PAIRS_PER_BATCH):
                for pair in batch.slice(start, _PAIRS_PER_BATCH).to_pylist():
                    yield pair | {
                        "draws": np.append(
                            sampler.draw(
                                *(pair[name] for name in _SAMPLER_INPUT_COLUMNS)
                            ),
                            1,
                        )
                    }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = partition_fn(iter_pairs(batches))
        while chunk := list(islice(rows, _PAIRS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), schema.types)), schema=schema
            )

    return inputs.mapInArrow(process_partition, columns)


class _ScenarioSampler:
    """Generates scenarios from a pair's quantiles and sales history. The k-th smallest of n is the k / (n + 1) quantile."""

    def __init__(self, settings: ScenarioSettings, n_steps: int) -> None:
        self.settings, self.n_steps = settings, n_steps
        # Index of each quantile in the sorted scenarios.
        self.places = [
            min(max(round(q.level * (settings.count + 1)), 1), settings.count) - 1
            for q in QUANTILES
        ]
        # Length of the lookback window ending at the origin. A shorter history is repeated to fill it.
        self.n_days = max(settings.history_days + _DAYS_PER_WEEK, settings.recent_days)
        # Number of steps compared with as many days before the origin. Uses whole weeks so that weekdays align.
        self.span = _DAYS_PER_WEEK * max(
            1, min(n_steps, settings.recent_days) // _DAYS_PER_WEEK
        )
        # Interpolation weight of each quantile in each scenario. Interpolating between z-scores rather than between
        # probabilities avoids overstating the tails.
        scenario_indices = np.arange(settings.count)
        knots = [quantile.z for quantile in QUANTILES]
        z_scores = [
            NormalDist().inv_cdf((index + 1) / (settings.count + 1))
            for index in scenario_indices
        ]
        self.interpolation = np.array(
            [np.interp(z_scores, knots, basis) for basis in np.eye(len(QUANTILES))]
        )
        # Perturbation of each scenario's bias correction, in standard errors. Shared by all pairs.
        self._deviations = np.random.default_rng(0).permutation(z_scores)
        # Negative indices from the origin: each scenario's reference day and, per step, a recent day on the same weekday.
        self._followed = -1 - scenario_indices % settings.history_days
        weeks_back = 1 + scenario_indices // _DAYS_PER_WEEK % (
            settings.recent_days // _DAYS_PER_WEEK
        )
        self._same_weekday = (
            np.arange(n_steps)[:, None] % _DAYS_PER_WEEK - _DAYS_PER_WEEK * weeks_back
        )

    def draw(
        self,
        units: list[int],
        wt: float,
        corrections: list[list[float]] | None,
        steps: list[dict] | None,
        seed: int,
    ) -> np.ndarray:
        """Return one row per step: a flag (1 if the step has a forecast, else 0) followed by its scenarios."""
        days = np.arange(-self.n_days, 0) % len(units)
        past_units = np.array(units, float)[days]
        tie_breakers = np.random.default_rng(seed).random(len(units))[days]
        residuals = (
            past_units[self._followed] - past_units[self._followed - _DAYS_PER_WEEK]
        )
        # Ties between days are common in sparse series. Break them at random to avoid spurious correlation.
        order = np.lexsort([tie_breakers[self._followed], residuals])

        draws = np.pad(past_units[self._same_weekday].clip(min=0), ((0, 0), (1, 0)))
        if steps:
            rows = np.array([step["h"] - 1 for step in steps])
            quantiles = np.sort([step["values"] for step in steps]).clip(min=0) * wt
            draws[rows, 0], draws[rows, 1:] = (
                1,
                quantiles @ self.interpolation[:, np.argsort(order)],
            )
            if corrections:
                ratios, relative_errors = np.hsplit(np.array(corrections), 2)
                draws[rows, 1:] *= (
                    ratios * (1 + relative_errors * self._deviations).clip(min=0)
                )[rows % _DAYS_PER_WEEK]
        return draws

    def summary(self, draws: np.ndarray) -> list[np.ndarray]:
        """Summarize summed draws per step: the number of members with a forecast, the mean, and each quantile."""
        steps = draws.reshape(self.n_steps, -1)
        sorted_draws = np.sort(steps[:, 1:])
        return [
            steps[:, 0].astype(np.int64),
            sorted_draws.mean(axis=1),
            *sorted_draws.T[self.places],
        ]


class _BiasRatio(NamedTuple):
    """A run's bias correction: the ratio of actual to expected units (``value``) and its relative standard error (``doubt``)."""

    value: float = 1.0
    doubt: float = 0.0

    def weighed_against(self, other: _BiasRatio) -> _BiasRatio:
        """Return the inverse-variance weighted mean. Both ratios use the same recent sales, so errors are not assumed to cancel."""
        weight = self.doubt**2 / (self.doubt**2 + other.doubt**2) if self.doubt else 0.0
        return _BiasRatio(
            *((1 - weight) * left + weight * right for left, right in zip(self, other))
        )


def _compute_bias_corrections(
    forecasts: DataFrame,
    history: DataFrame,
    origins: list[int],
    sampler: _ScenarioSampler,
) -> DataFrame:
    """Compute each origin's ``corrections``: a ratio and its relative standard error for steps 1 to 7, repeating weekly.

    The size of the collected and broadcast data is bounded by the number of calendar days.
    """
    settings, span = sampler.settings, sampler.span
    forecasts = forecasts.withColumn(
        "weekday", pmod(col("origin_day") + col("h"), lit(_DAYS_PER_WEEK))
    )
    ratios = _compute_bias_ratios(
        select_calibration_points(
            with_actuals(forecasts, history), origins, settings.recent_days
        ),
        sampler,
    )
    calibrated_origins = sorted({origin for origin, _ in ratios})
    if calibrated_origins:
        daily_totals = np.array(
            sum_arrays(history, ["lvl"], ["units"], calibrated_origins[-1])
            .first()
            .units
        )
        span_forecasts = forecasts.where(
            col("origin_day").isin(calibrated_origins) & (col("h") <= span)
        )
        shifted_points = with_actuals(
            span_forecasts.withColumn("h", col("h") - span), history
        )
        for (origin, weekday), naive_ratio in _compute_bias_ratios(
            shifted_points, sampler
        ).items():
            drift = _estimate_drift(
                daily_totals[:origin][-settings.history_days :], span
            )
            if drift is not None:
                naive_ratio = _BiasRatio(
                    naive_ratio.value, max(naive_ratio.doubt, drift)
                )
                ratios[origin, weekday] = ratios.get(
                    (origin, weekday), naive_ratio
                ).weighed_against(naive_ratio)
    rows = [
        (
            origin,
            [
                list(ratios.get((origin, (origin + h) % _DAYS_PER_WEEK), _BiasRatio()))
                for h in range(1, _DAYS_PER_WEEK + 1)
            ],
        )
        for origin in calibrated_origins
    ]
    return broadcast(
        create_small_df(
            history.sparkSession,
            rows,
            "origin_day int, corrections array<array<double>>",
        )
    )


def _estimate_drift(daily_totals: np.ndarray, span: int) -> float | None:
    """Return the RMS log change in sales between adjacent ``span``-day windows, or None if no such windows both have sales."""
    cumulative = np.cumsum([0, *daily_totals])
    window_sums = cumulative[span:] - cumulative[:-span]
    before = window_sums[:-span]
    after = window_sums[span:]
    has_sales = (before > 0) & (after > 0)
    return (
        float(np.sqrt(np.mean(np.log(after[has_sales] / before[has_sales]) ** 2)))
        if has_sales.any()
        else None
    )


def _compute_bias_ratios(
    points: DataFrame, sampler: _ScenarioSampler
) -> dict[tuple[int, int], _BiasRatio]:
    """Compute the ratio of actual units to scenario means by origin and weekday, estimating its error from per-series residuals."""
    cleaned_points = points.withColumn("values", clip_and_sort_quantiles("values"))
    mean = sum(
        col("values")[i] * weight
        for i, weight in enumerate(sampler.interpolation.mean(axis=1).tolist())
    )
    series_totals = cleaned_points.groupBy(*RUN_KEY, "weekday").agg(
        F.sum(greatest("actual", lit(0.0))).alias("sold"),
        F.sum(mean * col("wt")).alias("expected"),
    )
    sold, expected = col("sold"), col("expected")
    ratio = (F.sum(sold) + _PRIOR_UNITS) / (F.sum(expected) + _PRIOR_UNITS)
    sum_squared_residuals = (
        F.sum(sold * sold)
        - 2 * ratio * F.sum(sold * expected)
        + ratio * ratio * F.sum(expected * expected)
    )
    relative_error = sqrt(clip_negative(sum_squared_residuals)) / (
        F.sum(sold) + _PRIOR_UNITS
    )
    rows = (
        series_totals.groupBy("origin_day", "weekday")
        .agg(ratio, relative_error)
        .collect()
    )
    return {(origin, weekday): _BiasRatio(*stats) for origin, weekday, *stats in rows}
