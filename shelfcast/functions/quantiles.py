"""Forecast quantiles (nine by default) and column expressions to compute, validate and score them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    forall,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from shelfcast.errors import InputError
from shelfcast.functions.numeric import is_finite, clip_negative


@dataclass(frozen=True)
class Quantile:
    """A quantile level, stored in exact thousandths so that ranks and labels are unaffected by rounding."""

    per_mille: int | Decimal

    @classmethod
    def of(cls, level: Decimal | str) -> Quantile:
        per_mille = Decimal(level) * 1000
        return cls(int(per_mille) if per_mille % 1 == 0 else per_mille)

    @property
    def level(self) -> float:
        return float(self.per_mille / 1000)

    @property
    def label(self) -> str:
        """The level formatted with at least three decimal places."""
        return f"{Decimal(self.per_mille).scaleb(-3).normalize():f}".ljust(
            len("0.000"), "0"
        )

    @property
    def column(self) -> str:
        return self.label.replace("0.", "q")

    @property
    def z(self) -> float:
        return (
            NormalDist().inv_cdf(self.level)
            if self.level < 1
            else -Quantile(1000 - self.per_mille).z
        )


def validate_intervals(intervals: Iterable[float] | float) -> tuple[float, ...]:
    """Sort and deduplicate one or more interval percentages, which must be strictly between 0 and 100."""
    percents = sorted(
        set(intervals if isinstance(intervals, Iterable) else [intervals])
    )
    if not percents or not all(0 < percent < 100 for percent in percents):
        raise InputError(
            f"give one or more intervals strictly between 0 and 100 percent, not {percents}"
        )
    return tuple(
        int(percent) if percent % 1 == 0 else float(percent) for percent in percents
    )


def upper_quantile(percent: float) -> Quantile:
    """Return the quantile at the upper bound of a central interval."""
    return Quantile.of((100 + Decimal(str(percent))) / 200)


def central_quantiles(intervals: Sequence[float]) -> tuple[Quantile, ...]:
    """Return the median and both bounds of each interval in ascending order. ``intervals`` must be sorted."""
    return tuple(
        map(
            upper_quantile,
            [*(-percent for percent in reversed(intervals)), 0, *intervals],
        )
    )


DEFAULT_INTERVALS = (50, 67, 95, 99)
QUANTILES = central_quantiles(DEFAULT_INTERVALS)
QUANTILE_LEVELS = tuple(quantile.level for quantile in QUANTILES)


def gaussian_quantile(mean: Column, sigma: Column, z: Column | float) -> Column:
    """Return a quantile of a Gaussian forecast, clipped at 0 because demand cannot be negative."""
    return clip_negative(mean + sigma * z)


def gaussian_quantiles(mean: Column, sigma: Column) -> Column:
    """Return the nine clipped quantiles of a Gaussian forecast as an array."""
    return array(
        *(gaussian_quantile(mean, sigma, quantile.z) for quantile in QUANTILES)
    )


def is_valid_quantile_array(values: Column | str) -> Column:
    """Return whether an array contains exactly one finite value per quantile."""
    return coalesce(
        (array_size(values) == len(QUANTILES)) & forall(values, is_finite), lit(False)
    )


def rescale_quantiles(
    values: Column, scale: Column, quantiles: Sequence[Quantile] = QUANTILES
) -> Column:
    """Multiply each element of a quantile array by ``scale``."""
    return array(*(values[index] * scale for index in range(len(quantiles))))


def clip_and_sort_quantiles(values: Column | str) -> Column:
    """Clip quantiles at 0 and sort them in ascending order."""
    return sort_array(transform(values, clip_negative))


def quantile_columns(
    values: Column, quantiles: Sequence[Quantile] = QUANTILES
) -> list[Column]:
    """Unpack a quantile array into columns, such as ``q005`` to ``q995``."""
    return [
        values[index].alias(quantile.column) for index, quantile in enumerate(quantiles)
    ]


def explode_quantiles(values: Column) -> Column:
    """Explode an array of nine quantiles into rows of ``quantile`` (the label), ``level`` and ``value``."""
    structs = (
        struct(
            lit(q.label).alias("quantile"),
            lit(q.level).alias("level"),
            values[i].alias("value"),
        )
        for i, q in enumerate(QUANTILES)
    )
    return inline(array(*structs))


def pinball_loss(error: Column, level: Column | float) -> Column:
    """Return the pinball loss of one quantile forecast, where ``error`` is actual minus forecast."""
    return greatest(error * level, error * (level - 1))


def mean_pinball_loss(actual: Column, values: Column) -> Column:
    """Return the mean pinball loss over an array of nine quantiles."""
    losses = [
        pinball_loss(actual - values[index], level)
        for index, level in enumerate(QUANTILE_LEVELS)
    ]
    return sum(losses[1:], losses[0]) / len(losses)
