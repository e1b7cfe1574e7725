"""Numeric expressions shared by the forecasters. Missing values are always null, never NaN."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, expr, lit, when


def int_array_literal(values: Iterable[int], dtype: str = "int") -> Column:
    """Build an integer array literal with a single JVM call instead of several per element."""
    return expr(
        f"cast(array({', '.join(str(int(value)) for value in values)}) as array<{dtype}>)"
    )


def is_finite(value: Column | str) -> Column:
    """Return whether a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def clip_negative(value: Column) -> Column:
    """Clip negative values to 0, preserving nulls."""
    return when(value < 0, 0.0).otherwise(value)


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Treat magnitudes below ``tolerance`` as rounding error and set them to 0."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def variance_from_log(log_residual: Column, floor: Column, mode: str) -> Column:
    """Convert a predicted ``g = ln(r**2 + floor)`` back to a variance, or 0 if ``floor`` is null.

    Mode ``"default"`` computes ``exp(g - floor)``. It approximates the exact ``"inverse"``, ``exp(g) - floor``,
    when the floor is tiny, but collapses the prediction intervals when no residual is near zero.
    """
    formulas = {
        "default": exp(log_residual - floor),
        "inverse": clip_negative(exp(log_residual) - floor),
    }
    return coalesce(formulas[mode], lit(0.0))
