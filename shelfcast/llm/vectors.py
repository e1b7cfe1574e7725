"""Exact arithmetic on integer vectors with components of arbitrary magnitude."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    forall,
    format_string,
    isnotnull,
    raise_error,
    transform,
    when,
)

from shelfcast.functions.numeric import is_finite

# Every double of at least this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52
_LONG_LIMIT = 2**63


def quantize(embedding: Column | str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``, stored as a double to avoid integer overflow.

    Returns null only if the vector is null or contains a null or non-finite component.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(
            F.abs(scaled) < _INTEGRAL_DOUBLE_THRESHOLD, floor(scaled).cast("double")
        ).otherwise(scaled)

    return when(forall(embedding, is_finite), transform(embedding, quantize_component))


def drop_null_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector``, dropping rows whose vector is null or contains a null."""
    # The explode blocks predicate pushdown, which would recompute a derived vector for every filter.
    vectors = df.select(
        col("vec_id").cast("long"), explode(array("vector")).alias("vector")
    )
    return vectors.where(forall("vector", isnotnull))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as zero-padded rows, using the narrowest dtype that represents all components exactly."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    max_abs = _max_abs(values)
    width = max(1, lengths.max(initial=0))
    matrix = np.zeros(
        (len(vectors), width),
        np.min_scalar_type(-1 - max_abs) if max_abs < _LONG_LIMIT else float,
    )
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad each row to ``width`` columns."""
    return (
        matrix[:, :width]
        if width <= matrix.shape[1]
        else np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
    )


def to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integral values of any dtype to Python integers, which cannot overflow."""
    return np.frompyfunc(int, 1, 1)(values)


def column_sums(matrix: np.ndarray) -> np.ndarray:
    """Return the exact column sums as Python integers."""
    fits_int64 = _max_abs(matrix) * len(matrix) < _LONG_LIMIT
    return (
        to_python_ints(matrix.sum(axis=0, dtype=np.int64))
        if fits_int64
        else to_python_ints(matrix).sum(axis=0)
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact row-wise inner products of two matrices.

    Returns Python integers if any product might overflow int64. Only the rows at risk use the slower
    arbitrary-precision arithmetic.
    """
    if max(_max_abs(left), 1) * max(_max_abs(right), 1) * left.shape[1] < _LONG_LIMIT:
        return np.einsum("ij,ij->i", left.astype(np.int64), right.astype(np.int64))
    norm_bounds = [
        1 + np.linalg.norm(matrix.astype(float), axis=1) for matrix in (left, right)
    ]
    fits_int64 = norm_bounds[0] * norm_bounds[1] < _LONG_LIMIT / 2
    products = np.empty(len(left), object)
    products[fits_int64] = np.einsum(
        "ij,ij->i",
        left[fits_int64].astype(np.int64),
        right[fits_int64].astype(np.int64),
    )
    products[~fits_int64] = (
        to_python_ints(left[~fits_int64]) * to_python_ints(right[~fits_int64])
    ).sum(axis=1)
    return products


def squared_distances(matrix: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Compute the exact squared distance from each row to a point. Result types follow :func:`inner_products`."""
    fits_int64 = _max_abs(matrix) + _max_abs(point) < _LONG_LIMIT
    deltas = (
        matrix.astype(np.int64) - point.astype(np.int64)
        if fits_int64
        else to_python_ints(matrix) - to_python_ints(point)
    )
    return inner_products(deltas, deltas)


def clip_to_int64(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clip values to the int64 range and flag whether each was above (1), below (-1) or within (0) it."""
    clipped = values.clip(-_LONG_LIMIT, _LONG_LIMIT - 1)
    return clipped.astype(np.int64), np.sign(values - clipped).astype(np.int8)


def raise_if_clipped(value_col: str, overflow_col: str) -> Column:
    """Return ``value_col`` as an expression that raises when evaluated on a value clipped by :func:`clip_to_int64`."""
    overflow_error = raise_error(
        format_string(f"the {value_col} of vector %s does not fit 64 bits", "vec_id")
    )
    return (
        when(col(overflow_col) == 0, col(value_col))
        .otherwise(overflow_error)
        .alias(value_col)
    )


def _max_abs(values: np.ndarray) -> int:
    return max(-int(values.min(initial=0)), int(values.max(initial=0)))
