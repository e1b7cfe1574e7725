"""Linear quantile regression on Spark, for all nine quantiles at once.

The pinball loss is smoothed to ``(q - 1/2)*e + sqrt(e^2 + s^2)/2`` and minimised by damped Newton steps, while
the smoothing ``s`` shrinks. Each pass over the rows returns a few small matrices. The smoothed derivatives also
estimate how far the loss is above its minimum (the duality gap), which provides the stopping criterion.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, when

from shelfcast.cluster import create_small_df
from shelfcast.errors import CheckError, InputError
from shelfcast.functions.quantiles import QUANTILE_LEVELS, QUANTILES, pinball_loss
from shelfcast.models.shards import Shards
from shelfcast.operators.dataset import TRAIN, VALIDATION, filter_splits

# Fractions of the Newton step that the line search evaluates in a single pass.
_STEP_FRACTIONS = np.array([1, 1 / 4, 1 / 16, 0])
# A quantile has converged when its loss is estimated to be within this relative tolerance of the minimum.
_TOLERANCE = 0.002
_SHRINK_FACTOR = 8
_MAX_PASSES = 300
# Sized so that a batch's residuals at all trial points fit in the CPU cache.
_ROWS_PER_BATCH = 1024


def linear_quantile_report(dataset: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Fit each quantile on the given lags of the training rows, and report its coefficients and loss on both splits."""
    features = [col(f"lag{lag}") for lag in lags]
    with Shards(filter_splits(dataset, TRAIN), array("scaled", *features)) as examples:
        coefficients = dict(
            zip(QUANTILES, fit_linear_quantiles(examples, len(lags)).tolist())
        )

    def loss_by_split(level: float, intercept: float, *weights: float) -> Column:
        predicted = sum(
            (feature * weight for feature, weight in zip(features, weights)),
            lit(intercept),
        )
        loss = pinball_loss(col("scaled") - predicted, level)
        return array(
            *(avg(when(col("split") == split, loss)) for split in (TRAIN, VALIDATION))
        )

    metrics = dataset.agg(
        *(
            loss_by_split(quantile.level, *coefficients[quantile])
            for quantile in QUANTILES
        )
    ).first()
    rows = [
        (quantile.label, *coefficients[quantile], examples.n_rows, *losses)
        for quantile, losses in zip(QUANTILES, metrics)
    ]
    weight_fields = ", ".join(f"w{lag} double" for lag in lags)
    schema = f"quantile string, intercept double, {weight_fields}, n_train bigint, train_loss double, val_loss double"
    return create_small_df(dataset.sparkSession, rows, schema)


def fit_linear_quantiles(examples: Shards, n_features: int) -> np.ndarray:
    """Fit one row of coefficients per quantile, intercept first. Each example holds the target, then the features."""
    if not examples.n_rows:
        raise InputError("no series has a training row")
    states = [
        _QuantileFitState(level, np.zeros(n_features + 1), np.zeros(n_features + 1))
        for level in QUANTILE_LEVELS
    ]
    for _ in range(_MAX_PASSES):
        unconverged = [state for state in states if not state.done]
        if not unconverged:
            return np.array([state.coefficients for state in states])
        trials = [
            (state.level, state.smoothing, state.points()) for state in unconverged
        ]
        means = (
            examples.total(_evaluate_trial_points, trials).reshape(
                len(trials), len(_STEP_FRACTIONS), -1
            )
            / examples.n_rows
        )
        for state, trial_stats in zip(unconverged, means):
            state.advance(trial_stats)
    raise CheckError(
        f"quantile regression did not converge within {_MAX_PASSES} passes"
    )


@dataclass
class _QuantileFitState:
    """Optimiser state for one quantile."""

    level: float
    coefficients: np.ndarray
    direction: np.ndarray
    smoothing: float = 1.0
    reach: float = 1.0
    done: bool = False

    def points(self) -> np.ndarray:
        return self.coefficients + np.outer(
            _STEP_FRACTIONS, self.reach * self.direction
        )

    def advance(self, trial_stats: np.ndarray) -> None:
        """Move to the best trial point and compute the next Newton direction."""
        best = int(trial_stats[:, 0].argmin())
        n_coefs = len(self.coefficients)
        (_, loss, gap), gradient, hessian = np.split(
            trial_stats[best], [3, 3 + n_coefs]
        )
        self.coefficients = self.points()[best]
        self.direction = -np.linalg.lstsq(hessian.reshape(n_coefs, n_coefs), gradient)[
            0
        ]
        # Shrink the step size if no trial reduced the loss; otherwise let it recover towards a full Newton step.
        self.reach = min(1.0, 4 * self.reach * _STEP_FRACTIONS[best]) or self.reach / 64
        predicted_decrease = -gradient @ self.direction
        self.done = gap + predicted_decrease <= _TOLERANCE * loss + 1e-12
        if predicted_decrease < gap:
            self.smoothing /= _SHRINK_FACTOR


def _evaluate_trial_points(
    blocks: Iterator[np.ndarray], trials: list[tuple[float, float, np.ndarray]]
) -> np.ndarray:
    """Sum the smoothed loss, pinball loss, duality gap, gradient and Hessian for each trial point."""
    points = np.concatenate([points for *_, points in trials])
    levels, smoothings = np.repeat(
        [trial[:2] for trial in trials], len(_STEP_FRACTIONS), axis=0
    ).T[:, :, None]
    centred_levels = levels - 0.5
    smoothing_sq = smoothings**2
    n_coefs = points.shape[1]
    # Multiplying by columns of [1, features, target] gives the residuals at all points in one matrix product.
    residual_weights, (row_idx, col_idx) = np.column_stack(
        [-points, np.ones(len(points))]
    ), np.triu_indices(n_coefs)

    column_sums = np.zeros(n_coefs + 1)
    grad_sums = np.zeros(points.shape)
    hess_sums = np.zeros((len(points), len(row_idx)))
    abs_sums, smooth_abs_sums, reciprocal_sums = np.zeros((3, len(points)))
    buffers = np.empty((2, len(points) * _ROWS_PER_BATCH))
    for block in blocks:
        for start in range(0, len(block), _ROWS_PER_BATCH):
            rows = block[start : start + _ROWS_PER_BATCH]
            columns = np.ones((n_coefs + 1, len(rows)))
            columns[1:-1], columns[-1] = rows[:, 1:].T, rows[:, 0]
            ones, (residuals, scratch) = columns[0], buffers[
                :, : len(points) * len(rows)
            ].reshape(2, len(points), -1)
            column_sums += columns @ ones
            np.matmul(residual_weights, columns, out=residuals)
            abs_sums += np.abs(residuals, out=scratch) @ ones
            smooth_abs_sums += (
                np.sqrt(
                    np.add(
                        np.square(residuals, out=scratch), smoothing_sq, out=scratch
                    ),
                    out=scratch,
                )
                @ ones
            )
            reciprocal_sums += np.divide(1.0, scratch, out=scratch) @ ones
            grad_sums += np.multiply(residuals, scratch, out=residuals) @ columns[:-1].T
            hess_sums += (
                np.multiply(np.square(scratch, out=residuals), scratch, out=scratch)
                @ (columns[row_idx] * columns[col_idx]).T
            )

    # The Hessian is symmetric, so only its upper triangle was accumulated.
    hessian = np.zeros((len(points), n_coefs, n_coefs))
    hessian[:, row_idx, col_idx] = hessian[:, col_idx, row_idx] = (
        smoothing_sq / 2 * hess_sums
    )
    linear_term = centred_levels[:, 0] * (residual_weights @ column_sums)
    sums = [
        linear_term + smooth_abs_sums / 2,
        linear_term + abs_sums / 2,
        (abs_sums - smooth_abs_sums + smoothing_sq[:, 0] * reciprocal_sums) / 2,
        -(centred_levels * column_sums[:-1] + grad_sums / 2),
        hessian.reshape(len(points), -1),
    ]
    return np.column_stack(sums).reshape(len(trials), len(_STEP_FRACTIONS), -1)
