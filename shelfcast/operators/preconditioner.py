"""Solver and preconditioner for reconciling the series above item level, for a single run and step.

Each aggregate series has a Lagrange multiplier, equal to its mean minus the sum of its members. All rows in a cell (a
store-department pair) share the same total multiplier, and the item trees respond to it linearly. This gives a symmetric
system with one equation per series, solved by projected conjugate gradients (Gould, Hribar and Nocedal, 2001). Only
computing the trees' response requires a pass over the history.

The preconditioner solves the same problem with each department reduced to one average item. It is exact when every
store sells every item and remains a good approximation when the panel has gaps, so the number of passes is small and
does not grow with the item count. It also keeps the total multipliers equal across cells that can exchange units freely.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from shelfcast.errors import CheckError
from shelfcast.operators.item_trees import NO_ANCHOR

# Convergence tolerances for the outer solver (relative to the means) and the preconditioner's inner solver.
_TOLERANCE, _INNER_TOLERANCE = 1e-12, 1e-12
_MAX_INNER_ITERATIONS = 100_000
# Hierarchy levels above the cells within a store and within a department, in bottom-up order.
_STORE_TREE, _DEPARTMENT_TREE = (8, 3), (7, 5)


class CellMemberships(NamedTuple):
    """Cell-to-series mapping: cell ``cells[i]`` belongs to series ``series[i]`` at level ``levels[i]``."""

    levels: np.ndarray
    series: np.ndarray
    cells: np.ndarray


class MultiplierSolver:
    """Projected conjugate gradient solver for the multipliers of the series with the given ``means``.

    ``start`` holds each cell's units when all multipliers are zero. Cells with the same label in ``pools`` exchange
    units freely, and those labelled ``NO_ANCHOR`` are unconstrained. ``slacks`` holds each cell's slack at the three
    tree levels, and ``branches`` holds its state-department and department indices.
    """

    def __init__(
        self,
        means: np.ndarray,
        memberships: CellMemberships,
        start: np.ndarray,
        pools: np.ndarray,
        slacks: np.ndarray,
        branches: np.ndarray,
    ) -> None:
        self._means = means
        self._summing = _SparseMatrix(
            memberships.series, memberships.cells, 1.0, (len(means), len(pools))
        )
        self._average_items = _CellLeastSquares(
            self._summing, memberships, pools, slacks, branches
        )
        sums = self._summing.times(start)
        self._values = np.zeros(len(means))
        self._direction = np.zeros(len(means))
        self._residual = means - sums
        self._norm = math.inf
        self._goal = _TOLERANCE**2 * (means @ means + sums @ sums)
        self._turn()

    @property
    def solved(self) -> bool:
        return self._norm <= self._goal

    @property
    def sums(self) -> np.ndarray:
        return self._means - self._values

    @property
    def pulls(self) -> np.ndarray:
        """The current total multiplier for each cell."""
        return self._summing.spread(self._values)

    @property
    def trial_pulls(self) -> np.ndarray:
        """The search direction summed per cell. :meth:`advance` expects the item trees' response to it."""
        return self._summing.spread(self._direction)

    def advance(self, tree_response: np.ndarray) -> None:
        if not self.solved:
            matvec = self._direction + self._summing.times(tree_response)
            step_size = self._norm / (self._direction @ matvec)
            self._values, self._residual = (
                self._values + step_size * self._direction,
                self._residual - step_size * matvec,
            )
            self._turn()

    def _turn(self) -> None:
        preconditioned, self._residual = self._average_items.solve(self._residual)
        previous_norm, self._norm = self._norm, self._residual @ preconditioned
        self._direction = preconditioned + self._norm / previous_norm * self._direction


class _SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.shape[0]
        ).astype(float)

    def spread(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by ``vector``."""
        return np.bincount(
            self.columns, self.values * vector[self.rows], self.shape[1]
        ).astype(float)


class _CellLeastSquares:
    """Cell-level least squares that penalizes changes to pools, states and departments according to their slack."""

    def __init__(
        self,
        summing_matrix: _SparseMatrix,
        memberships: CellMemberships,
        pools: np.ndarray,
        slacks: np.ndarray,
        branches: np.ndarray,
    ) -> None:
        anchored = np.flatnonzero(pools != NO_ANCHOR)
        self._summing = summing_matrix
        self._held = anchored
        self._pools = pools[anchored]
        entries = [
            (memberships.series, memberships.cells, np.ones(len(memberships.cells)))
        ]
        n_rows = summing_matrix.shape[0]
        child_slack = np.full(len(anchored), np.inf)
        for slack, labels in zip(
            slacks[:, anchored], (self._pools, *branches[:, self._pools])
        ):
            _, groups = np.unique(labels, return_inverse=True)
            penalty = (
                1 / np.bincount(groups, slack) - 1 / np.bincount(groups, child_slack)
            ).clip(min=0)
            entries.append((n_rows + groups, anchored, np.sqrt(penalty)[groups]))
            n_rows, child_slack = n_rows + len(penalty), slack
        self._system = _SparseMatrix(
            *map(np.concatenate, zip(*entries)), (n_rows, len(pools))
        )
        self._damper = _TreePreconditioner(memberships, len(pools))

    def solve(self, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the multipliers that cancel ``residual``, and the residual with its unconstrained component removed."""
        inner_residual = np.pad(residual, (0, self._system.shape[0] - len(residual)))
        (units, direction), previous_norm = (
            np.zeros((2, self._system.shape[1])),
            math.inf,
        )
        for _ in range(_MAX_INNER_ITERATIONS):
            gradient = self._system.spread(inner_residual)
            preconditioned = self._damper.apply(gradient)
            norm = gradient @ preconditioned
            if norm <= _INNER_TOLERANCE**2 * (residual @ residual):
                return inner_residual[: len(residual)], inner_residual[
                    : len(residual)
                ] + self._summing.times(self._resisted(units))
            direction = preconditioned + norm / previous_norm * direction
            matvec = self._system.times(direction)
            step_size = norm / (matvec @ matvec)
            previous_norm = norm
            units = units + step_size * direction
            inner_residual = inner_residual - step_size * matvec
        raise CheckError(
            f"reconciling the cells did not converge within {_MAX_INNER_ITERATIONS} iterations"
        )

    def _resisted(self, units: np.ndarray) -> np.ndarray:
        """Return the mean units of each cell's pool, or zero for unconstrained cells."""
        pool_means = np.zeros(len(units))
        pools = self._pools
        pool_means[self._held] = (
            np.bincount(pools, units[self._held])[pools] / np.bincount(pools)[pools]
        )
        return pool_means


class _TreePreconditioner:
    """Compensates for the greater weight of large series, which would slow cell-level conjugate gradients.

    The cell hierarchy is the product of two trees. Each tree's inverse square root is applied bottom-up, one step per
    level: every series applies the rank-one update ``x - axis * sum(axis * x)`` to its members' gradient ``x``.
    A forward sweep followed by a backward sweep makes the operator positive definite for any input.
    """

    def __init__(self, memberships: CellMemberships, n_cells: int) -> None:
        self._steps = []
        for tree in (_STORE_TREE, _DEPARTMENT_TREE):
            weight = np.ones(n_cells)
            for level in tree:
                series = memberships.series[memberships.levels == level]
                cells = memberships.cells[memberships.levels == level]
                squared_norm = np.bincount(series, weight[cells] ** 2)[series]
                scale = (1 + squared_norm) ** -0.5
                self._steps.append(
                    (series, cells, weight[cells] * ((1 - scale) / squared_norm) ** 0.5)
                )
                weight[cells] *= scale

    def apply(self, gradient: np.ndarray) -> np.ndarray:
        preconditioned = gradient.copy()
        for series, cells, axis in (*self._steps, *reversed(self._steps)):
            preconditioned[cells] -= (
                axis * np.bincount(series, axis * preconditioned[cells])[series]
            )
        return preconditioned
