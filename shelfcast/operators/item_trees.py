"""Exact, vectorized least-squares solver for item trees, given the multipliers from the levels above them.

Within an item, the history rows, their item-store series, the state-item series and the item itself form a tree. Given
the multiplier that the series above the items apply to each row, solving such a tree takes one bottom-up pass and
one top-down pass. All arrays have one column per step.

A row's anchor is its lowest series that has a mean. Moving units between rows with the same anchor, or into an
unanchored row, does not change the tree's loss. A solution therefore needs equal multipliers on rows with the same
anchor, and zero multipliers on unanchored rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NO_ANCHOR = -1


class ItemTrees(NamedTuple):
    """Trees over the sorted history rows of whole items. Each list has one entry per level, from item-store up."""

    # The index of the upper-level cell that each row belongs to.
    cells: np.ndarray
    # The parent series index of each row, or of each series in the level below.
    parents: list[np.ndarray]
    # Each series' means, NaN where missing.
    means: list[np.ndarray]

    def settle(
        self, multipliers: np.ndarray, with_means: bool = True
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Solve for the units of each row and the sum of each series that has a mean, given the rows' multipliers.

        The bottom-up pass computes each subtree's best ``estimate`` of its sum, and its ``sensitivity`` (slack): the
        change in that sum per unit of multiplier. If ``with_means`` is false, only the multipliers' effect is returned.
        """
        estimate, sensitivity, n_unanchored, level_states = (
            np.zeros(multipliers.shape),
            np.zeros(multipliers.shape),
            np.ones(multipliers.shape),
            [],
        )
        for parents, means in zip(self.parents, self.means):
            estimate, sensitivity, n_unanchored, multipliers = (
                _sum_by_parent(parents, values)
                for values in (estimate, sensitivity, n_unanchored, multipliers)
            )
            has_mean = ~np.isnan(means)
            target = np.nan_to_num(means) * with_means
            multiplier = multipliers / n_unanchored.clip(min=1)
            level_states.append(
                (
                    parents,
                    has_mean,
                    target,
                    multiplier,
                    estimate,
                    sensitivity,
                    n_unanchored,
                )
            )
            estimate = np.where(
                has_mean,
                np.where(
                    n_unanchored,
                    target + multiplier,
                    (estimate + sensitivity * target) / (1 + sensitivity),
                ),
                estimate,
            )
            sensitivity, n_unanchored, multipliers = (
                _compute_slack(has_mean, n_unanchored, sensitivity),
                n_unanchored * ~has_mean,
                multipliers * ~has_mean,
            )

        # Top-down pass: track the ancestors' total deviation from their means, and the units per unanchored row.
        total_residual, units, sums = 0.0, 0.0, []
        for (
            parents,
            has_mean,
            target,
            multiplier,
            estimate,
            sensitivity,
            n_unanchored,
        ) in reversed(level_states):
            residual = has_mean * np.where(
                n_unanchored,
                multiplier - total_residual,
                (estimate - target - sensitivity * total_residual) / (1 + sensitivity),
            )
            total_residual = total_residual + residual
            sums.insert(0, target + residual)
            units = np.where(
                has_mean,
                (sums[0] - estimate + sensitivity * total_residual)
                / n_unanchored.clip(min=1),
                units,
            )
            total_residual = total_residual[parents]
            units = units[parents]
        return units, sums

    def slack_shares(self) -> np.ndarray:
        """Return, per level, each row's share of its series' sensitivity, or of an ancestor's if that share is larger."""
        shape = (len(self.cells), self.means[0].shape[1])
        sensitivity = np.zeros(shape)
        n_unanchored = np.ones(shape)
        series = np.arange(shape[0])
        shares = []
        for parents, means in zip(self.parents, self.means):
            has_mean = ~np.isnan(means)
            series = parents[series]
            n_unanchored = _sum_by_parent(parents, n_unanchored)
            sensitivity = _compute_slack(
                has_mean, n_unanchored, _sum_by_parent(parents, sensitivity)
            )
            n_unanchored = n_unanchored * ~has_mean
            shares.append((sensitivity / np.bincount(series)[:, None])[series])
        return np.maximum.accumulate(shares[::-1])[::-1]

    def fellow_cells(self) -> np.ndarray:
        """Return, for each row, the cell of the first row with the same anchor, or ``NO_ANCHOR``."""
        rows = np.arange(len(self.cells))
        series = rows
        neighbors = np.full((len(rows), self.means[0].shape[1]), NO_ANCHOR)
        for parents, means in zip(self.parents, self.means):
            series = parents[series]
            anchored = ~np.isnan(means)[series] & (neighbors == NO_ANCHOR)
            first_rows = np.minimum.reduceat(
                np.where(anchored, rows[:, None], rows[-1]), _group_starts(series)
            )
            neighbors = np.where(anchored, self.cells[first_rows[series]], neighbors)
        return neighbors


def _compute_slack(
    has_mean: np.ndarray, n_unanchored: np.ndarray, child_sensitivity: np.ndarray
) -> np.ndarray:
    """Compute each series' sensitivity (slack) from the total sensitivity of its children.

    A series with a mean has sensitivity 1 if it has unanchored rows, and otherwise shares the multiplier with its
    children. A series without a mean inherits their total.
    """
    return np.where(
        has_mean,
        np.where(n_unanchored, 1, child_sensitivity / (1 + child_sensitivity)),
        child_sensitivity,
    )


def _group_starts(parents: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(parents, prepend=-1))


def _sum_by_parent(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, _group_starts(parents))
