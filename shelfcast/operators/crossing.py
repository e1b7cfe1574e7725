"""Least-squares reconciliation for runs with crossed (non-nested) series, such as stores and departments.

The history rows and the item-level means are shuffled once into materialized blocks, partitioned by item.
The item trees are eliminated exactly (:mod:`shelfcast.operators.item_trees`), which leaves one unknown for each series
above the items (:mod:`shelfcast.operators.preconditioner`). Each pass broadcasts a multiplier per cell and step, and
every task pre-aggregates its items' response per cell before the shuffle. Like model weights, the per-cell arrays are
held in memory; they grow with stores and departments, not with items, and their size is checked against a limit.

An item-store series with rows in several states does not nest in any tree. It is treated as a series above the items,
and its rows as separate cells.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfcast.cluster import materialize, run_concurrently, compute_task_count
from shelfcast.errors import CheckError, InputError
from shelfcast.operators.hierarchy import (
    CELL_KEYS,
    ITEM_LEVEL,
    PAIR_LEVEL,
    SERIES_KEY,
    STATE_ITEM_LEVEL,
    explode_levels,
    series_id,
)
from shelfcast.operators.item_trees import NO_ANCHOR, ItemTrees
from shelfcast.operators.preconditioner import CellMemberships, MultiplierSolver

# Maximum number of multipliers (cells times steps) solved together. With many cells, the steps are solved in batches.
MAX_PULLS = 2_000_000

_ROWS_PER_BLOCK = 20_000
_LEAST_ROWS_PER_BLOCK = 200
_MAX_PASSES = 1000
_TREE_LEVELS = (PAIR_LEVEL, STATE_ITEM_LEVEL, ITEM_LEVEL)
_TREE_KEYS = ["item_id", "state_id", "store_id"]
_SOLUTION_SCHEMA = "lvl int, id string, h int, mean double, solution double"

State = TypeVar("State")


def solve_crossed_hierarchy(
    base_means: DataFrame,
    history_keys: DataFrame,
    multi_state_pairs: DataFrame,
    origins: Sequence[int],
    horizon: int,
) -> DataFrame:
    """Return each mean in ``base_means`` with its reconciled ``solution``, for the given runs.

    ``multi_state_pairs`` holds the ``id`` of each item-store series with rows in several states.
    """
    cells = _Cells(history_keys, multi_state_pairs)
    batch_size = MAX_PULLS // cells.count

    def solve_batch(origin: int, steps: range) -> DataFrame:
        means = base_means.where(
            (col("origin_day") == origin) & col("h").between(steps[0], steps[-1])
        )
        return _solve(cells, means, steps).withColumn("origin_day", lit(origin))

    batches = [
        range(1, horizon + 1)[start : start + batch_size]
        for start in range(0, horizon, batch_size)
    ]
    return reduce(
        DataFrame.unionByName,
        (solve_batch(origin, steps) for origin in origins for steps in batches),
    )


class _Cells:
    """An index of cells. ``members`` maps them to the series above the items, and ``rows`` maps history rows to them."""

    def __init__(self, history_keys: DataFrame, multi_state_pairs: DataFrame) -> None:
        rows = history_keys.distinct().join(
            multi_state_pairs, series_id(PAIR_LEVEL) == col("id"), "left"
        )
        multi_state_item = when(isnotnull("id"), col("item_id")).alias("item_id")
        rows = materialize(
            rows.select(*_TREE_KEYS, struct(*CELL_KEYS, multi_state_item).alias("keys"))
        )
        keys = rows.select("keys").distinct().limit(MAX_PULLS + 1).toArrow()
        if len(keys) > MAX_PULLS:
            raise InputError(
                f"means above the items can be reconciled over at most {MAX_PULLS} departments of stores"
            )
        cell_index = rows.sparkSession.createDataFrame(
            keys.append_column("cell", pa.array(np.arange(len(keys))))
        )
        self.count, self.n_rows = len(keys), rows.count()
        self.rows = rows.join(broadcast(cell_index), "keys").drop("keys")
        self.members = (
            explode_levels(cell_index.select("cell", "keys.*"))
            .select(*SERIES_KEY, "cell")
            .toArrow()
            .to_pandas()
        )
        keys_pdf = keys.flatten().to_pandas()
        groupings = (["keys.state_id", "keys.dept_id"], ["keys.dept_id"])
        self.branches = np.array(
            [keys_pdf.groupby(columns, dropna=False).ngroup() for columns in groupings]
        )


class _Forest:
    """Runs distributed passes over the item trees for a batch of steps of one run. Multipliers have one row per cell."""

    def __init__(self, cells: _Cells, means: DataFrame, steps: range) -> None:
        def build_block(rows: pd.DataFrame, block_means: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(_TREE_KEYS)
            children = np.arange(len(rows))
            parents = []
            matrices = []
            series_ids = []
            for depth, level in enumerate(_TREE_LEVELS):
                keys = _TREE_KEYS[: len(_TREE_KEYS) - depth]
                series = (
                    rows.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
                )
                parents.append(series[children])
                children = np.flatnonzero(np.diff(series, prepend=-1))
                series_ids.append(rows[f"id{level}"].to_numpy()[children])
                matrices.append(
                    _pivot_by_step(
                        block_means[block_means["lvl"] == level], "id", steps
                    )
                    .reindex(series_ids[-1])
                    .to_numpy(float)
                )
            trees = rows["cell"].to_numpy(), parents, matrices
            return pd.DataFrame(
                {"trees": [pickle.dumps(trees)], "names": [pickle.dumps(series_ids)]}
            )

        n_blocks = compute_task_count(
            means.sparkSession, cells.n_rows, _ROWS_PER_BLOCK, _LEAST_ROWS_PER_BLOCK
        )
        block_id = pmod(
            xxhash64("item_id"), lit(max(n_blocks, cells.n_rows // _ROWS_PER_BLOCK))
        ).cast("int")
        rows_with_ids = cells.rows.withColumns(
            {f"id{level}": series_id(level) for level in _TREE_LEVELS}
        )
        grouped_rows, grouped_means = (
            df.withColumn("block", block_id)
            .repartitionById(n_blocks, "block")
            .groupBy("block")
            for df in (rows_with_ids, means.select("item_id", *SERIES_KEY, "h", "mean"))
        )
        self._blocks = materialize(
            grouped_rows.cogroup(grouped_means).applyInPandas(
                build_block, "trees binary, names binary"
            )
        )
        self._steps = steps
        self._shape = (cells.count, len(steps))

    def at_rest(self) -> np.ndarray:
        """Return each cell's units with zero multipliers, followed by its sensitivity (slack) at each tree level."""

        def accumulate_baseline(trees: ItemTrees, totals: np.ndarray, _: None) -> None:
            units, _ = trees.settle(np.zeros((len(trees.cells), totals.shape[-1])))
            for total, values in zip(totals, (units, *trees.slack_shares())):
                np.add.at(total, trees.cells, values)

        return self._combined(
            accumulate_baseline, None, F.sum, (1 + len(_TREE_LEVELS), *self._shape)
        )

    def answer(self, multipliers: np.ndarray) -> np.ndarray:
        """Return the change in each cell's units caused by the multipliers."""

        def accumulate_response(
            trees: ItemTrees, total: np.ndarray, multipliers: np.ndarray
        ) -> None:
            np.add.at(
                total,
                trees.cells,
                trees.settle(multipliers[trees.cells], with_means=False)[0],
            )

        return self._combined(accumulate_response, multipliers, F.sum, self._shape)

    def pools(self) -> np.ndarray:
        """Label each cell with the lowest cell index in its connected component, or ``NO_ANCHOR`` if unconstrained.

        Cells are connected if units can move between them at no cost. Each task merges the components that its own
        items link, and passes repeat until no task finds a link between two components.
        """

        def merge_components(
            trees: ItemTrees, deltas: np.ndarray, labels: np.ndarray
        ) -> None:
            local_labels = labels + deltas
            neighbors = trees.fellow_cells()
            steps = np.arange(labels.shape[1])
            while (
                mismatched := local_labels[trees.cells]
                != local_labels[neighbors, steps]
            ).any():
                edges = np.sort(
                    [
                        local_labels[trees.cells][mismatched],
                        local_labels[neighbors, steps][mismatched],
                    ],
                    axis=0,
                )
                np.minimum.at(
                    local_labels, (edges[1], mismatched.nonzero()[1]), edges[0]
                )
                local_labels = _followed(local_labels)
            deltas[:] = local_labels - labels

        # Append a sentinel row for ``NO_ANCHOR`` to index.
        labels = np.append(np.arange(self._shape[0]), NO_ANCHOR)[:, None].repeat(
            len(self._steps), axis=1
        )
        while (
            deltas := self._combined(
                merge_components, labels, F.min, labels.shape, np.int64
            )
        ).any():
            labels = _followed(labels + deltas)
        return labels[:-1]

    def solution(self, multipliers: np.ndarray) -> DataFrame:
        """Return the reconciled sum of each series and step that has a mean, given the multipliers."""
        broadcast_multipliers = self._blocks.sparkSession.sparkContext.broadcast(
            multipliers
        )
        first_step = self._steps[0]

        def solve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block in (block for batch in batches for block in batch.itertuples()):
                trees = ItemTrees(*pickle.loads(block.trees))
                _, sums = trees.settle(broadcast_multipliers.value[trees.cells])
                for level, series_ids, means, solved in zip(
                    _TREE_LEVELS, pickle.loads(block.names), trees.means, sums
                ):
                    series, step = mean_indices = np.nonzero(~np.isnan(means))
                    values = {
                        "h": first_step + step,
                        "mean": means[mean_indices],
                        "solution": solved[mean_indices],
                    }
                    yield pd.DataFrame(
                        {"lvl": level, "id": series_ids[series], **values}
                    )

        return self._blocks.mapInPandas(solve_partition, _SOLUTION_SCHEMA)

    def _combined(
        self,
        update: Callable[[ItemTrees, np.ndarray, State], None],
        state: State,
        combine: Callable[[str], Column],
        shape: tuple[int, ...],
        dtype: type = float,
    ) -> np.ndarray:
        """Run one pass: each task applies ``update`` per block to a zeroed array, and Spark aggregates the nonzero entries."""
        broadcast_state = self._blocks.sparkSession.sparkContext.broadcast(state)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            result = np.zeros(shape, dtype)
            for block in (block for batch in batches for block in batch["trees"]):
                update(
                    ItemTrees(*pickle.loads(block.as_buffer())),
                    result,
                    broadcast_state.value,
                )
            indices = np.flatnonzero(result)
            yield pa.record_batch(
                {"place": indices, "value": result.ravel()[indices].astype(float)}
            )

        partials = self._blocks.select("trees").mapInArrow(
            aggregate_partition, "place long, value double"
        )
        indices, values = (
            partials.groupBy("place").agg(combine("value")).toArrow().columns
        )
        broadcast_state.destroy()
        combined = np.zeros(shape, dtype)
        combined.flat[indices.to_numpy()] = values.to_numpy()
        return combined


def _solve(cells: _Cells, means: DataFrame, steps: range) -> DataFrame:
    forest = _Forest(cells, means.where("nests"), steps)
    upper_means = _pivot_by_step(
        means.where("not nests").select(*SERIES_KEY, "h", "mean").toArrow().to_pandas(),
        list(SERIES_KEY),
        steps,
    )
    series = upper_means.index.get_indexer(
        pd.MultiIndex.from_frame(cells.members[list(SERIES_KEY)])
    )
    baseline, components = run_concurrently(
        means.sparkSession, forest.at_rest, forest.pools
    )

    def build_solver(step: int) -> MultiplierSolver:
        has_mean = upper_means.iloc[:, step].notna().to_numpy()
        series_indices = np.append(np.where(has_mean, has_mean.cumsum() - 1, -1), -1)[
            series
        ]
        step_members = cells.members[series_indices >= 0]
        memberships = CellMemberships(
            step_members["lvl"].to_numpy(),
            series_indices[series_indices >= 0],
            step_members["cell"].to_numpy(),
        )
        targets = upper_means.iloc[has_mean, step].to_numpy(float)
        initial_units = baseline[0, :, step]
        sensitivities = baseline[1:, :, step]
        return MultiplierSolver(
            targets,
            memberships,
            initial_units,
            components[:, step],
            sensitivities,
            cells.branches,
        )

    solvers = list(map(build_solver, range(len(steps))))
    for _ in range(_MAX_PASSES):
        if all(solver.solved for solver in solvers):
            break
        responses = forest.answer(
            np.column_stack([solver.trial_pulls for solver in solvers])
        )
        for solver, response in zip(solvers, responses.T):
            solver.advance(response)
    else:
        raise CheckError(f"reconciliation did not converge within {_MAX_PASSES} passes")

    solved = (
        upper_means.melt(var_name="h", value_name="mean", ignore_index=False)
        .dropna()
        .reset_index()
    )
    solved["solution"] = np.concatenate([solver.sums for solver in solvers])
    upper_solution = means.sparkSession.createDataFrame(
        pa.Table.from_pandas(solved), _SOLUTION_SCHEMA
    )
    return forest.solution(
        np.column_stack([solver.pulls for solver in solvers])
    ).unionByName(upper_solution)


def _pivot_by_step(
    means: pd.DataFrame, series: str | list[str], steps: range
) -> pd.DataFrame:
    return means.pivot(index=series, columns="h", values="mean").reindex(columns=steps)


def _followed(labels: np.ndarray) -> np.ndarray:
    """Resolve each component label to its root by pointer jumping."""
    while ((next_labels := np.take_along_axis(labels, labels, axis=0)) != labels).any():
        labels = next_labels
    return labels
