"""Cluster utilities for shared storage, caching and parallelism."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import (
    FIRST_COMPLETED,
    FIRST_EXCEPTION,
    ThreadPoolExecutor,
    wait,
)
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.files import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 4

# Above this many tasks per stage, scheduling overhead outweighs the benefit of smaller tasks.
_MAX_TASKS = 100_000
_CHECKPOINT_DIR_LOCK = threading.Lock()
_SCRATCH_SCOPE: ContextVar[list[ScratchFolder]] = ContextVar("scratch folders")

Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfcast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a scratch folder in shared storage, kept until it is released or its scope or the application ends."""
    folder = ScratchFolder(spark, get_shared_dir(spark))
    _SCRATCH_SCOPE.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all scratch folders created inside the block on exit, including on failure."""
    folders: list[ScratchFolder] = []
    token = _SCRATCH_SCOPE.set(folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in folders:
            folder.release()


def materialize(rows: DataFrame, scratch: ScratchFolder | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read it back, to avoid recomputing a reused result."""
    path = (scratch or create_scratch_folder(rows.sparkSession)) / uuid.uuid4().hex
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike :func:`materialize`, this preserves partitions and the row order within them."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. The eager count gives join planning accurate size statistics."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Result],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent actions as concurrent Spark jobs, so small jobs can use cores that a large one leaves idle.

    If an action fails, those that have not started are cancelled.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            pool.shutdown(cancel_futures=True)
        return [future.result() for future in futures]


def run_concurrently_lazy(
    spark: SparkSession, actions: Iterable[Callable[[], object]], max_workers: int
) -> None:
    """Like :func:`run_concurrently`, but consume ``actions`` lazily, fetching the next only when a worker is free."""
    with ThreadPoolExecutor(max_workers) as pool:
        running = set()
        for action in actions:
            running.add(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(action)
                )
            )
            if len(running) == max_workers:
                finished, running = wait(running, return_when=FIRST_COMPLETED)
                for future in finished:
                    future.result()
        for future in running:
            future.result()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few in-memory rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(1)


def compute_task_count(
    spark: SparkSession, n_items: int, max_per_task: int, least_per_task: int = 1
) -> int:
    """Return the task count for CPU-bound work, which Spark's size-based partitioning would underestimate.

    Targets one task per core, subject to the bounds on items per task.
    """
    min_tasks = min(math.ceil(n_items / max_per_task), _MAX_TASKS)
    return max(
        1,
        min_tasks,
        min(spark.sparkContext.defaultParallelism, n_items // least_per_task),
    )


def compute_shuffle_partitions(spark: SparkSession, n_chunks: int = 1) -> int:
    """Return the partition count for ``n_chunks`` task-sized chunks, at least ``spark.sql.shuffle.partitions``."""
    return max(
        min(n_chunks, _MAX_TASKS), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
