"""Sources, sinks and query lifecycle management shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.cluster import is_local
from shelfcast.run import Run

# Late rows are never dropped, so state grows with the input. RocksDB keeps it on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(run: Run, table: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return run.inputs.stream(table, run.settings.stream.files_per_batch)


def build_parquet_writer(run: Run, df: DataFrame, name: str) -> DataStreamWriter:
    """Build a writer that appends rows exactly once to the Parquet directory ``name``, using Spark's file sink."""
    return df.writeStream.format("parquet").options(
        path=run.path(name), checkpointLocation=_checkpoint_path(run, name)
    )


def build_foreach_batch_writer(
    run: Run, df: DataFrame, name: str, batch_fn: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch of new or updated rows to ``batch_fn``, which must be idempotent."""
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(batch_fn)
        .options(checkpointLocation=_checkpoint_path(run, name))
    )


def run_streaming_queries(run: Run, *writers: DataStreamWriter) -> None:
    """Run the queries concurrently until all available input is processed or, when polling, until one terminates."""
    spark = run.spark
    poll_seconds = run.settings.stream.poll_seconds
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    # Adaptive execution cannot coalesce state partitions, and Spark's default of 200 is too many for a single machine.
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    queries = []
    try:
        with _apply_default_conf(spark, _ROCKSDB_STATE_STORE_CONF | shuffle_conf):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        should_stop = any if poll_seconds else all
        while not should_stop([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _checkpoint_path(run: Run, name: str) -> str:
    return run.path(f"_checkpoints/{name}")


@contextmanager
def _apply_default_conf(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys the user has not set. Queries copy the config when they start."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
