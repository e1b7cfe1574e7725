"""Streaming jobs on the live point-of-sale (till) feed.

Uploads arrive up to a month late and may be delivered twice, so no watermark is set: every scan is counted exactly
once, whenever it arrives. Spark holds the running totals in state, and each micro-batch upserts those it changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.cluster import cached
from shelfcast.operators import scans
from shelfcast.operators.forecasts import get_latest_upper_bounds
from shelfcast.operators.hierarchy import KEYS, PAIR_KEY, SERIES_KEY, explode_levels
from shelfcast.run import Run
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas
from shelfcast.streaming.runner import (
    run_streaming_queries,
    read_stream,
    build_parquet_writer,
    build_foreach_batch_writer,
)

# Most rows in a micro-batch fall within the last few days, so daily tables are partitioned by week.
_WEEK_PARTITION_EXPR = "day div 7"


def stream_daily_units(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain net daily units per item and store. Scans missing units or a day go to ``uncounted_scans``."""
    run = Run(spark, input_dir, output_dir, settings)
    scan_stream = read_stream(run, schemas.SCANS)
    invalid_writer = build_parquet_writer(
        run, scans.get_invalid_scans(scan_stream, run.calendar), "uncounted_scans"
    )
    totals = scans.daily_totals(scans.get_valid_scans(scan_stream, run.calendar))
    return _upsert_totals(
        run, totals, "daily_units", [*PAIR_KEY, "day"], invalid_writer
    )


def stream_hierarchy_rollup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain net daily units at all 12 hierarchy levels, using the keys on each scan."""
    run = Run(spark, input_dir, output_dir, settings)
    valid_scans = scans.get_valid_scans(
        read_stream(run, schemas.SCANS), run.calendar, KEYS
    )
    return _upsert_totals(
        run,
        scans.daily_totals(explode_levels(valid_scans), SERIES_KEY),
        "series_units",
        [*SERIES_KEY, "day"],
    )


def stream_day_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    grace_days: int = 3,
) -> DataFrame:
    """Compute daily store totals as of ``grace_days`` after each day ends, and write later uploads to ``late_scans``.

    Lateness is based on when the store sent the scan, not on processing time, so a replay gives the same totals.
    """
    run = Run(spark, input_dir, output_dir, settings)
    scan_stream = read_stream(run, schemas.SCANS).withColumn(
        "is_late", datediff("sent_at", "sold_at") > grace_days
    )
    late_scans = scans.get_valid_scans(
        scan_stream.where("is_late"), run.calendar, [*KEYS, "sold_at", "sent_at"]
    )

    agg_exprs = []
    for prefix, condition in (("closed", ~col("is_late")), ("late", col("is_late"))):
        agg_exprs.append(
            F.sum(when(condition, col("units")).otherwise(0)).alias(f"{prefix}_units")
        )
        agg_exprs.append(count_if(condition).alias(f"{prefix}_scans"))
    valid_scans = scans.get_valid_scans(
        scan_stream, run.calendar, ["store_id", "is_late"]
    )
    totals = valid_scans.groupBy("store_id", "day").agg(*agg_exprs)
    return _upsert_totals(
        run,
        totals,
        "store_days",
        ["store_id", "day"],
        build_parquet_writer(run, late_scans, "late_scans"),
    )


def stream_lag_window(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the latest daily values per item and store, used to seed a recursive forecast."""
    run = Run(spark, input_dir, output_dir, settings)
    valid_scans = scans.get_valid_scans(read_stream(run, schemas.SCANS), run.calendar)
    # Each scan counts towards its daily total and the item-store grand total, which is keyed by a null day.
    totals = scans.daily_totals(
        valid_scans.withColumn("day", explode(array("day", lit(None))))
    )
    empty_windows = scans.lag_windows(
        spark.createDataFrame([], totals.schema), settings.recent_lags
    )
    store_bucket_expr = f"pmod(xxhash64(store_id), {settings.stream.buckets})"
    windows_table = run.keyed_table(
        "lag_windows", PAIR_KEY, bucket=store_bucket_expr
    ).create(empty_windows.schema)

    def upsert_windows(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            existing_windows = windows_table.read_matching(
                batch_df.where(isnull("day"))
            )
            windows_table.upsert(
                scans.lag_windows(batch_df, settings.recent_lags, existing_windows)
            )

    run_streaming_queries(
        run, build_foreach_batch_writer(run, totals, "lag_windows", upsert_windows)
    )
    return windows_table.read()


def stream_forecast_breaches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain an open alert for every item, store and day whose sales exceed the latest forecast's 0.995 quantile.

    An alert is deleted when product returns bring the daily total back within the upper bound.
    """
    run = Run(spark, input_dir, output_dir, settings)
    key = [*PAIR_KEY, "day"]
    last_day = settings.observed_end

    def load_upper_bounds() -> DataFrame:
        return get_latest_upper_bounds(
            run.inputs.read(schemas.SCALED_QUANTILES), run.pair_scales()
        )

    input_fingerprint = run.stamp((schemas.HISTORY, schemas.SCALED_QUANTILES), last_day)
    bounds_table = run.keyed_table(
        "upper_bounds", key, bucket=_WEEK_PARTITION_EXPR
    ).start_from(input_fingerprint, load_upper_bounds)
    totals = scans.daily_totals(
        scans.get_valid_scans(read_stream(run, schemas.SCANS), run.calendar)
    )

    def join_bounds(daily_totals: DataFrame, upper_bounds: DataFrame) -> DataFrame:
        return daily_totals.join(upper_bounds, key).select(
            *key, "origin_day", "units", "upper_bound"
        )

    alerts_table = run.keyed_table(
        "open_alerts", key, bucket=_WEEK_PARTITION_EXPR
    ).create(join_bounds(totals, bounds_table.read()).schema)
    is_breached = col("units") > col("upper_bound")

    def merge_alerts(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            open_alerts = alerts_table.read_matching(batch_df).select(
                *key, lit(True).alias("was_open")
            )
            candidates = join_bounds(
                batch_df, bounds_table.starting_rows(near=batch_df)
            ).join(open_alerts, key, "left")
            alerts_table.upsert(
                candidates.where(is_breached | col("was_open")).drop("was_open"),
                delete=~is_breached,
            )

    run_streaming_queries(
        run, build_foreach_batch_writer(run, totals, "open_alerts", merge_alerts)
    )
    return alerts_table.read()


def _upsert_totals(
    run: Run,
    totals: DataFrame,
    table_name: str,
    key: Sequence[str],
    *side_outputs: DataStreamWriter,
) -> DataFrame:
    table = run.keyed_table(table_name, key, bucket=_WEEK_PARTITION_EXPR).create(
        totals.schema
    )
    run_streaming_queries(
        run,
        build_foreach_batch_writer(
            run, totals, table_name, lambda batch_df, _: table.upsert(batch_df)
        ),
        *side_outputs,
    )
    return table.read()
