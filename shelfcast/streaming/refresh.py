"""Streaming jobs for count revisions, price files and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from shelfcast.cluster import cached
from shelfcast.functions.days import first_sale_day, total
from shelfcast.operators import forecasts, lines, revisions
from shelfcast.operators.aggregates import deduplicate
from shelfcast.operators.dataset import with_scale
from shelfcast.operators.hierarchy import SERIES_KEY
from shelfcast.operators.prices import STATE_PRICE_KEY, state_prices, with_state
from shelfcast.plans.ingestion import PRICE_BUCKET, store_price_table
from shelfcast.run import Run
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas
from shelfcast.streaming.runner import (
    run_streaming_queries,
    read_stream,
    build_parquet_writer,
    build_foreach_batch_writer,
)


def stream_scale_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each series' total, first sale day and scale from count revisions, which may arrive out of order.

    The history is aggregated once per output directory. Each micro-batch then applies its net delta to the stored
    units of the affected series. Revisions for unknown item-store pairs or days go to ``refused_revisions``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    last_day = settings.observed_end
    keys_df = run.inputs.read(schemas.HISTORY)
    revisions_df = read_stream(run, schemas.REVISIONS)

    def with_stats(series_df: DataFrame, n_revised_cells: Column) -> DataFrame:
        stats = {
            "total_units": total("units"),
            "first_sale_day": first_sale_day("units"),
        }
        return with_scale(series_df, last_day).withColumns(
            stats | {"n_revised_cells": n_revised_cells.cast("bigint")}
        )

    scales_table = run.keyed_table(
        "series_scales",
        SERIES_KEY,
        bucket=f"pmod(xxhash64(lvl, id), {settings.stream.buckets})",
    )
    scales_table.start_from("unrevised", lambda: with_stats(run.series(), lit(0)))
    cell_schema = (
        revisions.latest_revisions(revisions_df, last_day).drop("n_revisions").schema
    )
    applied_table = run.keyed_table(
        "revised_cells", revisions.CELL, revisions.REVISION_ORDER, bucket="day div 91"
    )
    applied_table.create(cell_schema)
    rejected_table = run.keyed_table("refused_revisions", ["revision_id"])

    def update_series(cells_df: DataFrame, stamp: str) -> None:
        original_df = revisions.with_old_units(
            cells_df, scales_table.starting_rows(near=cells_df)
        )
        pending_df = revisions.still_to_apply(
            original_df, applied_table.read_matching(cells_df)
        )
        with cached(
            revisions.series_changes(pending_df, count_if("is_first").alias("n_new"))
        ) as deltas_df:
            updated_df = revisions.apply_changes(
                scales_table.read_matching(deltas_df),
                deltas_df,
                F.sum("n_new").alias("n_new"),
            )
            scales_table.upsert(
                with_stats(updated_df, col("n_revised_cells") + col("n_new")).drop(
                    "n_new"
                ),
                stamp,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_table.upsert(revisions.rejected_revisions(batch_df, keys_df, last_day))
        with cached(
            revisions.of_known_pairs(
                revisions.latest_revisions(batch_df, last_day), keys_df
            )
        ) as cells_df:
            # Series updates are additive, so the stamp guards against applying a replayed batch twice. Write the
            # series before the cells, because the deltas are computed against the cells' previous values.
            if scales_table.stamp != f"batch {batch_id}":
                update_series(cells_df, f"batch {batch_id}")
            applied_table.upsert(cells_df.select(cell_schema.names))

    run_streaming_queries(
        run,
        build_foreach_batch_writer(run, revisions_df, "series_scales", process_batch),
    )
    return scales_table.read().select(
        *SERIES_KEY, "total_units", "first_sale_day", "wt", "n_revised_cells"
    )


def stream_price_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update store prices and the derived state prices from price files, which may arrive out of order.

    Returns the state prices affected by ingested lines. Malformed lines go to ``malformed_price_lines``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    parsed_df = lines.parse_price_lines(read_stream(run, schemas.LINES))
    store_table = store_price_table(run).create(
        lines.get_latest_prices(parsed_df).schema
    )
    state_table = run.keyed_table("state_prices", STATE_PRICE_KEY, bucket=PRICE_BUCKET)
    is_stale = state_table.stamp not in (None, store_table.base.stamp)
    state_table.create(state_prices(store_table.read()).schema)

    def update_state_prices(changed_df: DataFrame) -> None:
        store_prices_df = store_table.read_matching(changed_df, ["item_id", "wm_yr_wk"])
        updated_df = state_prices(store_prices_df).join(
            with_state(changed_df), list(STATE_PRICE_KEY), "left_semi"
        )
        state_table.upsert(updated_df, store_table.base.stamp)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(lines.get_latest_prices(batch_df)) as latest_prices_df:
            store_table.upsert(latest_prices_df)
            update_state_prices(latest_prices_df)

    if is_stale:
        update_state_prices(store_table.changed())
    malformed_writer = build_parquet_writer(
        run, lines.get_malformed_lines(parsed_df), "malformed_price_lines"
    )
    run_streaming_queries(
        run,
        build_foreach_batch_writer(run, parsed_df, "state_prices", process_batch),
        malformed_writer,
    )
    return state_table.read()


def stream_forecast_intervals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each series' median and 95 percent interval as soon as both its means and its variances have arrived."""
    run = Run(spark, input_dir, output_dir, settings)
    join_key = list(forecasts.RUN_KEY)
    means_df, variances_df = (
        deduplicate(read_stream(run, table), join_key)
        for table in (schemas.MEANS, schemas.VARIANCES)
    )
    intervals_df = forecasts.central_intervals(
        means_df.join(variances_df, join_key), settings.horizon
    )
    run_streaming_queries(run, build_parquet_writer(run, intervals_df, "intervals"))
    return spark.read.schema(intervals_df.schema).parquet(run.path("intervals"))
