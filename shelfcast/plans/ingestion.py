"""Jobs that ingest and validate new files, point-of-sale (POS) scans and sales revisions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    lit,
    when,
)

from shelfcast.cluster import cached, materialize, run_concurrently, create_small_df
from shelfcast.errors import InputError
from shelfcast.functions.days import (
    slice_days,
    first_sale_day,
    value_on_day,
    pack_integers,
    total,
    unpack_array,
)
from shelfcast.operators import lines, quality, quantile_lines, revisions, scans
from shelfcast.operators.aggregates import sum_arrays
from shelfcast.operators.dataset import with_scale
from shelfcast.operators.hierarchy import (
    KEYS,
    PAIR_KEY,
    PAIR_LEVEL,
    SERIES_KEY,
    explode_days,
    find_items_with_id_collisions,
    measure_history,
    pair_catalog,
    roll_up,
    roll_up_history,
    series_id,
)
from shelfcast.operators.joins import upsert_rows, shuffle_join
from shelfcast.operators.prices import PRICE_KEY, apply_price_corrections, store_prices
from shelfcast.operators.submission import step_columns
from shelfcast.run import Run
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas
from shelfcast.sources.inputs import files_fingerprint
from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.sales_file import SalesFile
from shelfcast.sources.tables import Table

log = logging.getLogger(__name__)

# Bucket by week, since a price file usually covers only a few weeks.
PRICE_BUCKET = "pmod(wm_yr_wk, 16)"


def history_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load incoming wide-format sales lines into a daily table and return the status of each line.

    Only the latest line per item-store pair is loaded. Malformed lines go to ``rejected_history_lines``. Both tables
    are upserted by key, so reloading a file is idempotent.
    """
    run = Run(spark, input_dir, output_dir, settings)
    parsed = materialize(
        lines.parse_history_lines(run.inputs.read(schemas.LINES), settings.observed_end)
    )
    flagged_lines = lines.mark_superseded(parsed)
    is_accepted = col("status") == lines.OK

    accepted = explode_days(
        flagged_lines.where(is_accepted).select(
            *KEYS, *lines.LINE_ORDER_COLUMNS, "units"
        )
    )
    run.keyed_table(
        "incoming_history", revisions.CELL, lines.LINE_ORDER_COLUMNS
    ).upsert(accepted)
    run.keyed_table("rejected_history_lines", ["line_id"]).upsert(
        lines.get_malformed_lines(parsed)
    )

    summary_columns = {
        "item_id": col("item_id"),
        "store_id": col("store_id"),
        "null_days": array_size("units") - array_size(array_compact("units")),
        "total_units": total("units"),
        "first_sale_day": first_sale_day("units"),
    }
    return flagged_lines.select(
        "line_id",
        "status",
        *(
            when(is_accepted, expr).alias(name)
            for name, expr in summary_columns.items()
        ),
    )


def price_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming price lines into a typed table and return the status of each line.

    Malformed lines go to ``rejected_price_lines``. Both tables are upserted by key, so reloading a file is idempotent.
    """
    run = Run(spark, input_dir, output_dir)
    parsed = lines.parse_price_lines(run.inputs.read(schemas.LINES))
    accepted = parsed.where(col("status") == lines.OK).drop("status", "raw_line")
    run.keyed_table("incoming_prices", ["line_id"]).upsert(accepted)
    run.keyed_table("rejected_price_lines", ["line_id"]).upsert(
        lines.get_malformed_lines(parsed)
    )
    return parsed.select("line_id", "status", *PRICE_KEY, "sell_price")


def price_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming price lines into the price table, keyed by store, item and week.

    The most recently issued line takes precedence, regardless of file order. Returns the full table with each row
    marked ``kept``, ``updated`` or ``inserted``.
    """
    run = Run(spark, input_dir, output_dir)
    price_table = store_price_table(run)
    price_table.upsert(
        lines.get_latest_prices(lines.parse_price_lines(run.inputs.read(schemas.LINES)))
    )
    return lines.merge_prices(price_table.changed(), price_table.starting_rows())


def store_price_table(run: Run) -> KeyedTable:
    """Return the target table for price upserts, initialized from the weekly prices."""
    price_table = run.keyed_table(
        "store_prices", PRICE_KEY, lines.LINE_ORDER_COLUMNS, PRICE_BUCKET
    )
    return price_table.start_from(
        run.stamp((schemas.PRICES,)),
        lambda: store_prices(run.inputs.read(schemas.PRICES)),
    )


def history_revision_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge sales revisions into the stored daily history and return a change log of the revised cells.

    The latest revision per cell (item, store and day) is applied; null units retract the count. Revisions for unknown
    pairs or days go to ``rejected_revisions``. Incremental loads into one output directory match a single full load.
    """
    run = Run(spark, input_dir, output_dir, settings)
    last_day = settings.observed_end
    history_table = run.keyed_table("daily_history", revisions.CELL)
    _, revision_log = run_concurrently(
        spark,
        lambda: history_table.start_from(
            run.stamp((schemas.HISTORY,), last_day),
            lambda: explode_days(_aggregate_pair_units(run)),
        ),
        lambda: _update_revision_log(run),
    )
    units = col("new_units").alias("units")
    latest_revisions = _resolve_revised_cells(run, revision_log).select(
        *revisions.CELL, units, *revisions.REVISION_ORDER, "n_revisions"
    )
    rejected = revisions.rejected_revisions(
        revision_log, run.inputs.history_keys(), last_day
    )
    run_concurrently(
        spark,
        lambda: history_table.derive(latest_revisions),
        lambda: run.table("rejected_revisions").replace(rejected),
    )

    baseline = history_table.starting_rows().withColumnRenamed("units", "old_units")
    merged = baseline.join(history_table.changed(), list(revisions.CELL))
    return merged.select(
        *revisions.CELL,
        "old_units",
        col("units").alias("new_units"),
        "revision_id",
        "n_revisions",
    )


def rollup_incremental_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally apply sales revisions to the stored hierarchy rollup and return the series days that changed.

    Only series that include a revised cell are recomputed and written. Deltas are added to the stored unrevised
    baseline, so reruns are idempotent. If the input history changes, the rollup is rebuilt and revisions are reapplied.
    """
    run = Run(spark, input_dir, output_dir, settings)
    rollup_table = run.keyed_table("rollup", SERIES_KEY)
    fingerprint = run.stamp((schemas.HISTORY,), settings.observed_end)
    baseline, revised_cells = run_concurrently(
        spark,
        lambda: rollup_table.start_from(
            fingerprint, lambda: run.series_to_store(keys=KEYS), ["lvl"]
        ).starting_rows(),
        lambda: load_all_revised_cells(run),
    )
    deltas = materialize(
        revisions.series_changes(revisions.with_old_units(revised_cells, baseline))
    )
    rollup_table.derive(revisions.apply_changes(baseline, deltas))

    delta = col("change")
    new_units = value_on_day("units", col("day"))
    changed_days = shuffle_join(
        deltas.where(delta != 0), rollup_table.changed(), SERIES_KEY
    )
    return changed_days.select(
        *SERIES_KEY,
        "day",
        (new_units - delta).alias("old_units"),
        new_units.alias("new_units"),
    )


def load_all_revised_cells(run: Run) -> DataFrame:
    """Return the latest revision per history cell across this run and earlier runs with the same output directory."""
    return materialize(_resolve_revised_cells(run, _update_revision_log(run)))


def _update_revision_log(run: Run) -> DataFrame:
    """Upsert the input revisions into ``revision_log`` and return the full log.

    Revisions are stored as received. Each run resolves them against its own input history.
    """
    incoming_revisions = run.inputs.read(schemas.REVISIONS).distinct()
    return (
        run.keyed_table("revision_log", ["revision_id"])
        .upsert(incoming_revisions)
        .read()
    )


def _resolve_revised_cells(run: Run, revision_log: DataFrame) -> DataFrame:
    latest_revisions = revisions.latest_revisions(
        revision_log, run.settings.observed_end
    )
    return revisions.of_known_pairs(latest_revisions, run.inputs.read(schemas.HISTORY))


def _aggregate_pair_units(run: Run) -> DataFrame:
    """Return observed ``units`` with one row per item-store pair, summing duplicate rows and preserving nulls."""
    last_day = run.settings.observed_end
    pairs = sum_arrays(
        run.inputs.history_spans(last_day),
        PAIR_KEY,
        ["units"],
        last_day,
        fill=None,
        offset="offset",
    )
    return pairs.select(*PAIR_KEY, col("units").cast("array<int>"))


def consolidate_inputs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge incoming lines and revisions into new ``unit_history`` and ``weekly_prices`` tables for the next forecast.

    Upserts the latest sales line per item-store pair, then applies the latest revision per cell. The latest price
    lines are also upserted. Returns each pair with its row's ``source`` and its total units after the merge.
    Invalid records go to ``rejected_history_lines``, ``rejected_price_lines`` and ``rejected_revisions``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    last_day = settings.observed_end
    incoming_lines = run.inputs.read(schemas.LINES)

    existing_pairs = shuffle_join(
        _aggregate_pair_units(run),
        pair_catalog(run.inputs.read(schemas.HISTORY)),
        PAIR_KEY,
    )
    sales_lines = materialize(lines.parse_history_lines(incoming_lines, last_day))
    accepted = lines.mark_superseded(sales_lines).where(col("status") == lines.OK)
    pairs = upsert_rows(
        existing_pairs.withColumn("source", lit("history")),
        accepted.withColumn("source", lit("line")),
        PAIR_KEY,
    )
    incoming_revisions = run.inputs.read(schemas.REVISIONS)
    latest_revisions = revisions.latest_revisions(incoming_revisions, last_day)
    revised = materialize(
        revisions.overwrite_cells(pairs, latest_revisions).withColumn(
            "id", series_id(PAIR_LEVEL)
        )
    )
    history = revised.selectExpr(
        *schemas.TABLE_SCHEMAS[schemas.HISTORY],
        *unpack_array("units", schemas.day_columns(1, last_day)),
    )

    price_lines = lines.parse_price_lines(incoming_lines)
    prices = apply_price_corrections(
        run.inputs.read(schemas.PRICES), lines.get_latest_prices(price_lines)
    )
    for name, parsed in (
        ("rejected_history_lines", sales_lines),
        ("rejected_price_lines", price_lines),
    ):
        run.keyed_table(name, ["line_id"]).upsert(lines.get_malformed_lines(parsed))
    rejected = revisions.rejected_revisions(
        incoming_revisions, revised.select(*PAIR_KEY), last_day
    )
    run.store(
        **{schemas.HISTORY: history, schemas.PRICES: prices},
        rejected_revisions=rejected,
    )
    return revised.select(
        *PAIR_KEY, "source", "n_revised_cells", total("units").alias("total_units")
    )


def history_narrow_types(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the history and calendar downcast to the narrowest safe integer types, and return the column profiles."""
    run = Run(spark, input_dir, output_dir, settings)
    tables = {
        schemas.HISTORY: run.inputs.wide_history(settings.observed_end),
        schemas.CALENDAR: run.inputs.calendar(),
    }
    report = []
    for name, df in tables.items():
        profile = quality.profile_integer_columns(df)
        run.table(f"narrow_{name}").replace(
            quality.cast_columns(df, {c.name: c.narrow_type for c in profile})
        )
        report += [(name, *column, column.narrow_type) for column in profile]
    profile_schema = "column_name string, min_value bigint, max_value bigint, null_count bigint, narrow_type string"
    return create_small_df(spark, report, f"table_name string, {profile_schema}")


def input_validation_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count data quality defects within and across sales, prices and calendar, writing details to ``input_findings``.

    Raises an error if an input has missing or mistyped columns, or if the calendar has gaps.
    """
    run = Run(spark, input_dir, output_dir, settings)
    defects = quality.find_input_defects(
        run.history(), run.inputs.read(schemas.PRICES), run.calendar
    )
    stored_defects = run.table("input_findings").replace(defects).read()
    return (
        run.table("input_report").replace(quality.count_defects(stored_defects)).read()
    )


def scans_to_dense_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert sparse POS scans to a zero-filled daily panel, extended through the forecast period.

    Scans that fall outside the panel go to ``ignored_scans``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    raw_scans = run.inputs.read(schemas.SCANS)
    pairs = run.inputs.history_keys().select(*PAIR_KEY).distinct()
    day_range = (settings.scan_start, settings.observed_end)
    ignored = scans.find_scans_outside_panel(raw_scans, run.calendar, pairs, *day_range)
    panel = scans.build_dense_panel(
        pairs,
        scans.window_totals(raw_scans, run.calendar, *day_range),
        *day_range,
        settings.forecast_end,
    )
    run.store(scan_panel=panel, ignored_scans=ignored)
    return run.table("scan_panel").read()


def history_append_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extend the wide sales file past the training period with one horizon of daily POS totals, for the next run.

    If a pair has duplicate rows, the totals go to the row with the lowest id. The result is written to the
    ``unit_history`` CSV table and read back. Returns each pair's new day columns, plus the sum and null count of its
    existing values as an integrity check.
    """
    run = Run(spark, input_dir, output_dir, settings)
    train_end = settings.train_end
    id_columns = list(schemas.TABLE_SCHEMAS[schemas.HISTORY])
    old_days = schemas.day_columns(1, train_end)
    new_days = schemas.day_columns(train_end + 1, settings.observed_end)

    packed = run.inputs.wide_history(train_end).select(
        *id_columns, pack_integers(old_days).alias("units")
    )
    totals = scans.window_totals(
        run.inputs.read(schemas.SCANS),
        run.calendar,
        train_end + 1,
        settings.observed_end,
    )
    min_ids = (
        run.inputs.read(schemas.HISTORY).groupBy(*PAIR_KEY).agg(F.min("id").alias("id"))
    )
    pair_scans = scans.with_scanned_days(min_ids, totals, train_end + 1)
    new_units = array(
        *(
            coalesce(value_on_day("scanned", h)["units"], lit(0))
            for h in range(1, settings.horizon + 1)
        )
    )
    extended = shuffle_join(packed, pair_scans, [*PAIR_KEY, "id"], "left").withColumn(
        "units", concat("units", new_units)
    )
    day_exprs = unpack_array("units", [*old_days, *new_days])
    stored_history = (
        run.csv_table(schemas.HISTORY)
        .replace(extended.selectExpr(*id_columns, *day_exprs))
        .read()
    )

    stored_units = stored_history.select(
        *PAIR_KEY, pack_integers(old_days).alias("old"), *new_days
    )
    old_null_count = array_size("old") - array_size(array_compact("old"))
    return stored_units.groupBy(*PAIR_KEY).agg(
        F.sum(total("old")).alias("old_total"),
        F.sum(old_null_count).cast("int").alias("old_nulls"),
        *(F.sum(day).alias(day) for day in new_days),
    )


def load_sales_file(
    spark: SparkSession, path: str, output_dir: str, horizon: int = DEFAULTS.horizon
) -> DataFrame:
    """Roll up a wide CSV sales file to all hierarchy levels and store the series for every day in its header.

    Training ends ``horizon`` days before the last day. ``train_end``, ``last_day`` and the ignored columns are
    committed as properties of the ``series`` table. Returns a profile of each series.
    """
    table = store_sales_file(Table(spark, f"{output_dir}/series"), path, horizon)
    last_day = table.properties["last_day"]
    train_end = table.properties["train_end"]
    return with_scale(table.read(), last_day).select(
        *SERIES_KEY,
        lit(last_day).alias("last_day"),
        lit(train_end).alias("train_end"),
        total(slice_days("units", 1, train_end)).alias("train_units"),
        total(slice_days("units", train_end + 1, last_day)).alias("validation_units"),
        first_sale_day("units").alias("first_sale_day"),
        "wt",
    )


def store_sales_file(table: Table, path: str, horizon: int) -> Table:
    """Write the table for :func:`load_sales_file`, unless it is already up to date for this file and horizon."""
    file = SalesFile(table.spark, path)
    fingerprint = f"{files_fingerprint(table.spark, [path])}/{horizon}"
    last_day = file.last_day
    train_end = file.last_day - horizon
    if train_end < 1:
        raise InputError(
            f"{path} has {last_day} days, which leaves none before a horizon of {horizon}"
        )
    if file.ignored_columns:
        log.warning(
            "ignoring these columns of %s: %s", path, ", ".join(file.ignored_columns)
        )
    properties = {
        "last_day": last_day,
        "train_end": train_end,
        "ignored_columns": file.ignored_columns,
    }
    if table.stamp != fingerprint:
        table.replace(_roll_up_sales_file(file), ["lvl"], fingerprint, properties)
    return table


def _roll_up_sales_file(file: SalesFile) -> DataFrame:
    """Roll up a sales file to all hierarchy levels, aggregating per item unless series ids collide across items."""
    sales = file.rows()
    with cached(sales.select(*KEYS)) as keys:
        history_size = measure_history(keys)
        is_collision_free = find_items_with_id_collisions(keys).isEmpty()
    if is_collision_free:
        return roll_up_history(
            sales.withColumn("offset", lit(0)), file.last_day, history_size, KEYS
        )
    return roll_up(sales, file.last_day, keys=KEYS)


def submission_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load external quantile submission files in long format and return the status of each line.

    Accepted lines go to ``received_quantiles``, with one row per file, series, split, quantile and step. Malformed
    lines go to ``rejected_quantile_lines``. Both tables are upserted by key, so reloading a file is idempotent.
    """
    run = Run(spark, input_dir, output_dir, settings)
    parsed = quantile_lines.parse(
        run.inputs.read(schemas.QUANTILE_LINES), run.catalog(), settings.horizon
    )
    key_columns = ["file_name", *quantile_lines.ID_PARTS]
    value_columns = step_columns(settings.horizon)
    accepted = parsed.where(col("status") == lines.OK).select(
        *key_columns, "line_id", array(*value_columns).alias("value")
    )
    long_form = explode_days(accepted, "value").withColumnRenamed("day", "h")
    run_concurrently(
        spark,
        lambda: run.keyed_table(
            "received_quantiles", [*key_columns, "h"], ["line_id"]
        ).upsert(long_form),
        lambda: run.keyed_table("rejected_quantile_lines", ["line_id"]).upsert(
            lines.get_malformed_lines(parsed)
        ),
    )
    return parsed.drop("raw_line")


def scan_history_reconcile(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile POS scans against the sales history and report each mismatch by item, store and day."""
    run = Run(spark, input_dir, settings=settings)
    first_day = settings.scan_start
    last_day = settings.observed_end
    raw_scans = run.inputs.read(schemas.SCANS)
    history = run.inputs.history(last_day, first_day)
    totals = scans.window_totals(raw_scans, run.calendar, first_day, last_day)
    n_rows = max(raw_scans.count(), history.count() * (last_day - first_day + 1))
    return scans.find_history_mismatches(history, totals, first_day, n_rows)


def approx_active_series(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct active item-store pairs and items per state and week from POS scans, for capacity planning."""
    run = Run(spark, input_dir, settings=settings)
    return scans.estimate_active_counts(run.inputs.read(schemas.SCANS), run.calendar)
