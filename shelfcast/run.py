"""Job execution context: inputs, output directory and settings."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Collection, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from shelfcast.cluster import get_shared_dir, run_concurrently
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.dataset import pair_scales, with_scale
from shelfcast.operators.hierarchy import (
    LEVELS,
    measure_history,
    roll_up,
    roll_up_history,
    series_catalog,
)
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.tables import CsvTable, OrcTable, Table

log = logging.getLogger(__name__)


class Run:
    """Context for a single job run. Output defaults to a new directory under the cluster's shared directory.

    The calendar must cover both forecast splits, unless the job specifies an earlier ``calendar_end``.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        settings: Settings = DEFAULTS,
        calendar_end: int | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.inputs = Inputs(spark, input_dir)
        self._output_dir = output_dir
        self._calendar_end = calendar_end or settings.forecast_end
        self._id = uuid.uuid4().hex
        self._fingerprints: dict[tuple[str, ...], str] = {}

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar(self.inputs.calendar(), self._calendar_end)

    def history(self) -> DataFrame:
        """Return the sales history for all observed days."""
        return self.inputs.history(self.settings.observed_end)

    def catalog(self) -> DataFrame:
        """Return the catalog of all series, without units."""
        return series_catalog(self.inputs.history_keys())

    def series(
        self,
        last_day: int | None = None,
        keys: Sequence[str] = (),
        levels: Collection[int] = LEVELS,
    ) -> DataFrame:
        """Return each series with its units through ``last_day``, which defaults to the last observed day.

        The result is partitioned by series key, so joining or grouping on that key needs no additional shuffle.
        """
        last_day = self._last_day(last_day)
        return roll_up(
            self.inputs.history_spans(last_day),
            last_day,
            keys=keys,
            levels=levels,
            offset="offset",
        )

    def series_to_store(
        self, last_day: int | None = None, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return the same rows as :meth:`series`, with only one shuffle of the history but no partitioning guarantee."""
        last_day = self._last_day(last_day)
        history_size = measure_history(self.inputs.history_keys())
        return roll_up_history(
            self.inputs.history_spans(last_day), last_day, history_size, keys
        )

    def pair_scales(self) -> DataFrame:
        """Return the scale ``wt`` of each item-store pair, without units."""
        last_day = self._last_day(None)
        return pair_scales(
            self.inputs.history_spans(last_day),
            last_day,
            measure_history(self.inputs.history_keys()),
        )

    def _last_day(self, requested_day: int | None) -> int:
        last_day = requested_day or self.settings.observed_end
        n_days = self.inputs.last_history_day()
        if n_days > max(last_day, self.settings.observed_end):
            train_end = n_days - self.settings.horizon
            log.warning(
                "the history's days after %d are ignored; set train_end=%d to use them",
                last_day,
                train_end,
            )
        return last_day

    def scaled_series(self, *forecast_tables: str) -> DataFrame:
        """Return series with their observed units and scale, for the levels present in the given input tables."""
        forecast_levels = reduce(
            DataFrame.union,
            (self.inputs.read(table).select("lvl") for table in forecast_tables),
        )
        levels = (
            forecast_levels.where(col("lvl").isin(*LEVELS))
            .agg(collect_set("lvl"))
            .first()[0]
        )
        return with_scale(
            self.series(levels=sorted(levels) or LEVELS), self.settings.observed_end
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        output_dir = self._output_dir or f"{get_shared_dir(self.spark)}/run-{self._id}"
        return f"{str(output_dir).rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def csv_table(self, name: str) -> CsvTable:
        return CsvTable(self.spark, self.path(name))

    def orc_table(self, name: str) -> OrcTable:
        return OrcTable(self.spark, self.path(name))

    def keyed_table(
        self,
        name: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        bucket: str | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), key, precedence, bucket)

    def store(self, stamp: str | None = None, **tables: DataFrame) -> None:
        """Overwrite multiple tables concurrently."""
        writes = (
            partial(self.table(name).replace, df, stamp=stamp)
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)

    def stamp(self, tables: tuple[str, ...], *parameters: object) -> str:
        """Return a fingerprint of the given input tables and parameters, used to detect stale outputs."""
        if tables not in self._fingerprints:
            self._fingerprints[tables] = self.inputs.fingerprint(*tables)
        return hashlib.sha256(
            repr((self._fingerprints[tables], parameters)).encode()
        ).hexdigest()[:16]
