"""Read input tables from Parquet or CSV with a header, validating them against their declared schemas."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, bit_xor, col, inline, lit, xxhash64
from pyspark.sql.streaming import DataStreamReader

from shelfcast.errors import InputError
from shelfcast.functions.days import pack_integers
from shelfcast.functions.numeric import int_array_literal
from shelfcast.sources import schemas
from shelfcast.sources.files import Folder
from shelfcast.sources.tables import CSV_READ_OPTIONS, Artifact

_FORMATS = ("parquet", "csv")
# A multiple of the block size used to sum arrays.
_DAYS_PER_SPAN = 512
# By default a stream skips files a week older than the newest it has seen, and moving a file preserves its mtime.
_MAX_FILE_AGE = "365000d"

# A Parquet column may be stored as any type in the same family as its declared type.
_TYPE_FAMILIES = (
    {"tinyint", "smallint", "int", "bigint"},
    {"float", "double"},
    {"array<float>", "array<double>"},
    {"timestamp", "timestamp_ntz"},
    {"string", "date"},
)


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint the files at or under ``paths`` for change detection. Only file metadata is read."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


class _Source(NamedTuple):
    path: str
    file_format: str


class Inputs:
    """Reader for input tables in one or more comma-separated directories, searched in order for the first match.

    A table is a file or directory named ``<table>.parquet`` or ``<table>.csv``, or a job output stored under the
    table's name. One job's output directory can therefore override the raw inputs of the next.
    """

    def __init__(self, spark: SparkSession, paths: str) -> None:
        self.spark = spark
        self._folders = [Folder(spark, path) for path in str(paths).split(",")]
        self._sources: dict[str, _Source] = {}
        self._types: dict[str, dict[str, str]] = {}

    def read(self, table: str, columns: dict[str, str] | None = None) -> DataFrame:
        """Read a table's declared columns, or ``columns`` if given. Raise ``InputError`` if any is missing."""
        return self._load(
            self.spark.read,
            table,
            self._source(table).path,
            columns or schemas.TABLE_SCHEMAS[table],
        )

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a table as a streaming file source."""
        # A glob pattern lets the path refer to either a single file or a directory.
        parent_dir, _, name = self._source(table).path.rpartition("/")
        pattern = f"{parent_dir}/{{{name}}}"
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        return self._load(reader, table, pattern, schemas.TABLE_SCHEMAS[table])

    def history_keys(self) -> DataFrame:
        """Read the five hierarchy keys of every history row, skipping the day columns."""
        return self.read(schemas.HISTORY, schemas.HIERARCHY_KEYS)

    def last_history_day(self) -> int:
        """Return the highest day number among the history columns."""
        return max(
            (
                schemas.parse_day_number(name) or 0
                for name in self._stored_types(schemas.HISTORY)
            ),
            default=0,
        )

    def history(self, last_day: int, first_day: int = 1) -> DataFrame:
        """Read the five hierarchy keys and ``units``, an array of daily counts from ``first_day`` to ``last_day``."""
        day_cols = schemas.day_columns(first_day, last_day)
        wide_df = self.read(schemas.HISTORY, schemas.HIERARCHY_KEYS | day_cols)
        return wide_df.select(
            *schemas.HIERARCHY_KEYS, pack_integers(day_cols).alias("units")
        )

    def history_spans(self, last_day: int) -> DataFrame:
        """Like :meth:`history`, but rows may be split into spans of days, each starting after ``offset`` days.

        Spark reads a few hundred Parquet columns at a time much faster than thousands, and with more tasks. Each
        day is still read only once. A CSV line must be parsed in full, so CSV input uses a single span.
        """
        span_days = (
            _DAYS_PER_SPAN
            if self._source(schemas.HISTORY).file_format == "parquet"
            else last_day
        )
        span_dfs = (
            self.history(min(offset + span_days, last_day), offset + 1).withColumn(
                "offset", lit(offset)
            )
            for offset in range(0, last_day, span_days)
        )
        return reduce(DataFrame.unionByName, span_dfs)

    def history_windows(self, windows: Mapping[int, range]) -> DataFrame:
        """Like :meth:`history_spans`, but read only the given day range for each ``origin_day``."""
        days = sorted(set().union(*windows.values()))
        day_cols = {
            name: dtype
            for day in days
            for name, dtype in schemas.day_columns(day, day).items()
        }
        wide_df = self.read(schemas.HISTORY, schemas.HIERARCHY_KEYS | day_cols)
        spans = arrays_zip(
            int_array_literal(windows).alias("origin_day"),
            int_array_literal(window.start - 1 for window in windows.values()).alias(
                "offset"
            ),
            int_array_literal(
                bisect_left(days, window.start) + 1 for window in windows.values()
            ).alias("place"),
            int_array_literal(map(len, windows.values())).alias("n_days"),
        )
        df = wide_df.select(
            *schemas.HIERARCHY_KEYS, pack_integers(day_cols).alias("units")
        ).select("*", inline(spans))
        units = F.slice("units", col("place"), col("n_days")).alias("units")
        return df.select(*schemas.HIERARCHY_KEYS, units, "offset", "origin_day")

    def wide_history(self, last_day: int) -> DataFrame:
        """Read the history in its original wide format, with one column per day."""
        return self.read(
            schemas.HISTORY,
            schemas.TABLE_SCHEMAS[schemas.HISTORY] | schemas.day_columns(1, last_day),
        )

    def calendar(self) -> DataFrame:
        """Read the calendar, including every per-state SNAP flag column it contains."""
        snap_cols = sorted(
            name
            for name in self._stored_types(schemas.CALENDAR)
            if name.startswith(schemas.SNAP_COLUMN_PREFIX)
        )
        if not snap_cols:
            raise InputError(
                f"{schemas.CALENDAR} has no {schemas.SNAP_COLUMN_PREFIX}<state> column"
            )
        return self.read(
            schemas.CALENDAR,
            schemas.TABLE_SCHEMAS[schemas.CALENDAR] | dict.fromkeys(snap_cols, "int"),
        )

    def fingerprint(self, *tables: str) -> str:
        """Return a fingerprint that changes whenever a file in these tables changes."""
        return files_fingerprint(
            self.spark, [self._source(table).path for table in tables]
        )

    def _source(self, table: str) -> _Source:
        """Resolve a table's path and format. The result is cached so that a run sees one consistent version."""
        if table not in self._sources:
            self._sources[table] = self._find(table)
        return self._sources[table]

    def _find(self, table: str) -> _Source:
        for folder in self._folders:
            for file_format in _FORMATS:
                if folder.holds(f"{table}.{file_format}"):
                    return _Source(folder / f"{table}.{file_format}", file_format)
            artifact = Artifact(self.spark, folder / table)
            if artifact.file_format and len(artifact.locations) == 1:
                return _Source(artifact.locations[0], artifact.file_format)
        searched_paths = ", ".join(folder.path for folder in self._folders)
        raise InputError(
            f"no {table}.parquet, {table}.csv or stored table {table} in {searched_paths}"
        )

    def _stored_types(self, table: str) -> dict[str, str]:
        """Return the column types in a table's files, falling back to the declared schema if it has no files yet."""
        if table not in self._types:
            try:
                stored_types = self.spark.read.load(
                    *self._source(table), header=True
                ).dtypes
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                stored_types = schemas.TABLE_SCHEMAS[table]
            self._types[table] = dict(stored_types)
        return self._types[table]

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        table: str,
        path: str,
        declared_types: dict[str, str],
    ) -> DataFrame:
        stored_types = self._stored_types(table)
        missing_cols = [name for name in declared_types if name not in stored_types]
        if missing_cols:
            raise InputError(
                f"{table} lacks {len(missing_cols)} column(s), starting with {missing_cols[:5]}"
            )

        if self._source(table).file_format == "csv":
            csv_types = {
                name: declared_types.get(name, "string") for name in stored_types
            }
            df = (
                reader.schema(schemas.to_ddl(csv_types))
                .options(**CSV_READ_OPTIONS, enforceSchema=False)
                .csv(path)
            )
            return df.selectExpr(*(f"`{name}`" for name in declared_types))

        parquet_types = {name: stored_types[name] for name in declared_types}
        for name, dtype in declared_types.items():
            if not any(
                {dtype, stored_types[name]} <= family for family in _TYPE_FAMILIES
            ):
                raise InputError(
                    f"{table}.{name} is {stored_types[name]}, but must be {dtype}"
                )
        df = reader.schema(schemas.to_ddl(parquet_types)).parquet(path)
        if parquet_types == declared_types:
            return df
        return df.selectExpr(
            *(
                f"cast(`{name}` as {dtype}) as `{name}`"
                for name, dtype in declared_types.items()
            )
        )
