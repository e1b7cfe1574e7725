"""Versioned tables and artifacts with atomic commits.

Spark writes each new version to its own directory. A small commit file then lists the directories that
make up the table, and readers use the latest commit. Nothing is overwritten, so readers are isolated from
writes and a failed write is never committed. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources.files import Folder

# Quotes are escaped by doubling, whitespace is preserved, and an empty field is null while "" is the empty string.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "mode": "FAILFAST",
}

_COMMITS_DIR = "_commits"
_COMMIT_LOCK = threading.Lock()


def get_partition(part: str) -> str:
    """Return a part's partition path, such as ``week=3``, or an empty string for a whole version directory."""
    return part.partition("/")[2]


def _get_version_dir(part: str) -> str:
    return part.partition("/")[0]


class Artifact:
    """A versioned directory of arbitrary content, such as a saved model."""

    _FORMAT: str | None = None

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        commit_files = [
            name
            for name in self.folder.names_in(_COMMITS_DIR)
            if name.endswith(".json")
        ]
        self._commit = (
            json.loads(self.folder.read_text(f"{_COMMITS_DIR}/{commit_files[-1]}"))
            if commit_files
            else {}
        )
        # Maps each directory created by this instance to the last version that referenced it.
        self._made: dict[str, int] = {}

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit.get("version", 0)

    @property
    def stamp(self) -> str | None:
        """The idempotency token identifying the last write's inputs. Reruns compare it to skip completed work."""
        return self._commit.get("stamp")

    @property
    def properties(self) -> dict[str, Any]:
        """Lightweight metadata committed with the content."""
        return self._commit.get("properties") or {}

    @property
    def file_format(self) -> str | None:
        """The file format of the current version, or None if it is not a table."""
        return self._commit.get("format")

    @property
    def locations(self) -> list[str]:
        """The data directories of the current version."""
        return [self.folder / part for part in self.parts]

    def publish(
        self, write_fn: Callable[[str], None], stamp: str | None = None
    ) -> None:
        """Call ``write_fn`` to populate a new directory, then commit it as the current version."""
        part = self._new_part()
        write_fn(self.folder / part)
        self._record([part], stamp=stamp)

    @property
    def parts(self) -> list[str]:
        """The :attr:`locations`, relative to the root directory."""
        return self._commit.get("parts", [])

    def superseded(self) -> list[str]:
        """List version directories that the current commit does not reference, for a retention job to delete."""
        referenced_dirs = {_COMMITS_DIR, *map(_get_version_dir, self.parts)}
        return [
            self.folder / name
            for name in self.folder.names_in("")
            if name not in referenced_dirs
        ]

    def expire(self, retained_versions: int) -> None:
        """Delete directories created by this instance and unreferenced in the last ``retained_versions`` versions."""
        for name in [
            name
            for name, version in self._made.items()
            if version <= self.version - retained_versions
        ]:
            self.folder.remove(name)
            del self._made[name]

    def _new_part(self) -> str:
        name = f"v{self.version + 1}-{uuid.uuid4().hex[:8]}"
        self._made[name] = self.version + 1
        return name

    def _record(self, parts: list[str], **metadata: Any) -> None:
        commit = {
            "version": self.version + 1,
            "parts": parts,
            "format": self._FORMAT,
            **metadata,
        }
        commit_json = json.dumps(commit)
        self.folder.publish_text(
            f"{_COMMITS_DIR}/{commit['version']:010d}.json", commit_json
        )
        self._commit = json.loads(commit_json)
        self._made |= dict.fromkeys(
            self._made.keys() & map(_get_version_dir, parts), self.version
        )


class Table(Artifact):
    """A versioned Parquet table."""

    _FORMAT = "parquet"

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        stamp: str | None = None,
        properties: dict[str, Any] | None = None,
    ) -> Table:
        """Replace the entire table with ``rows``."""
        part = self._write_part(rows, partition_by)
        self._record(
            [part], schema=rows.schema.jsonValue(), stamp=stamp, properties=properties
        )
        return self

    def ensure(
        self,
        stamp: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Build and write the table, unless it was already committed with the same stamp."""
        return (
            self
            if self.stamp == stamp
            else self.replace(build_fn(), partition_by, stamp)
        )

    def clear(
        self, schema: StructType, properties: dict[str, Any] | None = None
    ) -> None:
        """Commit an empty table with the given schema."""
        self._record([], schema=schema.jsonValue(), properties=properties)

    def exchange(
        self,
        old_parts: Sequence[str],
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        stamp: str | None = None,
        properties: dict[str, Any] | None = None,
    ) -> Table:
        """Atomically replace ``old_parts``, which may be empty, with ``rows``, writing one new part per partition."""
        new_parts = self._write_partitions(rows, partition_by)
        removed_parts = set(old_parts)
        generations = {
            part: self.generation(part)
            for part in self.parts
            if part not in removed_parts
        }
        generations |= dict.fromkeys(
            new_parts, max(map(self.generation, removed_parts), default=-1) + 1
        )
        metadata = {
            "schema": rows.schema.jsonValue(),
            "stamp": stamp,
            "properties": properties,
        }
        self._record(
            list(generations),
            generations={part: n for part, n in generations.items() if n},
            **metadata,
        )
        return self

    def add(self, rows: DataFrame, stamp: str) -> None:
        """Append ``rows`` as a new part, dropping existing parts if the stamp differs. Appends are thread-safe."""
        part = self._write_part(rows, ())
        with _COMMIT_LOCK:
            retained_parts = self.parts if self.stamp == stamp else []
            self._record(
                [*retained_parts, part], schema=rows.schema.jsonValue(), stamp=stamp
            )

    def generation(self, part: str) -> int:
        """Return a part's compaction level: the number of successive :meth:`exchange` rewrites that produced it."""
        return self._commit.get("generations", {}).get(part, 0)

    def replace_partitions(self, rows: DataFrame, partition_by: Sequence[str]) -> Table:
        """Overwrite the partitions present in ``rows``. The table must be written exclusively with this method."""
        latest_parts = {
            get_partition(part): part
            for part in [*self.parts, *self._write_partitions(rows, partition_by)]
        }
        self._record(list(latest_parts.values()), schema=rows.schema.jsonValue())
        return self

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given parts."""
        if not self.version:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        schema = StructType.fromJson(self._commit["schema"])
        paths_by_version: dict[str, list[str]] = {}
        for part in self.parts if parts is None else parts:
            paths_by_version.setdefault(
                self.folder / _get_version_dir(part), []
            ).append(self.folder / part)
        dfs = [
            self._load(schema, base_path, paths)
            for base_path, paths in paths_by_version.items()
        ]
        rows = (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else self.spark.createDataFrame([], schema).limit(0)
        )
        return rows if rows.columns == schema.names else rows.select(schema.names)

    def _write_partitions(
        self, rows: DataFrame, partition_by: Sequence[str]
    ) -> list[str]:
        new_parts = [self._write_part(rows, partition_by)]
        for _ in partition_by:
            new_parts = [
                f"{part}/{name}"
                for part in new_parts
                for name in self.folder.names_in(part)
                if "=" in name
            ]
        return new_parts

    def _write_part(self, rows: DataFrame, partition_by: Sequence[str]) -> str:
        part = self._new_part()
        self._save(rows, partition_by, self.folder / part)
        return part

    def _save(self, rows: DataFrame, partition_by: Sequence[str], path: str) -> None:
        rows.write.parquet(path, partitionBy=list(partition_by))

    def _load(self, schema: StructType, base_path: str, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return (
            reader.orc(paths)
            if self.file_format == OrcTable._FORMAT
            else reader.parquet(*paths)
        )


class OrcTable(Table):
    """A versioned ORC table that is always replaced in full. A plain :class:`Table` can read it.

    Spark encodes Parquet value by value but ORC in column batches, which is much faster with many flag columns.
    """

    _FORMAT = "orc"

    def _save(self, rows: DataFrame, partition_by: Sequence[str], path: str) -> None:
        rows.write.orc(path, partitionBy=list(partition_by))


class CsvTable(Table):
    """A versioned table of CSV files with headers. Reading the files in name order preserves row order."""

    _FORMAT = "csv"

    def _save(self, rows: DataFrame, partition_by: Sequence[str], path: str) -> None:
        rows.write.options(**CSV_WRITE_OPTIONS).partitionBy(list(partition_by)).csv(
            path
        )

    def _load(self, schema: StructType, base_path: str, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .options(**CSV_READ_OPTIONS, multiLine=True, basePath=base_path)
            .csv(paths)
        )
