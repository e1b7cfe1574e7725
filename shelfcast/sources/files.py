"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self / name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.holds(name):
            return []
        entries = self._file_system.listStatus(self._hadoop_path(self / name))
        return sorted(entry.getPath().getName() for entry in entries)

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on directories the caller created."""
        self._file_system.delete(self._hadoop_path(self / name), True)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` rather than overwriting one."""
        temp_path = self._hadoop_path(self / f".draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._hadoop_path(self / name)
        self._file_system.mkdirs(target_path.getParent())
        if self.holds(name) or not self._file_system.rename(temp_path, target_path):
            raise FileExistsError(f"{self / name} was written by another job")


class ScratchFolder(Folder):
    """A temporary directory for intermediate results, deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        super().__init__(spark, f"{parent_dir}/scratch-{uuid.uuid4().hex}")
        self._own_path = self._hadoop_path(self.path)
        self._file_system.mkdirs(self._own_path)
        self._file_system.deleteOnExit(self._own_path)

    def release(self) -> None:
        self._file_system.delete(self._own_path, True)
        self._file_system.cancelDeleteOnExit(self._own_path)
