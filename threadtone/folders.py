"""File utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class StoragePath:
    """A path on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        """The parent directory."""
        return StoragePath(
            self.spark, self.path.rstrip("/").removesuffix(self.name) or "."
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if not a directory."""
        fs, path = self._resolve()
        if not fs.isDirectory(path):
            return []
        statuses = fs.listStatus(path, self._hadoop("GlobFilter")(pattern))
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: StoragePath) -> None:
        """Move this file or directory within its file system. Fails if ``target`` exists."""
        fs, path = self._resolve()
        target.parent.make_folder()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file into memory."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read Parquet. An explicit schema avoids an inference job and allows empty directories."""
        return self.spark.read.schema(schema).parquet(self.path)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet to a new directory at this path and read it back."""
        df.write.parquet(self.path)
        return self.read_parquet(df.schema)

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
