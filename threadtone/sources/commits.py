"""Atomic, versioned writes for data that only this library reads: models and streaming state.

Each write goes to a new subdirectory and is committed by creating an empty marker file::

    model/commit=000000001-5be1c2d0/...    an earlier version
    model/commit=000000002-9f03aa41/...    an incomplete write, ignored
    model/commit=000000002-c7d2e118/...    the current version
    model/_commits/000000001-5be1c2d0
    model/_commits/000000002-c7d2e118

Nothing is renamed, overwritten or deleted, so a failed job cannot corrupt the last commit,
concurrent readers are unaffected, and object stores behave like HDFS. Each directory supports one
writer at a time. Removing old subdirectories is left to the owner's retention policy.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadtone.folders import StoragePath
from threadtone.plans.literals import create_literal_table


class Commit(NamedTuple):
    """The number and data directory of a committed write."""

    number: int
    folder: StoragePath


class CommitLog:
    """A log of numbered commits under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = StoragePath(spark, path)
        self._markers = self.root / "_commits"

    def commits(self, numbers: Iterable[int] | None = None) -> list[Commit]:
        """List commits oldest first, optionally filtered to the given ``numbers``."""
        pattern = (
            "*" if numbers is None else "{" + ",".join(map(_zero_pad, numbers)) + "}-*"
        )
        return [
            Commit(int(name.partition("-")[0]), self.root / f"commit={name}")
            for name in self._markers.names(pattern)
        ]

    def latest(self) -> Commit | None:
        """Return the latest commit, or ``None`` if the log is empty."""
        commits = self.commits()
        return commits[-1] if commits else None

    def current(self) -> StoragePath:
        """Return the latest commit's directory, or raise ``FileNotFoundError`` if none exists."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"{self.root.path} holds no finished output")
        return latest.folder

    def has(self, number: int) -> bool:
        """Return whether a commit with this number exists."""
        return bool(self.commits([number]))

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[StoragePath]:
        """Yield a new directory path and commit it if the block exits without an error."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        commit_id = f"{_zero_pad(number)}-{uuid.uuid4().hex[:8]}"
        yield self.root / f"commit={commit_id}"
        (self._markers / commit_id).write_text("")

    def read_all(
        self, schema: StructType | str, commits: list[Commit] | None = None
    ) -> DataFrame:
        """Read the Parquet data from the given commits, or from all commits by default."""
        spark = self.root.spark
        paths = [
            folder.path
            for _, folder in (self.commits() if commits is None else commits)
        ]
        if not paths:
            return create_literal_table(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", self.root.path)
        return reader.parquet(*paths).drop("commit")


def _zero_pad(number: int) -> str:
    return f"{number:09d}"
