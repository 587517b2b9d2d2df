"""Parquet tables to which each micro-batch is applied exactly once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from threadtone.folders import StoragePath
from threadtone.plans.key_filter import prefilter_by_keys
from threadtone.plans.literals import create_literal_table
from threadtone.schemas import BIGINT
from threadtone.sources.commits import CommitLog
from threadtone.sources.outputs import OutputStore, get_history_folder

SNAPSHOT_EVERY = 16


class AppendOnlyTable:
    """A plain Parquet table with one ``batch=`` partition per committed micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.folder = StoragePath(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        batch_dir = self.folder / f"batch={batch_id}"
        if not batch_dir.exists():
            with OutputStore(self.folder, get_history_folder(self.folder)).adding(
                batch_dir.name
            ) as staging_dir:
                df.write.parquet(staging_dir.path)
        return batch_dir.read_parquet(self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those with a batch id less than ``before``."""
        if not self.folder.exists():
            return create_literal_table(self.folder.spark, [], self.schema)
        df = self.folder.read_parquet(StructType([*self.schema]).add("batch", BIGINT))
        return (df if before is None else df.where(col("batch") < before)).drop("batch")


class UpsertTable:
    """A table upserted by ``key``. Each batch replaces all rows for the keys it contains.

    A batch writes only its changes, as a commit numbered by batch id, so a replayed batch is
    detected and skipped. Every sixteenth batch writes a full snapshot instead, which bounds
    read cost: reads need only that snapshot and the changes after it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.schema = f"{schema}, batch_id bigint"
        self.key = key
        self.log = CommitLog(spark, path)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the table's state prior to batch ``before``.

        If ``keys`` is given, only rows matching its non-null keys are returned.
        """
        end_id = self._next_batch() if before is None else before
        snapshot_id = max(end_id - 1, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        commits = self.log.commits(range(snapshot_id, end_id))
        if len(commits) != end_id - snapshot_id:
            raise FileNotFoundError(
                f"{self.log.root.path} lacks some of the batches before {end_id}"
            )
        df = self.log.read_all(self.schema, commits)
        if keys is not None:
            df = prefilter_by_keys(df, keys, self.key)
            df = df.join(keys.select(self.key), self.key, "semi").select(*df.columns)
        return (self._newest(df) if len(commits) > 1 else df).drop("batch_id")

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Must be called once for every batch, including empty ones."""
        if self.log.has(batch_id):
            return
        df = changes_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
            previous_df = self.read(before=batch_id).withColumn(
                "batch_id", lit(batch_id - 1)
            )
            df = self._newest(df.unionByName(previous_df))
        with self.log.commit(batch_id) as folder:
            df.write.parquet(folder.path)

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(self.key).orderBy(desc("batch_id"))
        )
        return (
            df.withColumn("_recency", recency_rank)
            .where(col("_recency") == 1)
            .drop("_recency")
        )

    def _next_batch(self) -> int:
        latest = self.log.latest()
        return latest.number + 1 if latest else 0
