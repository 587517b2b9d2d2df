"""Replay a stored table through a streaming job, for backfills or testing."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from threadtone.folders import StoragePath
from threadtone.plans.sizing import repartition_if_small
from threadtone.streaming.runner import (
    MAX_BYTES_PER_BATCH,
    await_termination,
    read_parquet_stream,
)

DEFAULT_NUM_BATCHES = 2


class ReplaySource:
    """Deliver all rows of a table to ``inbox`` in ``lots`` batches of roughly equal size.

    Batches are ordered by the numeric column ``order`` (fetch time by default), with nulls first.
    Ties spanning several batches are distributed across them. All batches are written in one pass,
    so delivery only moves a folder. The ``text`` format delivers only the ``line_text`` column.
    """

    def __init__(
        self,
        df: DataFrame,
        inbox: str,
        order: Column | None = None,
        file_format: str = "parquet",
        lots: int = DEFAULT_NUM_BATCHES,
    ):
        if lots < 1:
            raise ValueError("a feed needs at least one lot")
        self.schema = df.schema
        self.lots = lots
        self.inbox = StoragePath(df.sparkSession, inbox)
        self._waiting = self.inbox.parent / f"{self.inbox.name}.waiting"
        batch_index = _assign_batch(
            df, col("retrieved_on") if order is None else order, lots
        )
        columns = ["line_text"] if file_format == "text" else df.columns
        batched_df = repartition_if_small(df).select(*columns, batch_index.alias("lot"))
        batched_df.write.save(self._waiting.path, file_format, partitionBy="lot")
        self.inbox.make_folder()

    def deliver(self, batch_index: int) -> None:
        """Move all files of one batch into the inbox at once."""
        batch_dir = self._waiting / f"lot={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(self.inbox / f"lot-{batch_index}")

    def stream(self, max_bytes: int | None = MAX_BYTES_PER_BATCH) -> DataFrame:
        """Stream a Parquet source. With ``max_bytes=None``, each delivery is one micro-batch."""
        return read_parquet_stream(
            self.inbox.spark, self.inbox.path, self.schema, max_bytes
        )


def replay(
    sources: Sequence[ReplaySource], start_job: Callable[[], StreamingQuery]
) -> None:
    """Replay the sources batch by batch. After each batch the job resumes, catches up and stops."""
    for batch_index in range(max(source.lots for source in sources)):
        for source in sources:
            source.deliver(batch_index)
        await_termination(start_job())


def _assign_batch(df: DataFrame, order: Column, lots: int) -> Column:
    sort_key = coalesce(order.cast("double"), lit(-math.inf))
    probabilities = [(i + 1) / lots for i in range(lots)]
    upper_bounds = df.select(sort_key.alias("value")).approxQuantile(
        "value", probabilities, 0.05 / lots
    )
    upper_bounds = lit(upper_bounds).cast("array<double>")
    first_batch = size(F.filter(upper_bounds, lambda bound: bound < sort_key))
    num_tied_batches = greatest(
        size(F.filter(upper_bounds, lambda bound: bound == sort_key)), lit(1)
    )
    # Each task writes its own rows, so no rows are lost even if a retry generates different ids.
    return least(
        first_batch + monotonically_increasing_id() % num_tied_batches, lit(lots - 1)
    )
