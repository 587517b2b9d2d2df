"""Broadcast and partitioning decisions based on Spark's size estimates, without running a job."""

import math

from pyspark.sql import DataFrame

# Spark's file splits are at least a few MB, so smaller inputs leave cores idle.
SMALL_INPUT_BYTES_PER_CORE = 2 << 20
# Below this much compressed input, task launch overhead outweighs the extra parallelism.
MIN_TASK_BYTES = 64 << 10
# A solver relaunches its tasks on every iteration, so it should use fewer, larger partitions.
MIN_SOLVER_TASK_BYTES = 4 << 20
MAX_SOLVER_TASK_BYTES = 128 << 20
# A table of a text's distinct terms is about 60 times the size of the compressed text.
TERM_TASK_BYTES = 4 << 20


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for a batch DataFrame."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return not df.isStreaming and estimate_bytes(df) <= threshold


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before CPU-heavy text processing.

    An input that already has enough file splits is returned unchanged, so this never shuffles
    large tables.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_bytes(df)
    if not MIN_TASK_BYTES < size_bytes < cores * SMALL_INPUT_BYTES_PER_CORE:
        return df
    return df.repartition(min(cores, math.ceil(size_bytes / MIN_TASK_BYTES)))


def estimate_term_partitions(texts: DataFrame) -> int:
    """Estimate the partition count that keeps tasks small when grouping ``texts`` by term.

    Only leaf relations of known size are counted, since estimates for joins and RDDs are unreliable.
    """
    sql_conf = texts.sparkSession._jsparkSession.sessionState().conf()
    leaves = texts._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = (
        int(leaves.apply(n).stats().sizeInBytes()) for n in range(leaves.size())
    )
    known_bytes = sum(
        size for size in leaf_sizes if size < sql_conf.defaultSizeInBytes()
    )
    return max(
        sql_conf.defaultNumShufflePartitions(), math.ceil(known_bytes / TERM_TASK_BYTES)
    )


def solver_partitions(materialized_df: DataFrame) -> int:
    """Return the partition count for an iterative fit on data derived from ``materialized_df``."""
    size_bytes = estimate_bytes(materialized_df)
    cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, size_bytes // MIN_SOLVER_TASK_BYTES),
        size_bytes // MAX_SOLVER_TASK_BYTES,
    )
