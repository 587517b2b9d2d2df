"""Assign records to weighted shards by rendezvous hashing, and number them within each shard.

Each shard is scored from a hash of the record key and the shard index, and the record goes to the
highest-scoring shard. Adding, removing or reweighting a shard therefore moves records only to or
from that shard. Only built-in Spark expressions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from threadtone.llm.documents import (
    bind,
    restore_columns_with_results,
    make_working_copy,
)
from threadtone.plans.scratch import materialize
from threadtone.plans.skew import lookup_join, get_shuffle_partitions

# A double fits this many random bits plus the 0.5 offset that keeps the sample inside (0, 1).
RANDOM_BITS = 52
# Shards are numbered in hash ranges: about this many per shuffle task, across all shards.
RANGES_PER_TASK = 16
# Limits the size of the broadcast table of range offsets.
MAX_RANGES = 1 << 20
MAX_TIED_ROWS = 10_000


def rendezvous_shard(
    key: Column, shards: int | Sequence[float], seed: int = 0
) -> Column:
    """Return the index of the shard that ``key`` is assigned to.

    ``shards`` is a number of equally weighted shards, or one weight per shard; a weight of 0
    disables a shard. Keys are hashed as strings, so widening an id's type does not change its
    shard. Null is treated like any other key.
    """
    active_shards = array(
        *(
            struct(lit(shard).alias("shard"), lit(weight).alias("weight"))
            for shard, weight in enumerate(_resolve_weights(shards))
            if weight
        )
    )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(entry: Column) -> Column:
            random_bits = shiftrightunsigned(
                xxhash64(key_hash, entry["shard"]), 64 - RANDOM_BITS
            )
            score = log((random_bits + 0.5) / (1 << RANDOM_BITS)) / entry["weight"]
            return struct(score.alias("score"), entry["shard"].alias("shard"))

        return array_max(transform(active_shards, score_shard))["shard"]

    return bind(xxhash64(lit(seed), key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[float],
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` from :func:`rendezvous_shard` and its zero-based ``slot`` in it.

    Slots are contiguous and ordered by a hash of the key, which shuffles each shard
    deterministically. Each shard is numbered in parallel ranges to avoid a single-task bottleneck.
    ``df`` is scanned once in full, and twice more for only ``key`` and ``tie_breakers``.

    Rows with duplicate or null keys share a shard and get distinct slots. They are ordered by the
    ``tie_breakers`` columns, and remaining ties are broken arbitrarily. Text content and length
    have no effect. Other columns pass through unless an output column has the same name, and empty
    input returns an empty result.
    """
    n_ranges = min(RANGES_PER_TASK * get_shuffle_partitions(df), MAX_RANGES)
    range_bits = max(n_ranges // len(_resolve_weights(shards)), 1).bit_length()
    sort_hash = xxhash64(col(key).cast("string"), *tie_breakers, lit(seed))
    working_df = _salt_hot_keys(
        make_working_copy(df, [key, *tie_breakers]).withColumn("_order", sort_hash)
    )
    working_df = working_df.withColumns(
        {
            "_shard": rendezvous_shard(col(key), shards, seed),
            "_range": shiftright("_order", 64 - range_bits),
        }
    )
    range_keys = ["_shard", "_range"]
    running_total = F.sum("count").over(Window.partitionBy("_shard").orderBy("_range"))
    offsets = working_df.groupBy(*range_keys).count()
    offsets = offsets.select(
        *range_keys, (running_total - col("count")).alias("_offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*range_keys).orderBy("_order", key, *tie_breakers)
    )
    working_df = (
        working_df.withColumn("_place", row_number - 1)
        .join(broadcast(offsets), range_keys, "left")
        .withColumns({"shard": col("_shard"), "slot": col("_offset") + col("_place")})
    )
    return restore_columns_with_results(df, working_df, ["shard", "slot"])


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard and block.

    Each ``shard=<n>/block=<m>`` partition holds one Parquet file with consecutive slots in order.
    """
    blocks = sharded_df.withColumn("block", floor(col("slot") / rows_per_file))
    sorted_df = blocks.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    sorted_df.write.partitionBy("shard", "block").parquet(path)


def _salt_hot_keys(df: DataFrame) -> DataFrame:
    """Replace ``_order`` with a per-row hash where more than :data:`MAX_TIED_ROWS` rows share it."""
    hot_keys = df.groupBy("_order").agg(count("*").alias("_size"))
    hot_keys = materialize(hot_keys.where(col("_size") > MAX_TIED_ROWS), "crowds")
    if hot_keys.isEmpty():
        return df
    salted_order = when(isnotnull("_size"), xxhash64(monotonically_increasing_id()))
    flagged_df = lookup_join(df, hot_keys, "_order", "left")
    # Materialize so that counting and numbering see the same salts even if a task is retried.
    return materialize(
        flagged_df.withColumn("_order", coalesce(salted_order, "_order")), "scattered"
    )


def _resolve_weights(shards: int | Sequence[float]) -> list[float]:
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shards need finite weights, none negative and at least one positive"
        )
    return weights
