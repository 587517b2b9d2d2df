"""Joins and repartitioning that stay balanced under key skew.

Salts are derived from a row's values and partition id, never from a random number or row order,
so a retried task assigns exactly the same salts as the failed attempt.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from threadtone.plans.literals import create_literal_table
from threadtone.plans.sizing import fits_broadcast

ROWS_PER_SLICE = 20_000
# A key that produces fewer joined rows than this is not worth salting.
PAIRS_PER_SLICE = 50_000
# Salt buckets are hash-partitioned across tasks, and a few per task even out the collisions.
MAX_SLICES_PER_TASK = 4
# Caps the broadcast list of hot keys. Any key beyond the cap has under 0.01% of the rows and is
# joined unsalted.
MAX_HOT_KEYS = 10_000
SPLITS_PER_FILE = 8


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    keys: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute ``rows.join(table, key, how)`` for a lookup table with at most a few rows per key.

    ``table`` is broadcast if it is under the session's threshold. Otherwise each hot key is salted
    into buckets, and only its matching lookup rows are replicated to every bucket. Hot key
    detection reads only the key and filter columns of ``rows``. If that is still expensive,
    pass a cheaper table to scan as ``keys``.
    """
    _check_join_type(how)
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    max_buckets = MAX_SLICES_PER_TASK * get_shuffle_partitions(rows)
    buckets_needed = least(ceil(col("count") / rows_per_slice), lit(max_buckets))
    hot_keys = (
        (rows if keys is None else keys)
        .groupBy(xxhash64(key).alias("_hot_key"))
        .count()
        .where(col("count") > rows_per_slice)
        .orderBy(desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", buckets_needed.alias("_slices"))
    )
    num_buckets = coalesce("_slices", lit(1))
    hashable_cols = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    row_hash = when(
        num_buckets > 1, xxhash64(spark_partition_id(), *hashable_cols)
    ).otherwise(0)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = df.join(broadcast(hot_keys), _is_hot_key(key), "left")
        return tagged_df.select(*df.columns, salt.alias("_salt"))

    replicated_df = add_salt(table, _explode_range(num_buckets))
    return (
        add_salt(rows, pmod(row_hash, num_buckets))
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    left_keys: DataFrame | None = None,
    rows_per_slice: int = PAIRS_PER_SLICE,
    left_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``left.join(right, key, how)`` for a many-to-many join with skewed keys.

    An initial job counts the output rows per key from the key columns alone, using ``left_keys``
    in place of ``left`` if given. Non-skewed keys are joined normally. Hot keys are salted into a
    2D grid of buckets even if ``right`` can be broadcast, since a small file can contain millions
    of duplicate rows. Duplicates are collapsed to one row with a count and expanded after the join.

    If the ``count`` of left rows per key is already available, pass it as ``left_counts``.
    Left joins split only the left side, since replicating it would duplicate unmatched rows.
    """
    _check_join_type(how)
    if left_counts is None:
        keys = left if left_keys is None else left_keys
        left_counts = keys.select(key, lit(1).alias("count"))
    salt_plan = _plan_hot_key_salts(left_counts, right, key, how, rows_per_slice)
    maybe_broadcast = broadcast if fits_broadcast(right) else lambda df: df
    if not salt_plan:
        return left.join(maybe_broadcast(right), key, how)

    schema = "_hot_key bigint, _left_slices bigint, _right_slices bigint"
    hot_keys = broadcast(create_literal_table(left.sparkSession, salt_plan, schema))
    # Unlike a join, a filter is pushed below costly projections, so each branch computes only its rows.
    is_hot = xxhash64(key).isin([key_hash for key_hash, *_ in salt_plan])
    unsalted_join = left.where(~is_hot).join(
        maybe_broadcast(right.where(~is_hot)), key, how
    )
    salted_left = _salt_join_side(left.where(is_hot), key, hot_keys, "_left", "_right")
    salted_right = _salt_join_side(
        right.where(is_hot), key, hot_keys, "_right", "_left"
    )
    salted_join = salted_left.join(
        salted_right, [key, "_left_salt", "_right_salt"], how
    )
    copies = col("_left_copies") * coalesce("_right_copies", lit(1))
    return unsalted_join.union(
        _expand_chunks(_split_into_chunks(salted_join, copies), copies).select(
            *unsalted_join.columns
        )
    )


def repartition_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by ``partition_col`` so that a ``partitionBy`` write produces few files.

    Only rows from a few adjacent input splits are combined, which bounds task and file sizes
    however skewed the column is.
    """
    tagged_df = rows.withColumn("_near", floor(spark_partition_id() / SPLITS_PER_FILE))
    return tagged_df.repartition(
        get_shuffle_partitions(rows), partition_col, "_near"
    ).drop("_near")


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Replicate each row by its ``count`` column, which must be positive, in chunks across tasks."""
    return _expand_chunks(
        _split_into_chunks(rows, col(count)).repartition(get_shuffle_partitions(rows)),
        col(count),
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _check_join_type(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")


def _is_hot_key(key: str) -> Column:
    """Match hot keys by hash, so the size of the hot key list does not depend on key length."""
    return xxhash64(key) == col("_hot_key")


def _explode_range(end: Column, step: int = 1) -> Column:
    return explode(sequence(lit(0), end - 1, lit(step)))


def _split_into_chunks(rows: DataFrame, total_copies: Column) -> DataFrame:
    return rows.withColumn("_done", _explode_range(total_copies, ROWS_PER_SLICE))


def _expand_chunks(chunks: DataFrame, total_copies: Column) -> DataFrame:
    chunk_size = least(total_copies - col("_done"), lit(ROWS_PER_SLICE))
    return chunks.withColumn("_copy", _explode_range(chunk_size)).drop("_done", "_copy")


def _plan_hot_key_salts(
    left_counts: DataFrame, right: DataFrame, key: str, how: str, rows_per_slice: int
) -> list[tuple[int, int, int]]:
    """Return ``(key_hash, left_buckets, right_buckets)`` for each key too large for one task."""
    n_left = col("n_left")
    n_right = col("n_right")
    n_pairs = n_left.cast("double") * (
        greatest(n_right, lit(1)) if how == "left" else n_right
    )
    hot_key_stats = (
        left_counts.select(xxhash64(key), "count", lit(0))
        .union(right.where(isnotnull(key)).select(xxhash64(key), lit(0), lit(1)))
        .toDF("key", "n_left", "n_right")
        .groupBy("key")
        .agg(F.sum(n_left).alias("n_left"), F.sum(n_right).alias("n_right"))
        .withColumn("pairs", n_pairs)
        .where(col("pairs") > rows_per_slice)
        .orderBy(desc("pairs"), "key")
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    pairs_per_bucket = sum(row.pairs for row in hot_key_stats) / (
        MAX_SLICES_PER_TASK * get_shuffle_partitions(right)
    )
    salt_plan = []
    for row in hot_key_stats:
        num_buckets = math.ceil(row.pairs / max(rows_per_slice, pairs_per_bucket))
        # This ratio of left to right buckets minimises row replication.
        ideal_right_buckets = (
            round(math.sqrt(num_buckets * row.n_right / row.n_left))
            if how == "inner"
            else 1
        )
        right_buckets = min(max(ideal_right_buckets, 1), num_buckets)
        if num_buckets > 1:
            salt_plan.append(
                (row.key, math.ceil(num_buckets / right_buckets), right_buckets)
            )
    return salt_plan


def _salt_join_side(
    rows: DataFrame, key: str, hot_keys: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Spread each row's duplicates over this side's salts and replicate across the other side's."""
    num_buckets = col(f"{side}_slices")
    count = col("_count")
    offset = col("_step")
    salt = pmod(pmod(xxhash64(*rows.columns), num_buckets) + offset, num_buckets)
    bucket_copies = call_function("div", count - offset + num_buckets - 1, num_buckets)
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_count"))
        .join(hot_keys, _is_hot_key(key))
        .withColumn("_step", _explode_range(least(count, num_buckets)))
        .select(
            *rows.columns,
            salt.alias(f"{side}_salt"),
            bucket_copies.alias(f"{side}_copies"),
            _explode_range(col(f"{other_side}_slices")).alias(f"{other_side}_salt"),
        )
        .repartition(get_shuffle_partitions(rows), key, "_left_salt", "_right_salt")
    )
