"""Bloom filters that avoid shuffling rows with no matching join key."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from threadtone.plans.sizing import fits_broadcast

# Maximum number of rows in the Bloom filter, regardless of key count. The false positive rate is
# about 1% at ten million keys and rises beyond that, but there are never false negatives.
FILTER_WORDS = 1 << 21
BITS_PER_KEY = 4


def split_by_keys(
    df: DataFrame, keys: DataFrame, key: str, num_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys`` and rows where it definitely is not.

    ``keys`` is broadcast as a Bloom filter with one 64-bit word per row, so ``df`` is not
    shuffled. Spark injects its own runtime Bloom filters only for small, already filtered tables.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(num_words))
    mask = _bloom_mask(key_hash)
    bloom = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(bloom, may_match, "semi"), df.join(bloom, may_match, "anti")


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Drop most non-matching rows from a large table before joining it to far fewer ``keys``."""
    return df if fits_broadcast(df) else split_by_keys(df, keys, key)[0]


def anti_join_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys``, shuffling only candidate matches."""
    keys = keys.select(key)
    if fits_broadcast(keys):
        return df.join(broadcast(keys), key, "anti").select(*df.columns)
    candidate_df, unmatched_df = split_by_keys(df, keys, key)
    return unmatched_df.unionByName(candidate_df.join(keys, key, "anti"))


def build_bloom_counter(
    keys: DataFrame, key: str, num_words: int = FILTER_WORDS
) -> Callable[[Column], Column]:
    """Build a UDF that counts the 64-bit hashes in an array that may occur in ``keys[key]``.

    It may overcount but never undercounts. The Bloom filter is probed per row, so rows with too
    few possible matches can be filtered out before their arrays are exploded and joined.
    """
    word_index = (
        pmod(shiftright(key, 6 * BITS_PER_KEY), lit(num_words))
        .cast("int")
        .alias("word")
    )
    nonzero_words = (
        keys.groupBy(word_index)
        .agg(bit_or(_bloom_mask(col(key))).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_words, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bloom = keys.sparkSession.sparkContext.broadcast(bloom)

    @arrow_udf("bigint")
    def count_possible_keys(arrays: pa.Array) -> pa.Array:
        hashes = arrays.flatten().to_numpy()
        bits = broadcast_bloom.value[(hashes >> 6 * BITS_PER_KEY) % num_words]
        may_match = np.ones(len(hashes), np.int64)
        for n in range(BITS_PER_KEY):
            may_match &= bits >> (hashes >> 6 * n & 63)
        end_offsets = np.cumsum(arrays.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            np.diff(np.append(0, np.cumsum(may_match))[end_offsets], prepend=0)
        )

    return count_possible_keys


def _bloom_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)
