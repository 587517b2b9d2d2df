"""Find all pairs of 64-bit fingerprints within a Hamming distance, using an inverted index.

Fingerprints that differ in at most ``d`` bits match in at least ``8 - d`` byte positions. The index
maps ``(position, byte)`` to a posting list of fingerprints. Pairs in a posting list that have at
least ``8 - d`` matching bytes are verified by computing their exact Hamming distance.

A byte has only 256 values, so its posting lists grow with the corpus. They are therefore
intersected: the first ``k`` matching positions of a close pair are among the first ``k + d``, so
the pair appears in a list keyed by ``k`` of those. ``k`` is chosen to keep lists short, and any list
that is still skewed is split using all ``8 - d`` positions. Every close pair is found exactly once.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    when,
    xxhash64,
)

from threadtone.llm.batches import is_run_start
from threadtone.plans.scratch import materialize
from threadtone.plans.skew import lookup_join

FINGERPRINT_BYTES = 8
TYPICAL_POSTING_LIST_LENGTH = 8
SKEWED_POSTING_LIST_LENGTH = 128


def close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    skew_threshold: int = SKEWED_POSTING_LIST_LENGTH,
) -> DataFrame:
    """Return the fingerprint pairs ``one``, ``other`` within Hamming distance ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct bigint ``fingerprint`` values.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BYTES - 1}")
    min_matching_bytes = FINGERPRINT_BYTES - max_distance
    target_num_lists = max(fingerprints.count() / TYPICAL_POSTING_LIST_LENGTH, 2)
    prefix_length = min(math.ceil(math.log(target_num_lists, 256)), min_matching_bytes)

    # Map each prefix mask to the full masks that start with the same byte positions.
    masks_by_prefix: dict[int, list[int]] = {}
    for positions in combinations(range(FINGERPRINT_BYTES), min_matching_bytes):
        masks_by_prefix.setdefault(_byte_mask(positions[:prefix_length]), []).append(
            _byte_mask(positions)
        )
    mask_map = map_from_arrays(
        _bigint_array_literal(list(masks_by_prefix)),
        array(*map(_bigint_array_literal, masks_by_prefix.values())),
    )

    list_key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "list"
    )
    postings = fingerprints.select(
        "fingerprint", explode(map_keys(mask_map)).alias("mask")
    )
    list_lengths = postings.groupBy(list_key).count()
    skewed_lists = materialize(
        list_lengths.where(col("count") > skew_threshold), "crowded-lists"
    )
    masks = when(isnull("count"), array("mask")).otherwise(mask_map[col("mask")])
    return (
        lookup_join(postings.select("*", list_key), skewed_lists, "list", "left")
        .select("fingerprint", explode(masks).alias("mask"))
        .withColumn("bytes", col("fingerprint").bitwiseAND(col("mask")))
        .repartition("bytes", "mask")
        .sortWithinPartitions("bytes", "mask")
        .mapInArrow(
            lambda batches: _scan_posting_lists(batches, max_distance),
            "one bigint, other bigint",
        )
    )


def _byte_mask(positions: tuple[int, ...]) -> int:
    mask_bytes = bytes(
        0xFF * (position in positions) for position in range(FINGERPRINT_BYTES)
    )
    return int.from_bytes(mask_bytes, "little", signed=True)


def _bigint_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")


def _scan_posting_lists(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each posting with all earlier entries in its posting list, which may span batches."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        new_postings = np.stack(
            [batch[name].to_numpy() for name in ("fingerprint", "mask", "bytes")]
        )
        fingerprints, masks, keys = postings = np.hstack([carryover, new_postings])
        is_list_start = is_run_start(masks) | is_run_start(keys)
        right_indices = left_indices = np.arange(carryover.shape[1], len(keys))
        while len(right_indices):
            has_previous = ~is_list_start[left_indices]
            right_indices = right_indices[has_previous]
            left_indices = left_indices[has_previous] - 1
            left = fingerprints[left_indices]
            right = fingerprints[right_indices]
            matches = _verify_candidates(
                left ^ right, masks[right_indices], max_distance
            )
            if len(matches):
                yield pa.record_batch({"one": left[matches], "other": right[matches]})
        carryover = postings[:, np.flatnonzero(is_list_start)[-1] :]


def _verify_candidates(
    xor_values: np.ndarray, masks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of close pairs whose first matching byte positions equal the list's mask."""
    xor_bytes = _to_byte_matrix(xor_values)
    candidates = np.flatnonzero(
        (xor_bytes == 0).sum(axis=1) >= FINGERPRINT_BYTES - max_distance
    )
    candidates = candidates[
        np.unpackbits(xor_bytes[candidates], axis=1).sum(axis=1) <= max_distance
    ]
    byte_matches = xor_bytes[candidates] == 0
    in_mask = _to_byte_matrix(masks[candidates]) != 0
    leading_matches = byte_matches & (
        byte_matches.cumsum(axis=1) <= in_mask.sum(axis=1, keepdims=True)
    )
    return candidates[(leading_matches == in_mask).all(axis=1)]


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
