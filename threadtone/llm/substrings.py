"""Deduplicate passages across a corpus using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences produce every residue.
For any two word positions, some shift smaller than the period therefore maps both onto the cover.
It is thus enough to hash short *anchors* at cover positions: two identical windows always contain
an identical anchor at the same offset, and text with no duplicate anchor is ruled out using under
a third of the hashes.

Each duplicate anchor is then extended to the full windows that contain it. These are grouped by
hash rather than compared pairwise, so a passage's cost is linear in its occurrences. Matching uses
over 96 hash bits, which makes a false positive unlikely even among trillions of windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    lit,
    map_from_entries,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from threadtone.llm.batches import (
    concat_ranges,
    range_coverage_mask,
    iter_text_bytes,
    hash_words,
    mix64,
    iter_batch_slices,
    word_spans,
)
from threadtone.llm.documents import (
    DOCUMENT_KEY,
    expand_struct,
    with_document_key,
    restore_columns_with_results,
    make_working_copy,
)
from threadtone.llm.repeats import POSITION, find_repeated_runs, unpack_runs
from threadtone.plans.scratch import materialize
from threadtone.plans.skew import lookup_join

WINDOW_WORDS = 20
# Shorter anchors would match by chance too often to be an effective filter.
MIN_ANCHOR_WORDS = 8
# Lower bound on the average bytes per word of prose; only used to size the buckets.
BYTES_PER_WORD = 6

# Perfect difference sets (the smallest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# An anchor hash collision only costs an extra extension, so anchor records can be short.
ANCHOR_DTYPE = np.dtype(
    [("digest", "<u4"), ("position", POSITION), ("order_id", "<i8")]
)
WINDOW = np.dtype(
    [
        ("digest", "<u4"),
        ("check", "<u8"),
        ("position", POSITION),
        ("order_id", "<i8"),
        ("version", "<i4"),
    ]
)
REMOVAL_RESULT_TYPE = pa.struct(
    {"remaining": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


@dataclass(frozen=True)
class AnchorLayout:
    """Anchor positions and length for windows of ``window_words`` words."""

    window_words: int

    @property
    def period(self) -> int:
        """The largest period whose anchors have at least :data:`MIN_ANCHOR_WORDS` words, or 1."""
        max_period = max(self.window_words - MIN_ANCHOR_WORDS + 1, 1)
        return max(period for period in DIFFERENCE_COVERS if period <= max_period)

    @property
    def anchor_words(self) -> int:
        """The largest anchor length that fits in a window at any shift smaller than the period."""
        return self.window_words - self.period + 1

    def anchors(
        self, input_batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the :data:`ANCHOR_DTYPE` records and their hashes for a batch of documents."""
        cover_mask = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for batch in (
            input_batch[row_slice]
            for row_slice in iter_batch_slices(input_batch["text"])
        ):
            words = hash_words(batch["text"])
            n_starts = np.maximum(words.counts - self.anchor_words + 1, 0)
            row_indices = np.repeat(np.arange(len(batch)), n_starts)
            positions = concat_ranges(n_starts)
            is_anchor = cover_mask[positions % self.period]
            row_indices = row_indices[is_anchor]
            positions = positions[is_anchor]
            hashes = _hash_windows(
                words.hashes, words.bounds[row_indices] + positions, self.anchor_words
            )
            yield _build_records(
                ANCHOR_DTYPE, batch, row_indices, digest=hashes, position=positions
            ), hashes

    def extensions(
        self, input_batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield :data:`WINDOW` records and hashes for all windows containing an anchor in ``runs``."""
        window_words = self.window_words
        for batch in (
            input_batch[row_slice]
            for row_slice in iter_batch_slices(input_batch["text"])
        ):
            words, anchor_runs = hash_words(batch["text"]), list(
                unpack_runs(batch["runs"])
            )
            row_indices = np.repeat(
                np.arange(len(batch)), [len(runs) for runs in anchor_runs]
            )
            first, last = words.bounds[row_indices] + np.concatenate(anchor_runs).T
            first = np.maximum(first - self.period + 1, words.bounds[row_indices])
            last = np.minimum(last, words.bounds[row_indices + 1] - window_words)
            is_valid = first <= last
            starts = np.flatnonzero(
                range_coverage_mask(
                    len(words.hashes), first[is_valid], last[is_valid] + 1
                )
            )
            row_indices = words.rows[starts]
            hashes = _hash_windows(words.hashes, starts, window_words)
            fields = {
                "digest": hashes,
                "check": _hash_windows(
                    mix64(words.hashes.copy()), starts, window_words
                ),
                "position": starts - words.bounds[row_indices],
            }
            yield _build_records(WINDOW, batch, row_indices, **fields), hashes


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from each ``text`` every window of words that has an earlier occurrence.

    A window is ``window_words`` consecutive words of one document. Earlier means a smaller
    ``doc_id``, or an earlier start in the same document. Windows are matched against the original
    input, before any removal. Words are removed with their trailing whitespace, and the rest of the
    text is unchanged. Adds ``n_words`` and ``n_removed``.

    Null texts stay null and, like empty texts, have no words. Texts are not truncated. Rows with
    the same id and text are treated as one document and get identical results. Different texts with
    the same id are ordered by hash, and a null id sorts last. Other columns pass through unless an
    output column has the same name, and empty input returns an empty result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    layout = AnchorLayout(window_words)
    working_df, n_bytes = _mark_exact_duplicates(
        with_document_key(make_working_copy(docs))
    )
    n_words = n_bytes // BYTES_PER_WORD
    n_anchors = n_words * len(DIFFERENCE_COVERS[layout.period]) // layout.period

    # All joins are left joins of the same columns on the same key, and unneeded texts are set to
    # null rather than filtered out, so that Spark shuffles the texts only once.
    originals = working_df.withColumn("text", when(~col("is_copy"), col("text")))
    anchor_runs = find_repeated_runs(
        originals, layout.anchors, ANCHOR_DTYPE, n_anchors, include_first=True
    )
    candidates = originals.join(anchor_runs, "order_id", "left").withColumn(
        "text", when(isnotnull("runs"), col("text"))
    )
    duplicate_runs = find_repeated_runs(
        candidates, layout.extensions, WINDOW, n_words, include_first=False
    )
    runs_by_version = map_from_entries(collect_list(struct("version", "runs")))
    duplicate_runs = duplicate_runs.groupBy("order_id").agg(
        runs_by_version.alias("repeated")
    )

    @arrow_udf(from_arrow_type(REMOVAL_RESULT_TYPE))
    def remove_windows_udf(
        texts: pa.Array, runs: pa.Array, is_copy: pa.Array
    ) -> pa.Array:
        def process_slice(row_slice: slice) -> pa.Array:
            rows = zip(
                iter_text_bytes(texts[row_slice]),
                unpack_runs(runs[row_slice]),
                is_copy[row_slice].tolist(),
            )
            return pa.array(
                [_remove_windows(*row, window_words) for row in rows],
                REMOVAL_RESULT_TYPE,
            )

        return pa.concat_arrays(
            [process_slice(row_slice) for row_slice in iter_batch_slices(texts)]
        )

    working_df = working_df.join(duplicate_runs, "order_id", "left")
    working_df = expand_struct(
        working_df,
        remove_windows_udf("text", col("repeated")[col("version")], "is_copy"),
    )
    working_df = working_df.withColumn(
        "text", when(isnotnull("text"), col("remaining").cast("string"))
    )
    return restore_columns_with_results(docs, working_df, ["n_words", "n_removed"])


def _mark_exact_duplicates(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` with an ``is_copy`` flag, and the total size in bytes of the distinct texts.

    A text is a copy if it also appears under a smaller id. All of its windows then have an earlier
    occurrence, so it does not need to be searched.
    """
    digest = unhex(sha2("text", 256)).alias("digest")
    size = octet_length("text").alias("size")
    digests = materialize(df.select(*DOCUMENT_KEY, digest, size), "digests")
    distinct_texts = digests.groupBy("digest", "size").agg(
        F.min("order_id").alias("first"), F.max("order_id").alias("last")
    )
    distinct_texts = materialize(distinct_texts, "distinct-texts")
    duplicates = (
        lookup_join(
            digests,
            distinct_texts.where(col("first") < col("last")).drop("size"),
            "digest",
        )
        .where(col("order_id") > col("first"))
        .groupBy("order_id")
        .agg(collect_set("version").alias("copied"))
    )
    is_copy = coalesce(array_contains("copied", col("version")), lit(False))
    flagged_df = df.join(duplicates.hint("merge"), "order_id", "left").withColumn(
        "is_copy", is_copy
    )
    return flagged_df.drop("copied"), distinct_texts.agg(F.sum("size")).first()[0] or 0


def _hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, window_words: int
) -> np.ndarray:
    """Hash the window at each start by summing its word hashes with an odd multiplier per offset."""
    multipliers = mix64(np.arange(1, window_words + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(multipliers):
        total += word_hashes[offset:][starts] * multiplier
    return mix64(total)


def _build_records(
    dtype: np.dtype,
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    **fields: np.ndarray
) -> np.ndarray:
    """Build records from ``fields``, reading any other fields from ``batch`` at ``row_indices``."""
    records = np.empty(len(row_indices), dtype)
    for name in dtype.names:
        records[name] = (
            fields[name] if name in fields else batch[name].to_numpy()[row_indices]
        )
    return records


def _remove_windows(
    text: bytes, runs: np.ndarray, is_copy: bool, window_words: int
) -> tuple[bytes, int, int]:
    starts, _ = word_spans(text)
    if is_copy and len(starts) >= window_words:
        runs = np.array([[0, len(starts) - window_words]])
    if not len(runs):
        return text, len(starts), 0
    is_removed = range_coverage_mask(len(starts), runs[:, 0], runs[:, 1] + window_words)
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    byte_offsets = [0, *np.append(starts, len(text))[boundaries].tolist(), len(text)]
    retained_segments = (
        text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    return b"".join(retained_segments), len(starts), int(is_removed.sum())
