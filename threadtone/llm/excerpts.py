"""Vectorized prefilter that discards candidate leaks whose words are not in the text.

The number of spurious candidates grows with the benchmark, and verifying one word by word costs as
much as hundreds of cosine similarities. The prefilter records the words around a passage in a small
hash table. Collisions only cause false positives, so no candidate the exact check accepts is lost.
"""

from dataclasses import dataclass

import numpy as np

from threadtone.llm.batches import HashedWords, is_run_start
from threadtone.llm.latent_space import (
    PADDING,
    PASSAGE_WORDS,
    STRIDE,
    Passages,
    to_term_ids,
)

# Longer items are checked in overlapping excerpts of this many words, one per bit of a uint64.
EXCERPT_WORDS = 64
# Allows for misaligned passages and for paraphrases that are longer than the original.
MARGIN_WORDS = PASSAGE_WORDS
# How many strides an excerpt and its margin can extend before or after a passage's first stride.
MAX_STRIDE_OFFSET = (EXCERPT_WORDS + MARGIN_WORDS) // STRIDE - 1
N_HASH_SLOTS = 2048


@dataclass(frozen=True)
class Excerpts:
    """The benchmark item excerpt used to verify each query passage.

    Excerpt ``q`` starts at word offset ``skipped[q]`` of its item. Its words have hash slots
    ``slots[q]`` and normalized weights ``shares[q]``. Padding maps to a slot that is never set.
    """

    skipped: np.ndarray
    slots: np.ndarray
    shares: np.ndarray

    def may_match(
        self,
        queries: np.ndarray,
        passages: Passages,
        passage_indices: np.ndarray,
        min_coverage: float,
        min_run_words: int,
    ) -> np.ndarray:
        """Return a mask of the pairs that may meet the coverage or consecutive-word threshold."""
        is_new_passage = is_run_start(passage_indices)
        strides = passages.first[passage_indices[is_new_passage], None] + np.arange(
            -MAX_STRIDE_OFFSET, MAX_STRIDE_OFFSET + 1
        )
        window_terms = passages.strides.take(strides, axis=0, mode="clip").reshape(
            len(strides), -1
        )
        table_offsets = np.arange(len(strides))[:, None] * (N_HASH_SLOTS + 1)
        occupied = np.zeros(len(strides) * (N_HASH_SLOTS + 1), bool)
        occupied[table_offsets + (window_terms & (N_HASH_SLOTS - 1))] = True
        present = occupied.take(
            table_offsets[np.cumsum(is_new_passage) - 1] + self.slots[queries]
        )

        run_bits = np.packbits(present, bitorder="little").view("<u8")
        for _ in range(min_run_words - 1):
            run_bits &= run_bits >> np.uint64(1)
        coverage = np.einsum(
            "cw,cw->c", self.shares[queries], present.astype(np.float32)
        )
        # The tolerance allows for floating-point rounding.
        return (run_bits != 0) | (coverage >= min_coverage - 1e-4)


def extract_excerpts(
    words: HashedWords, queries: Passages, idf: np.ndarray
) -> Excerpts:
    """Build the :class:`Excerpts` around ``queries``, the passages split from ``words``."""
    word_counts = words.counts[queries.rows]
    excerpt_starts = np.maximum(
        np.minimum(queries.starts - STRIDE, word_counts - EXCERPT_WORDS), 0
    )
    positions = excerpt_starts[:, None] + np.arange(EXCERPT_WORDS)
    is_word = positions < word_counts[:, None]
    terms = to_term_ids(
        words.hashes.take(words.bounds[queries.rows, None] + positions, mode="clip")
    )
    slots = np.where(is_word, terms & (N_HASH_SLOTS - 1), N_HASH_SLOTS).astype(
        np.uint16
    )
    weights = idf[np.where(is_word, terms, PADDING)]
    return Excerpts(excerpt_starts, slots, weights / weights.sum(axis=1, keepdims=True))
