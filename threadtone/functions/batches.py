"""Vectorized n-gram extraction over Arrow batches, for steps that only need lookups or counts.

Spark interprets array lambdas element by element and has no constant-time map lookup, so building
n-grams and looking them up in a vocabulary is several times faster with Arrow's vectorized kernels.
Input texts must already be cleaned by :func:`threadtone.functions.text.plain_text`.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from threadtone.functions.text import PUNCTUATION, NGRAM_SEPARATOR, NGRAM_ORDERS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Use 64-bit offsets because the n-grams are several times larger than the input batch.
TEXT_TYPE = pa.large_string()


def iter_ngrams_by_order(
    texts: pa.Array, orders: Sequence[int] = NGRAM_ORDERS
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield parallel arrays of row indices and n-grams for each n-gram order, in text order."""
    row_indices, phrase_ids, words = _tokenize(texts)
    for order in orders:
        n_windows = max(len(words) - order + 1, 0)
        shifted = (words[shift : shift + n_windows] for shift in range(order))
        ngrams = pc.binary_join_element_wise(
            *shifted, pa.scalar(NGRAM_SEPARATOR, TEXT_TYPE)
        )
        in_same_phrase = phrase_ids[:n_windows] == phrase_ids[order - 1 :]
        yield row_indices[:n_windows][in_same_phrase], ngrams.filter(in_same_phrase)


def find_feature_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term id of each occurrence of a term in ``vocabulary``."""
    all_row_indices = np.arange(len(texts))
    row_indices, term_chunks = [], []
    for ngram_row_indices, ngrams in iter_ngrams_by_order(texts):
        ngram_counts = np.bincount(ngram_row_indices, minlength=len(texts))
        ngrams_by_row = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(ngram_counts)), ngrams
        )
        joined_ngrams = pc.binary_join(ngrams_by_row, pa.scalar(" ", TEXT_TYPE))
        # Splitting an empty string yields one empty token, so add it for rows with no n-grams.
        row_indices += [
            all_row_indices,
            ngram_row_indices,
            all_row_indices[ngram_counts == 0],
        ]
        term_chunks += [joined_ngrams, ngrams, joined_ngrams.filter(ngram_counts == 0)]
    term_ids = (
        pc.index_in(pa.chunked_array(term_chunks), vocabulary.cast(TEXT_TYPE))
        .fill_null(-1)
        .to_numpy()
    )
    in_vocabulary = term_ids >= 0
    return np.concatenate(row_indices)[in_vocabulary], term_ids[in_vocabulary]


def count_feature_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return row indices, term ids and counts of in-vocabulary terms, sorted by row and term id."""
    row_indices, term_ids = find_feature_terms(texts, vocabulary)
    packed_keys, counts = np.unique(row_indices << 32 | term_ids, return_counts=True)
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts into parallel arrays of row indices, phrase ids and words."""
    token_lists = pc.utf8_split_whitespace(texts.cast(TEXT_TYPE))
    tokens = pc.list_flatten(token_lists)
    row_indices = pc.list_parent_indices(token_lists).to_numpy()
    ltrimmed = pc.ascii_ltrim(tokens, PUNCTUATION)
    words = pc.ascii_rtrim(ltrimmed, PUNCTUATION)
    token_len, ltrimmed_len, word_len = (
        pc.binary_length(array).to_numpy() for array in (tokens, ltrimmed, words)
    )
    has_leading_punct = ltrimmed_len < token_len
    has_trailing_punct = word_len < ltrimmed_len
    is_word = word_len > 0
    # The phrase id increases at each leading or trailing punctuation run and at each new row.
    phrase_ids = (
        row_indices
        + np.cumsum(has_leading_punct)
        + np.cumsum(has_trailing_punct)
        - has_trailing_punct
    )
    return row_indices[is_word], phrase_ids[is_word], words.filter(is_word)
