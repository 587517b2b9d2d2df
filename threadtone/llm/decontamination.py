"""Find documents that contain a benchmark item, verbatim or paraphrased.

Documents and items are split into overlapping passages and embedded in a latent semantic space
fitted on all of them. Every corpus passage is compared with the items' passages by cosine
similarity within its own partition, so no text is shuffled. Candidates go through a vectorized
prefilter, and the few that remain are verified word by word.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threadtone.llm.batches import HashedWords, iter_batch_slices
from threadtone.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    restore_columns_with_results,
    exclude_documents,
    make_working_copy,
)
from threadtone.llm.excerpts import (
    EXCERPT_WORDS,
    MARGIN_WORDS,
    Excerpts,
    extract_excerpts,
)
from threadtone.llm.latent_space import (
    N_TERMS,
    PADDING,
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    split_passages,
    fit_latent_space,
    compute_idf,
    hash_normalized_words,
    to_term_ids,
)
from threadtone.llm.sharing import broadcast_model
from threadtone.plans.literals import create_literal_table
from threadtone.plans.scratch import materialize

# Items are broadcast in blocks of about this much text, and each block takes two scans.
BLOCK_BYTES = 2 << 20
# Number of most frequent corpus terms included in the vocabulary alongside the items' terms.
COMMON_TERMS = 4096
FIT_PASSAGES_PER_TASK = 2048
# An item without an answer is treated as a cloze, with this many trailing words as its answer.
CLOZE_WORDS = 3
COSINES_PER_BATCH = 1 << 20
CANDIDATES_PER_BATCH = 1024

LEAKS_SCHEMA = pa.schema(
    {
        "order_id": pa.int64(),
        "version": pa.int32(),
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "near_word": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Settings for candidate retrieval and thresholds for confirming a leak."""

    rank: int = 128
    # Minimum cosine, scaled down by the norm ratio if the candidate's norm is below the item's.
    min_cosine: float = 0.175
    # Minimum length in words of the common subsequence, so shorter items never match.
    min_words: int = 8
    # Minimum IDF-weighted fraction of the item's words that must be present, in any order.
    min_coverage: float = 0.5
    # Minimum fraction of the item in the subsequence; lower if the answer appears nearby.
    min_overlap: float = 0.55
    min_overlap_with_answer: float = 0.3
    # A candidate that matches this many consecutive words is a leak regardless of other checks.
    min_run_words: int = 13


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the LCS length, computed with one bit per element of ``left`` (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, value in enumerate(left):
        position_masks[value] = position_masks.get(value, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for value in right:
        matched = unmatched & position_masks.get(value, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()


@dataclass(frozen=True)
class BenchmarkIndex:
    """A search index over one block of benchmark items.

    Query ``q`` is the passage that begins at word ``starts[q]`` of item ``items[q]``. It has unit
    vector ``vectors[q]`` and norm ``lengths[q]``, and corresponds to row ``q`` of ``excerpts``.
    """

    ids: list[int | None]
    words: HashedWords
    answers: HashedWords
    items: np.ndarray
    starts: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    excerpts: Excerpts
    space: LatentSpace
    idf: np.ndarray
    rules: LeakRules

    def search(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """Return the row index and best match for each matching (text, item) pair."""
        words = hash_normalized_words(texts)
        passages = split_passages(words)
        best_matches: dict[tuple[int, int], dict] = {}
        for passage, query, cosine in self._candidates(passages):
            row, start = int(passages.rows[passage]), int(passages.starts[passage])
            item = int(self.items[query])
            best_overlap = (
                best_matches[row, item]["overlap"] if (row, item) in best_matches else 0
            )
            match = best_overlap < 1 and self.check(query, words.of_row(row), start)
            if match and match["overlap"] > best_overlap:
                metadata = {
                    "item_id": self.ids[item],
                    "near_word": start,
                    "cosine": cosine,
                }
                best_matches[row, item] = metadata | match
        return ((row, match) for (row, _), match in best_matches.items())

    def check(self, query: int, doc_words: np.ndarray, start: int) -> dict | None:
        """Return match metrics if the passage at ``start`` is part of a leak, else ``None``."""
        rules, item = self.rules, self.items[query]
        item_words = self.words.of_row(item)
        excerpt_start = self.excerpts.skipped[query]
        excerpt = item_words[excerpt_start : excerpt_start + EXCERPT_WORDS]
        window_start = start - (self.starts[query] - excerpt_start) - MARGIN_WORDS
        window = doc_words[
            max(window_start, 0) : window_start + len(excerpt) + 2 * MARGIN_WORDS
        ].tolist()

        excerpt_words = excerpt.tolist()
        window_vocab = set(window)
        present = [word in window_vocab for word in excerpt_words]
        weights = self.idf[to_term_ids(excerpt)]
        ngram_size = rules.min_run_words
        is_copied = b"\1" * ngram_size in bytes(present) and bool(
            _ngram_set(excerpt_words, ngram_size) & _ngram_set(window, ngram_size)
        )
        if weights @ present < rules.min_coverage * weights.sum() and not is_copied:
            return None
        lcs_length = longest_common_subsequence(excerpt_words, window)
        answer = (
            self.answers.of_row(item).tolist() or item_words[-CLOZE_WORDS:].tolist()
        )
        has_answer = tuple(answer) in _ngram_set(window, len(answer))
        min_overlap = rules.min_overlap_with_answer if has_answer else rules.min_overlap
        if (
            lcs_length < max(rules.min_words, min_overlap * len(excerpt_words))
            and not is_copied
        ):
            return None
        return {"overlap": lcs_length / len(excerpt_words), "has_answer": has_answer}

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, query, cosine) for each retrieved pair that :meth:`check` may accept."""
        thresholds = self.rules.min_coverage, self.rules.min_run_words
        for retrieved in self._retrieve(passages):
            for start in range(0, len(retrieved[0]), CANDIDATES_PER_BATCH):
                batch_slice = slice(start, start + CANDIDATES_PER_BATCH)
                passage_indices, queries, cosines = (
                    values[batch_slice] for values in retrieved
                )
                mask = self.excerpts.may_match(
                    queries, passages, passage_indices, *thresholds
                )
                yield from zip(
                    *(
                        values[mask].tolist()
                        for values in (passage_indices, queries, cosines)
                    )
                )

    def _retrieve(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield passage indices, query indices and cosines of similar pairs in the latent space."""
        vectors, norms = self.space.embed(passages)
        # A short item fills only part of a passage, which lowers their cosine similarity.
        fill_ratios = np.minimum(self.words.counts[self.items] / STRIDE, 1)
        thresholds = (self.rules.min_cosine * np.sqrt(fill_ratios)).astype(np.float32)
        batch_size = max(COSINES_PER_BATCH // len(self.vectors), 1)
        for start in range(0, len(vectors), batch_size):
            cosines = vectors[start : start + batch_size] @ self.vectors.T
            flat_indices = np.flatnonzero(cosines >= thresholds)
            passage_indices, queries = np.divmod(
                flat_indices + start * len(self.vectors), len(self.vectors)
            )
            # One shared rare word can give a high cosine with a small norm, so check magnitude too.
            cosines = cosines.ravel()[flat_indices]
            mask = (
                cosines * norms[passage_indices]
                >= thresholds[queries] * self.lengths[queries]
            )
            yield passage_indices[mask], queries[mask], cosines[mask]


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row for each document and benchmark item that it contains.

    ``benchmark_df`` has an integer ``item_id``, ``text`` and optionally ``answer``. Returns
    ``doc_id``, ``item_id``, ``near_word`` (the match's approximate word offset), ``cosine``,
    ``overlap`` (the fraction of the item, or of an excerpt of a long one, in their longest common
    subsequence) and ``has_answer``. Case and punctuation are ignored. Edge cases are handled as in
    :func:`flag_leaks`.
    """
    working_df = with_document_key(make_working_copy(docs_df))
    return (
        _find_leaks_by_block(working_df, benchmark_df, rules, block_bytes)
        .distinct()
        .drop(*DOCUMENT_KEY)
    )


def flag_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``leaked_items`` and the maximum ``leak_overlap``.

    Null and empty texts are clean, and items that are null or shorter than ``rules.min_words``
    match nothing. Texts and items are never truncated. Null ids and duplicate rows are checked as
    usual; an item with a null id flags a document but is not listed. Other columns pass through
    unless a result column has the same name. An empty corpus gives an empty result, and an empty
    benchmark leaves every document clean.
    """
    working_df = with_document_key(make_working_copy(docs_df))
    leaks_df = (
        _find_leaks_by_block(working_df, benchmark_df, rules, BLOCK_BYTES)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("item_id").alias("items"), F.max("overlap").alias("overlap"))
    )
    result_columns = {
        "contaminated": isnotnull("overlap"),
        "leaked_items": coalesce(sort_array("items"), array().cast("array<bigint>")),
        "leak_overlap": coalesce("overlap", lit(0.0)),
    }
    return restore_columns_with_results(
        docs_df,
        working_df.join(leaks_df, DOCUMENT_KEY, "left").withColumns(result_columns),
        list(result_columns),
    )


def drop_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that :func:`flag_leaks` would mark as contaminated, keeping all columns."""
    working_df = with_document_key(make_working_copy(docs_df))
    leaks_df = _find_leaks_by_block(working_df, benchmark_df, rules, BLOCK_BYTES)
    return restore_columns_with_results(
        docs_df, exclude_documents(working_df, leaks_df), []
    )


def build_benchmark_index(
    items: Sequence[Row], corpus_df: DataFrame, idf: np.ndarray, rules: LeakRules
) -> BenchmarkIndex | None:
    """Index ``items`` in a latent space fitted on them and on ``corpus_df``.

    Each corpus row is a ``text`` or a passage of ``terms``. The items get the same total weight as
    the corpus, however few they are, so the space can distinguish them. Returns ``None`` if they
    have no words.
    """
    words = hash_normalized_words(pa.array([item.text for item in items], pa.string()))
    answers = hash_normalized_words(
        pa.array([item.answer for item in items], pa.string())
    )
    passages = split_passages(words)
    terms = passages.terms
    if not len(terms):
        return None
    passages_df = corpus_df.sparkSession.createDataFrame(_passage_table(terms))
    materialized_df = materialize(
        passages_df.repartition(math.ceil(len(terms) / FIT_PASSAGES_PER_TASK)),
        "passages",
    )
    common_terms = np.argsort(idf[:N_TERMS], kind="stable")[:COMMON_TERMS]
    vocabulary = np.union1d(terms[terms != PADDING], common_terms)
    space = fit_latent_space(materialized_df, vocabulary, idf, rules.rank, corpus_df)
    ids = [item.item_id for item in items]
    excerpts = extract_excerpts(words, passages, idf)
    query_fields = passages.rows, passages.starts, *space.embed(passages), excerpts
    return BenchmarkIndex(ids, words, answers, *query_fields, space, idf, rules)


def _ngram_set(words: list[int], size: int) -> set[tuple[int, ...]]:
    return {
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    }


def _find_leaks_by_block(
    working_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules, block_bytes: int
) -> DataFrame:
    spark = working_df.sparkSession
    schema = from_arrow_schema(LEAKS_SCHEMA)
    corpus_df = working_df.select(
        *DOCUMENT_KEY, "doc_id", make_valid_utf8("text").alias("text")
    )
    texts_df = corpus_df.select("text")
    idf, _ = compute_idf(texts_df)

    def search_corpus(index: BenchmarkIndex) -> DataFrame:
        index_bc = broadcast_model(spark, index)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (
                full_batch[rows]
                for full_batch in batches
                for rows in iter_batch_slices(full_batch["text"])
            ):
                keys = batch.drop_columns(["text"]).to_pylist()
                leaks = [
                    keys[row] | leak
                    for row, leak in index_bc.value.search(batch["text"])
                ]
                yield pa.RecordBatch.from_pylist(leaks, LEAKS_SCHEMA)

        leaks_df = materialize(corpus_df.mapInArrow(search_partition, schema), "leaks")
        index_bc.destroy()
        return leaks_df

    indexes = (
        build_benchmark_index(block, texts_df, idf, rules)
        for block in _iter_benchmark_blocks(benchmark_df, block_bytes)
    )
    leak_dfs = [search_corpus(index) for index in indexes if index is not None]
    return reduce(
        DataFrame.union, leak_dfs or [create_literal_table(spark, [], schema)]
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield deduplicated items in blocks of bounded size, fetching one partition at a time."""
    answer = col("answer") if "answer" in benchmark_df.columns else lit(None)
    items_df = make_working_copy(benchmark_df, ["item_id", "text", "answer"]).select(
        col("item_id").cast("bigint"),
        make_valid_utf8("text").alias("text"),
        make_valid_utf8(answer.cast("string")).alias("answer"),
    )
    items_df = items_df.where(isnotnull("text")).distinct()
    size = octet_length("text") + zeroifnull(octet_length("answer")) + 1
    n_partitions = math.ceil((items_df.agg(F.sum(size)).first()[0] or 1) / block_bytes)
    items_df = (
        items_df.repartition(n_partitions)
        .sortWithinPartitions(*items_df.columns)
        .withColumn("size", size)
    )
    block, buffered_bytes = [], 0
    for item in items_df.toLocalIterator():
        if block and buffered_bytes + item.size > block_bytes:
            yield block
            block, buffered_bytes = [], 0
        block.append(item)
        buffered_bytes += item.size
    if block:
        yield block


def _passage_table(terms: np.ndarray) -> pa.Table:
    offsets = np.arange(len(terms) + 1, dtype=np.int32) * PASSAGE_WORDS
    return pa.table({"terms": pa.ListArray.from_arrays(offsets, terms.ravel())})
