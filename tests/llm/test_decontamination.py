"""Tests for benchmark decontamination. All documents and benchmark items are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.builders import (
    documents,
    prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from threadtone.llm import latent_space
from threadtone.llm.decontamination import (
    BenchmarkIndex,
    LeakRules,
    drop_leaks,
    find_leaks,
    flag_leaks,
    longest_common_subsequence,
    build_benchmark_index,
)
from threadtone.llm.latent_space import (
    split_passages,
    compute_idf,
    hash_normalized_words,
)
from threadtone.plans.literals import create_literal_table

SEQUENCES = st.lists(st.integers(0, 4), max_size=80)


def make_benchmark_df(spark, *items: tuple):
    return create_literal_table(
        spark, items, "item_id bigint, text string, answer string"
    )


def perturb_words(text: str, fraction: float) -> str:
    words, rng = text.split(), random.Random(text)
    for position in rng.sample(range(len(words)), int(fraction * len(words))):
        words[position] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def embed_in_prose(passage: str, seed: int) -> str:
    return f"{prose(seed, 20 + seed % 50)} {passage} {prose(seed + 500_000, 40)}"


def make_benchmark_block(spark, items: list[str], texts: list[str]) -> BenchmarkIndex:
    terms = split_passages(hash_normalized_words(pa.array(texts))).terms
    idf, _ = compute_idf(documents(spark, enumerate(texts)))
    sample_df = create_literal_table(spark, zip(terms.tolist()), "terms array<int>")
    rows = [Row(item_id=n, text=text, answer=None) for n, text in enumerate(items)]
    return build_benchmark_index(rows, sample_df, idf, LeakRules())


def find_planted_leaks(index: BenchmarkIndex, texts: list[str]) -> set[tuple[int, int]]:
    """Return ``(i, i)`` for each text ``i`` containing item ``i``, checking all passage pairs."""
    words = hash_normalized_words(pa.array(texts))
    passages = split_passages(words)
    return {
        (row, row)
        for row, start in zip(passages.rows.tolist(), passages.starts)
        for query in np.flatnonzero(index.items == row)
        if index.check(query, words.of_row(row), start)
    }


@settings(database=None, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    expected = brute_force.longest_common_subsequence(left, right)
    assert longest_common_subsequence(left, right) == expected


def test_randomised_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    topics = [rng.choice(300, 12, replace=False) for _ in range(6)]
    noise = rng.integers(300, size=(400, 4))
    terms = np.hstack([[rng.choice(topics[n % 6], 28) for n in range(400)], noise])
    idf = rng.uniform(1, 3, latent_space.N_TERMS + 1).astype(np.float32)
    rows = ((row, 1.0) for row in terms.tolist())
    terms_df = create_literal_table(spark, rows, "terms array<int>, weight double")
    space = latent_space.fit_latent_space(
        terms_df.repartition(3), np.arange(300), idf, rank=6
    )

    matrix = np.array([np.bincount(row, minlength=300) for row in terms]) * idf[:300]
    _, singular_values, vt = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )
    exact = vt[:6].T / singular_values[:6] * idf[:300, None]
    assert space.vectors[1:] @ space.vectors[1:].T == pytest.approx(
        exact @ exact.T, abs=2e-4
    )


def test_retrieval_has_high_recall_against_exhaustive_search(spark):
    items = [prose(n, 12 + n % 70) for n in range(400)]
    texts = [
        embed_in_prose(perturb_words(items[n], n % 5 / 10), 1000 + n)
        for n in range(100)
    ]
    texts += [prose(2000 + n, 200) for n in range(200)]
    index = make_benchmark_block(spark, items, texts)
    expected = find_planted_leaks(index, texts)
    retrieved = {(row, leak["item_id"]) for row, leak in index.search(pa.array(texts))}
    assert len(expected) >= 95 and all(row < 100 for row, _ in expected)
    assert retrieved <= expected and len(retrieved) >= 0.95 * len(expected)


def test_short_fragments_are_retrieved_among_thousands_of_items(spark):
    rng = random.Random(0)
    vocabulary = prose(0, 5000).split()

    def sample_words(n_words: int) -> list[str]:
        return rng.choices(vocabulary, k=n_words)

    items = [sample_words(20 + n % 40) for n in range(2000)]
    texts = [
        " ".join(sample_words(50 + n % 16) + items[n][3:16] + sample_words(50))
        for n in range(200)
    ]
    index = make_benchmark_block(spark, [" ".join(item) for item in items], texts)
    expected = find_planted_leaks(index, texts)
    retrieved = {(row, leak["item_id"]) for row, leak in index.search(pa.array(texts))}
    assert len(expected) == len(texts)
    assert retrieved <= expected and len(retrieved) >= 0.95 * len(expected)


def test_prefilter_drops_most_false_positives_and_keeps_all_leaks(spark):
    items = [
        prose(n, size).split() for n, size in enumerate([3, 9, 32, 33, 64, 65, 81, 200])
    ]
    fragments = [
        item[start : start + 13] for item in items for start in range(0, len(item), 17)
    ]
    texts = [
        embed_in_prose(" ".join(fragment), 1000 + n)
        for n, fragment in enumerate(fragments)
    ]
    texts += [perturb_words(" ".join(item), 0.4) for item in items]
    # Place the start of an item's last excerpt at every offset from the passages that can match it.
    boundary_fragment = " ".join(items[6][17:30])
    texts += [
        f"{prose(n, n)} {boundary_fragment} {prose(-n, 100)}" for n in range(100, 116)
    ]
    index = make_benchmark_block(spark, [" ".join(item) for item in items], texts)
    rules = LeakRules()
    words = hash_normalized_words(pa.array(texts))
    passages = split_passages(words)

    passage_ids, query_ids = np.indices((len(passages.rows), len(index.items))).reshape(
        2, -1
    )
    pairs = zip(query_ids, passages.rows[passage_ids], passages.starts[passage_ids])
    is_leak = np.array(
        [bool(index.check(q, words.of_row(row), start)) for q, row, start in pairs]
    )
    thresholds = rules.min_coverage, rules.min_run_words
    is_candidate = index.excerpts.may_match(
        query_ids, passages, passage_ids, *thresholds
    )
    assert is_leak.sum() > 100 and is_candidate[is_leak].all()
    assert is_candidate[~is_leak].mean() < 0.1


def test_answer_match_confirms_reordered_item_in_any_block(spark):
    question, long_item = prose(1, 30), prose(2, 600)
    words = question.split()
    reordered = " ".join(words[20:] + words[10:20] + words[:10])
    docs = {
        1: embed_in_prose(f"{reordered} So: forty-two.", 11),
        2: embed_in_prose(reordered, 12),
        3: embed_in_prose("forty two", 13),
        4: embed_in_prose(" ".join(long_item.split()[300:380]), 14),
        5: embed_in_prose(", ".join(words).upper(), 15),
        6: embed_in_prose(" ".join(long_item.split()[100:125]), 16),
    }
    benchmark_df = make_benchmark_df(
        spark, (7, question, "Forty two"), (8, long_item, None)
    )
    leaks_df = find_leaks(documents(spark, docs), benchmark_df, block_bytes=1000)
    actual = leaks_df.select("doc_id", "item_id", "has_answer")
    assert_rows_equal(
        actual, [(1, 7, True), (4, 8, False), (5, 7, False), (6, 8, False)]
    )


def test_flag_leaks_handles_edge_case_documents_and_items(spark):
    item, null_id_item = prose(1, 30), prose(2, 30)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "of the"),
    ]
    benchmark_df = add_conflicting_columns(
        create_literal_table(spark, items, "item_id int, text string"), "size"
    )
    contaminated = [
        (1, item),
        (1, item),
        (None, embed_in_prose(item, 5)),
        (2, f"{prose(3, 100_000)} {item}"),
    ]
    clean = [(1, prose(4)), (3, None), (4, ""), (5, "of the")]
    docs = add_conflicting_columns(
        documents(spark, [*contaminated, *clean, (6, null_id_item)]), "contaminated"
    )
    expected = [
        *((*row, True, [1, 2], 1.0) for row in contaminated),
        *((*row, False, [], 0.0) for row in clean),
        (6, null_id_item, True, [], 1.0),
    ]
    assert_rows_equal(
        [
            row.values()
            for row in check_and_drop_conflicting_columns(
                flag_leaks(docs, benchmark_df)
            )
        ],
        expected,
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert_rows_equal(
        drop_leaks(documents(spark, {1: "text"}), make_benchmark_df(spark)),
        [(1, "text")],
    )
    assert_rows_equal(
        flag_leaks(documents(spark, {}), make_benchmark_df(spark, (1, prose(1), None))),
        [],
    )


def test_latent_space_is_fitted_on_all_corpus_passages(spark, monkeypatch):
    passage_counts = []
    original_gram_product = latent_space._gram_product

    def spy_gram_product(*args):
        result = original_gram_product(*args)
        passage_counts.append(result[1])
        return result

    monkeypatch.setattr(latent_space, "_gram_product", spy_gram_product)
    texts = [prose(n, 100) for n in range(3000)]
    benchmark_df = make_benchmark_df(spark, (1, prose(-1, 30), None))
    find_leaks(documents(spark, enumerate(texts)), benchmark_df)
    assert (
        passage_counts[-1]
        == len(split_passages(hash_normalized_words(pa.array(texts))).rows)
        == 18_000
    )


def test_latent_space_fitted_with_corpus_matches_exact_svd(spark):
    rng = random.Random(0)
    words = [f"word{n}" for n in range(60)]
    texts = [" ".join(rng.choices(words[n % 5 * 10 :], k=n)) for n in range(200)]
    terms = split_passages(hash_normalized_words(pa.array(texts))).terms
    corpus_df = documents(spark, enumerate(texts)).select("text").repartition(3)
    idf, _ = compute_idf(corpus_df)
    vocabulary = np.unique(terms)[:-1]
    item_terms = terms[::4]
    items_df = create_literal_table(spark, zip(item_terms.tolist()), "terms array<int>")
    # At this rank the basis spans the vocabulary, so there is no approximation error.
    space = latent_space.fit_latent_space(items_df, vocabulary, idf, 50, corpus_df)

    matrix = (terms[:, :, None] == vocabulary).sum(axis=1) * idf[vocabulary]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    stacked = np.vstack([matrix[::4], matrix * np.sqrt(len(item_terms) / len(terms))])
    _, singular_values, vt = np.linalg.svd(stacked, full_matrices=False)
    exact = vt[:50].T / np.maximum(singular_values[:50], 1) * idf[vocabulary, None]
    assert space.vectors[1:] @ space.vectors[1:].T == pytest.approx(
        exact @ exact.T, abs=1e-6
    )
