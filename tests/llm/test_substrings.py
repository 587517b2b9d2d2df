"""Tests for passage deduplication against a brute-force sliding window. All texts are synthetic."""

import random

import pytest

from tests.comparison import assert_rows_equal, count_shuffled_text_rows
from tests.llm import brute_force
from tests.llm.builders import (
    documents,
    prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from threadtone.llm import repeats
from threadtone.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from threadtone.plans.scratch import materialize


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("size", [3, 20, 50])
def test_passages_are_found_at_every_alignment(
    spark, no_broadcast, configure, monkeypatch, size
):
    monkeypatch.setattr(repeats, "RECORDS_PER_BUCKET", 300)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    rng, texts = random.Random(size), []
    for index in range(13 * 13):
        # Each passage occurs twice and is either exactly the minimum length or one word shorter.
        passage = prose(index, size - (index % 5 == 0))
        for occurrence, offset in enumerate(divmod(index, 13)):
            texts.append(
                " ".join(
                    [*(f"{index}.{occurrence}.{n}" for n in range(offset)), passage]
                )
            )
    texts += [
        " ".join(rng.choices("ab", [9, 1], k=rng.randrange(150))) for _ in range(40)
    ]
    texts += ["one two " * 100, *[prose(-1, 60)] * 50]
    texts += [f"{index} {prose(-2, 60)}" for index in range(150)]
    rng.shuffle(texts)
    docs = dict(enumerate(texts, -20))
    deduplicated_rows = remove_repeated_passages(documents(spark, docs), size).collect()
    remaining_words = {
        row.doc_id: brute_force.split_words(row.text) for row in deduplicated_rows
    }
    assert remaining_words == brute_force.deduplicate_words(docs, size)
    for row in deduplicated_rows:
        assert (
            row.n_words
            == len(docs[row.doc_id].split())
            == row.n_removed + len(remaining_words[row.doc_id])
        )


def test_preserves_remaining_words_and_whitespace_on_edge_cases(spark):
    first_text = prose(1, 25)
    second_text = prose(2, 25)
    long_text = prose(3, 100_000)
    rows = [
        (1, first_text, first_text, 25, 0),
        (1, first_text, first_text, 25, 0),
        (2, f" é\t\n{first_text}\n\nend ", " é\t\nend ", 27, 25),
        (2, second_text, second_text, 25, 0),
        (None, f"{second_text} last", "last", 26, 25),
        (3, None, None, 0, 0),
        (4, "", "", 0, 0),
        (5, f"{long_text} {long_text}", f"{long_text} ", 200_000, 100_000),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [row[:2] for row in rows]), "n_words"
    )
    actual = [
        row.values()
        for row in check_and_drop_conflicting_columns(remove_repeated_passages(docs_df))
    ]
    assert_rows_equal(actual, [(doc_id, *expected) for doc_id, _, *expected in rows])


def test_deduplicates_passage_across_texts_with_same_id(spark):
    docs_df = documents(
        spark, [(1, f"{prose(0, 20)} {suffix}") for suffix in ("a", "b")]
    )
    assert_rows_equal(
        remove_repeated_passages(docs_df).select("n_removed"), [(0,), (20,)]
    )


def test_text_column_is_shuffled_once(spark, no_broadcast):
    docs_df = materialize(
        documents(spark, {n: prose(n % 5) for n in range(30)}), "test"
    )
    assert count_shuffled_text_rows(remove_repeated_passages(docs_df)) == 30


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_passages(documents(spark, {})), [])
