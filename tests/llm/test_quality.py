"""Tests for line rules and document quality filtering. All texts, including spam, are synthetic."""

import random

from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal, get_executed_plan
from tests.llm import brute_force
from tests.llm.builders import (
    documents,
    prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from threadtone.llm.quality import (
    STATISTIC_COLUMNS,
    first_failed_rule,
    evaluate_quality,
    filter_by_quality,
)

LINES = {
    "A plain sentence.": None,
    'She asked: "Why not?"': None,
    "It ends. Then a name follows": None,
    "The list is as follows:": None,
    "这是一个句子。": None,
    "A line from another system.\r": None,
    "It holds for every x > 0, as the first part of the argument has already shown.": None,
    "The court found that the privacy policy was unclear. " * 5: None,
    "": None,
    " \t": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "« Back to top": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without an end": "punctuation",
    "see www.example.com": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def test_reports_first_failed_rule_for_each_line(spark):
    lines_df = documents(spark, enumerate(LINES))
    assert_rows_equal(
        lines_df.select("text", first_failed_rule(col("text"))), LINES.items()
    )


def test_statistics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é😀", "#|", "\xa0", " ", " ", "\n", "\n", "\r", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x " * 100_000,
        prose(0, 150_000),
    ]
    rows = [(n % 7 or None, text) for n, text in enumerate(texts)] + [(1, "twice")] * 2
    evaluated_rows = check_and_drop_conflicting_columns(
        evaluate_quality(
            add_conflicting_columns(documents(spark, rows), "KEPT", "n_words")
        )
    )
    actual = [
        (row["doc_id"], *map(row.get, STATISTIC_COLUMNS)) for row in evaluated_rows
    ]
    assert_rows_equal(
        actual,
        [(doc_id, *brute_force.quality_statistics(text)) for doc_id, text in rows],
    )
    assert sum(row["text"] is None for row in evaluated_rows) == 1


def test_quality_filter_at_threshold_boundaries(spark):
    def make_unique_words(count: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{n}" for n in range(count))

    menu = "Home | News | Sport"
    docs = {
        1: make_unique_words(49) + ".",
        2: make_unique_words(50) + ".",
        3: f"{make_unique_words(15)} {make_unique_words(15)} {make_unique_words(30, 'v')}.",
        4: f"{make_unique_words(15)} {make_unique_words(15)} {make_unique_words(29, 'v')}.",
        5: f"{menu}\n{prose(0)}\n\n{prose(1)}\nAll rights reserved.",
        6: f"{prose(0)}\n{make_unique_words(200)}",
        7: None,
    }
    evaluated_df = evaluate_quality(documents(spark, docs))
    expected_flags = [(n, n in (1, 4, 7), n in (2, 3, 5)) for n in docs]
    assert_rows_equal(
        evaluated_df.select("doc_id", "base_failed", "kept"), expected_flags
    )
    expected_docs = [(2, docs[2]), (3, docs[3]), (5, f"{prose(0)}\n\n{prose(1)}")]
    assert_rows_equal(filter_by_quality(documents(spark, docs)), expected_docs)


def test_filter_splits_text_once_without_python_udf_or_shuffle(spark, configure):
    configure("spark.sql.debug.maxToStringFields", "1000")
    plan = get_executed_plan(
        filter_by_quality(spark.range(10**9).selectExpr("id doc_id", "string(id) text"))
    )
    assert (
        plan.count("regexp_extract_all(text")
        + plan.count("regexp_extract_all(coalesce")
        == 1
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(evaluate_quality(documents(spark, {})), [])
