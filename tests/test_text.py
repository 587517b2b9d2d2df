"""Tests for the Column, SQL and Arrow text processing functions. All inputs are synthetic."""

import time
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, size

from tests import brute_force
from tests.builders import make_texts_df
from tests.comparison import assert_rows_equal
from tests.odd_forum import EDGE_CASE_TEXTS
from threadtone.functions import text
from threadtone.functions.batches import find_feature_terms, iter_ngrams_by_order
from threadtone.functions.sql import register_functions

# Input text, followed by the hand-computed parsed text, unigrams, bigrams and trigrams.
CASES = [
    (
        "Hello, big wide World!",
        "hello , big wide world !",
        "hello big wide world",
        "big_wide wide_world",
        "big_wide_world",
    ),
    ("", "", "", "", ""),
    (None, None, None, None, None),
    ("a\nb\tc\r\nd", "a b c d", "a b c d", "a_b b_c c_d", "a_b_c b_c_d"),
    ("?!...", "? ! . . .", "", "", ""),
    ("...wait?! ok then", ". . . wait ? ! ok then", "wait ok then", "ok_then", ""),
    (",left right;", ", left right ;", "left right", "left_right", ""),
    ("U.S. 1,000 a...b", "u.s . 1,000 a...b", "u.s 1,000 a...b", "1,000_a...b", ""),
    ('"no." (so)', '"no." (so)', '"no." (so)', '"no."_(so)', ""),
    ("**Bold** #tag ___", "bold tag _", "bold tag _", "bold_tag tag__", "bold_tag__"),
    ("[the link](https://x.example/a)", "the link", "the link", "the_link", ""),
    ("see http://a.example and more. Bye", "see bye", "see bye", "see_bye", ""),
    ("go https://a.example/path", "go /path", "go /path", "go_/path", ""),
    ("HTTP://A.EXAMPLE", "http://a.example", "http://a.example", "", ""),
    ("http://localhost", "http://localhost", "http://localhost", "", ""),
    ("awww. so cute. Yes", "a yes", "a yes", "a_yes", ""),
    ("_*_ x", "__ x", "__ x", "___x", ""),
    ("a\xa0b\x1fc\N{EM SPACE}d", "a b c d", "a b c d", "a_b b_c c_d", "a_b_c b_c_d"),
    ("x www.a.example\r\ny. z", "x z", "x z", "x_z", ""),
    ("dont &amp; ÉTÉ", "dont &amp ; été", "dont &amp été", "dont_&amp", ""),
    ("IN İ ΟΔΟΣ.", "in i̇ οδος .", "in i̇ οδος", "in_i̇ i̇_οδος", "in_i̇_οδος"),
    ("nice :) ok", "nice : ) ok", "nice ) ok", ")_ok", ""),
]
FRAGMENTS = [
    *"?.,!:; _*#[]()aIwΣİ😀$\\",
    " ",
    " ",
    "\n",
    "\r",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\x00",
    "\N{LINE SEPARATOR}",
    "\N{ZERO WIDTH SPACE}",
    "__",
    "www.",
    "http://",
    "https:",
    "(http:",
    "(www.",
    "word",
]
TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=150,
    max_size=150,
)


def test_sanitize_returns_expected_text_and_ngrams(spark):
    texts_df = make_texts_df(spark, [case[0] for case in CASES])
    cleaned_df = texts_df.withColumn("cleaned", text.sanitize(col("body")))
    assert_rows_equal(cleaned_df.select("body", "cleaned.*"), CASES)


def test_missing_ngram_order_adds_empty_term_twice(spark):
    terms_df = make_texts_df(spark, ["Hello", "", None]).select(
        "body", text.feature_terms(col("body"))
    )
    assert_rows_equal(
        terms_df,
        [("Hello", ["hello", "", "", "hello", "", ""]), ("", [""] * 6), (None, None)],
    )


def test_narrow_url_pattern_preserves_text_between_urls(spark):
    texts_df = make_texts_df(spark, ["a http://x.example/p\xa0b. awww.c d."])
    assert_rows_equal(
        texts_df.select(text.words(col("body"), text.NARROW_URL)),
        [(["a", "b", "a", "d"],)],
    )


def test_whitespace_splitting_matches_python(spark):
    # Spark may use a newer Unicode version, so exclude code points that are unassigned in Python.
    assigned_chars = (
        c for c in map(chr, range(0x3100)) if unicodedata.category(c) != "Cn"
    )
    body = "a".join(assigned_chars)
    actual_df = make_texts_df(spark, [body]).select(text.tokens(col("body")))
    assert_rows_equal(actual_df, [(brute_force.tokens(body),)])
    ((_, words),) = iter_ngrams_by_order(
        pa.array([brute_force.strip_markup(body).lower()]), [1]
    )
    assert words.to_pylist() == brute_force.ngrams(body, 1)


def test_long_and_repetitive_texts_are_not_truncated(spark):
    bodies = [
        "word " * 60_000 + "end",
        "." * 50_000,
        "a" + "." * 50_000 + "b",
        "x" * 300_000,
    ]
    actual_df = make_texts_df(spark, bodies).select(
        size(text.feature_terms(col("body")))
    )
    assert_rows_equal(
        actual_df, [(len(brute_force.feature_terms(body)),) for body in bodies]
    )


@pytest.mark.parametrize(
    "unfinished", ["http://a", "(http:a ", "(www.a *", "(http://a [b"]
)
def test_unterminated_links_are_cleaned_in_linear_time(spark, unfinished):
    def make_body(repeats: int) -> str:
        return "[a](http://b.example) c. " + unfinished * repeats

    register_functions(spark)
    texts_df = make_texts_df(
        spark, [make_body(50), make_body(1_000_000 // len(unfinished))]
    )
    start_time = time.perf_counter()
    actual_rows = texts_df.select(
        "body", text.tokens(col("body")), expr("tokens(body)")
    ).collect()
    # A quadratic scan from every link to the end of the text would take about 15 minutes.
    assert time.perf_counter() - start_time < 30
    for body, column_tokens, sql_tokens in actual_rows:
        assert column_tokens == sql_tokens == brute_force.tokens(body)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(TEXT_BATCHES)
def test_column_sql_and_arrow_implementations_match_brute_force(spark, bodies):
    register_functions(spark)
    body = col("body")
    actual_df = make_texts_df(spark, [*bodies, *filter(None, EDGE_CASE_TEXTS)]).select(
        body,
        text.strip_markup(body).alias("cleaned"),
        text.tokens(body).alias("tokens"),
        text.phrases(body).alias("phrases"),
        text.ngram_terms(body, 2).alias("short_ngrams"),
        text.feature_terms(body).alias("terms"),
        expr("feature_terms(body)").alias("sql_terms"),
        text.plain_text(body).alias("plain_text"),
    )
    rows = actual_df.collect()
    for row in rows:
        assert row.cleaned == brute_force.strip_markup(row.body)
        assert row.tokens == brute_force.tokens(row.body)
        assert row.phrases == brute_force.phrases(row.body)
        assert row.short_ngrams == brute_force.ngrams(row.body, 1) + brute_force.ngrams(
            row.body, 2
        )
        assert row.terms == row.sql_terms == brute_force.feature_terms(row.body)

    expected = Counter(
        (row_index, term) for row_index, row in enumerate(rows) for term in row.terms
    )
    vocabulary = sorted({term for _, term in expected})
    row_indices, term_indices = find_feature_terms(
        pa.array([r.plain_text for r in rows]), pa.array(vocabulary)
    )
    assert (
        Counter(zip(row_indices, (vocabulary[index] for index in term_indices)))
        == expected
    )


def test_empty_and_single_word_texts_yield_no_bigrams_or_trigrams():
    for batch, n_words in [
        ([], 0),
        ([None], 0),
        ([" . "], 0),
        (["a"], 1),
        (["a", None, "b"], 2),
    ]:
        ngrams_by_order = iter_ngrams_by_order(pa.array(batch, pa.string()))
        assert [len(ngrams) for _, ngrams in ngrams_by_order] == [n_words, 0, 0]


def test_sql_functions_handle_null_input(spark):
    register_functions(spark)
    actual_df = spark.sql(
        "SELECT feature_terms(NULL), tokens(NULL), strip_prefix(NULL), strip_prefix('t3_ab'), "
        "state_of(NULL), state_of('Ohio')"
    )
    assert_rows_equal(actual_df, [(None, None, None, "ab", "not_state", "Ohio")])
