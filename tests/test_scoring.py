from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.builders import (
    NEW_YEAR_EPOCH,
    comment,
    make_comments_df,
    make_keyword_model,
    make_stories_df,
    story,
    make_texts_df,
)
from tests.comparison import assert_rows_equal
from tests.odd_forum import EDGE_CASE_TEXTS, make_model_catalog, write_tables
from threadtone.forum import Forum
from threadtone.functions.text import feature_terms
from threadtone.model import SentimentModel
from threadtone.operators import (
    audits,
    breakdowns,
    evaluation,
    lookup,
    reports,
    threads,
)
from threadtone.operators.lookup import TermLookup
from threadtone.operators.scoring import (
    explode_model_scores,
    score_corpus,
    score_texts,
    score_with_each,
)
from threadtone.operators.vocabulary import Vectorizer, count_vectors
from threadtone.plans.literals import create_literal_table
from threadtone.queries.reports import state_share_intervals
from threadtone.schemas import (
    COMMENTS_SCHEMA,
    LABELS_SCHEMA,
    STORIES_SCHEMA,
    WEIGHTS_SCHEMA,
)


@pytest.fixture(scope="module")
def model(spark, odd_forum):
    return Forum(spark, odd_forum).model()


def test_probabilities_match_brute_force(spark, model):
    weights = {row.term: row.pos_weight for row in model.weights.collect()}
    expected = [(None, None)] + [
        (body, brute_force.probability(body, model.pos_intercept, weights))
        for body in EDGE_CASE_TEXTS
        if body is not None
    ]
    assert_rows_equal(
        score_texts(make_texts_df(spark, EDGE_CASE_TEXTS), model).select(
            "body", "p_pos"
        ),
        expected,
    )


@pytest.mark.parametrize("method", [TermLookup.with_sums, TermLookup.with_matches])
def test_vocabulary_too_large_to_broadcast_falls_back_to_join(
    spark, model, no_broadcast, method
):
    texts = make_texts_df(spark, EDGE_CASE_TEXTS * 2)
    joined_df = method(
        TermLookup(model.weights, max_broadcast_terms=3), texts, "body", "found"
    )
    assert "Python" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(joined_df, method(model.lookup, texts, "body", "found"))


def test_vocabulary_over_byte_limit_is_not_collected(spark, model, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10)
    collected_tables = []
    original_to_arrow = type(model.weights).toArrow

    def collect_and_record(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(model.weights), "toArrow", collect_and_record)
    assert lookup.collect_vocabulary(model.weights) is None
    assert sum(map(len, collected_tables)) == 0


@pytest.mark.parametrize("broadcast_bytes", [0, lookup.MAX_BROADCAST_BYTES])
def test_texts_with_same_terms_get_identical_scores(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    weights = create_literal_table(
        spark, [("a", 0.1, 0.1), ("b", 0.2, 0.2), ("c", 0.3, 0.3)], WEIGHTS_SCHEMA
    )
    schema = "id string, body string, positive int, negative int, copies bigint"
    examples = create_literal_table(
        spark, [("c1", "a b c", 1, 0, 1), ("c2", "c b a", 0, 1, 1)], schema
    )
    auc_df = evaluation.roc_auc(examples, [SentimentModel("tenths", weights, 0.0, 0.0)])
    assert_rows_equal(auc_df.select("auc"), [(0.5,), (0.5,)])


def test_missing_ratings_do_not_count_as_agreement(spark):
    # Observed agreement is four of six ratings; chance agreement is (3 * 2 + 2 * 1) / 30.
    valid_ratings = [
        ("a", "1"),
        ("a", "+1"),
        ("b", "1"),
        ("b", "-1"),
        ("c", "0"),
        ("c", "0.0"),
    ]
    missing_ratings = [
        (comment_id, label) for comment_id in "acd" for label in (None, "", "x", "-99")
    ]
    labels = create_literal_table(
        spark,
        [
            (comment_id, None, "", label)
            for comment_id, label in valid_ratings + missing_ratings
        ],
        LABELS_SCHEMA,
    )
    assert_rows_equal(
        audits.rater_agreement(labels), [("labeldjt", 3, 6, 4 / 6, 6 / 11)]
    )


def test_duplicate_fetches_do_not_narrow_confidence_interval(spark, tmp_path):
    fetches = [("c1", "bad", 0), ("c1", "good", 1), ("c1", "good", 1), ("c2", "bad", 0)]
    comments = [
        comment(*f[:2], retrieved_on=f[2], author_flair_text="Ohio") for f in fetches
    ]
    data_dir = write_tables(
        tmp_path,
        forum_comments=[tuple(map(row.get, COMMENTS_SCHEMA.names)) for row in comments],
        submissions=[tuple(map(story("s1").get, STORIES_SCHEMA.names))] * 4,
        **make_model_catalog(),
    )
    # Wilson score interval for one success in two trials.
    margin = 1.96 * (0.5 + 1.96**2 / 4) ** 0.5 / (2 + 1.96**2)
    expected = [
        ("Ohio", c, 2, 0.5, 0.5 - margin, 0.5 + margin)
        for c in ("positive", "negative")
    ]
    assert_rows_equal(state_share_intervals(spark, data_dir), expected)


def test_multi_model_scoring_matches_single_model_scoring(spark, odd_forum):
    texts = make_texts_df(spark, EDGE_CASE_TEXTS)
    models = Forum(spark, odd_forum).models()
    all_scores = (
        score_with_each(texts, models).select("body", explode_model_scores()).collect()
    )
    for model in models:
        model_scores = [
            (row.body, *row[2:]) for row in all_scores if row.model_name == model.name
        ]
        assert_rows_equal(score_texts(texts, model), model_scores)


def test_scoring_uses_model_thresholds(spark):
    custom_model = replace(
        make_keyword_model(spark), pos_threshold=0.95, neg_threshold=0.01
    )
    flags = score_texts(make_texts_df(spark, ["good plan"]), custom_model).select(
        "is_positive", "is_negative"
    )
    assert_rows_equal(flags, [(0, 1)])


def test_corpus_vectors_match_training_vectors(spark):
    terms = ["good", "", "a_b", "a b", "bad_bad", "οδος"]
    vocabulary = create_literal_table(
        spark, [*enumerate(terms)][::-1], "term_index int, term string"
    )
    vectorizer = Vectorizer(vocabulary)
    assert vectorizer.terms == terms
    texts = make_texts_df(spark, [body for body in EDGE_CASE_TEXTS if body is not None])
    expected = [
        (
            body,
            " ".join(
                f"{i}:{count:.0f}" for i, count in zip(vector.indices, vector.values)
            ),
        )
        for body, vector in vectorizer.with_features(
            texts, feature_terms(col("body"))
        ).collect()
    ]
    assert_rows_equal(
        count_vectors(texts, vocabulary).select("body", "vector"), expected
    )


def test_standard_reports_match_hand_computed_values(spark):
    texas_flair = {"author_flair_text": "Texas"}
    comments = make_comments_df(
        spark,
        comment("c1", "Good speech!", created_utc=NEW_YEAR_EPOCH - 1, **texas_flair),
        comment("c2", "No idea.", created_utc=None, **texas_flair),
        comment(
            "c3", "good and bad", link_id="t3_s2", author_flair_text="Ohio", score=-2
        ),
        comment("c4", "&gt; good"),
        comment("c5", "good /r/science"),
        comment("c6", None),
        comment("c7", "good", link_id="t3_missing"),
        comment("c8", "> bad /S", link_id="t1_s2", author_flair_text="texas", score=-2),
    )
    stories = make_stories_df(
        spark, story("s1", score=100), story("s2"), story("s2", score=None)
    )
    corpus = score_corpus(comments, stories, make_keyword_model(spark))
    expected = [
        ("submission", "s1", 2, 0.5, 0.0),
        ("submission", "s2", 4, 0.5, 1.0),
        ("day", "2018-12-31", 1, 1.0, 0.0),
        ("day", "2019-01-01", 4, 0.5, 1.0),
        ("day", None, 1, 0.0, 0.0),
        ("state", "Texas", 2, 0.5, 0.0),
        ("state", "Ohio", 2, 1.0, 1.0),
        ("comment_score", "1", 2, 0.5, 0.0),
        ("comment_score", "-2", 4, 0.5, 1.0),
        ("submission_score", "100", 2, 0.5, 0.0),
        ("submission_score", "5", 2, 0.5, 1.0),
        ("submission_score", None, 2, 0.5, 1.0),
    ]
    assert_rows_equal(reports.build_standard_reports(corpus), expected)
    expected_tokyo = [(date(2019, 1, 1), 5, 0.6, 0.8), (None, 1, 0.0, 0.0)]
    assert_rows_equal(reports.shares_by_day(corpus, "Asia/Tokyo"), expected_tokyo)


def test_correlation_distinguishes_scores_beyond_double_precision(spark):
    max_long = 2**63 - 1
    comments = make_comments_df(
        spark, comment("c1", score=max_long), comment("c2", "so", score=max_long - 1)
    )
    corpus = score_corpus(
        comments, make_stories_df(spark, story("s1")), make_keyword_model(spark)
    )
    expected = [
        ("comment", "positive", 2, 1.0, 1.0),
        ("comment", "negative", 2, None, None),
        ("submission", "positive", 2, None, None),
        ("submission", "negative", 2, None, None),
    ]
    assert_rows_equal(breakdowns.score_correlation(corpus), expected)


def test_reply_depth_is_unbounded_and_excludes_cycles_and_orphans(spark):
    parents = {"c0": "t3_s1", **{f"c{n}": f"t1_c{n - 1}" for n in range(1, 257)}}
    parents |= {
        "self": "t1_self",
        "x": "t1_y",
        "y": "t1_z",
        "z": "t1_x",
        "below": "t1_x",
    }
    parents |= {
        "orphan": "t1_gone",
        "child": "t1_orphan",
        "other": "t2_c0",
        "none": None,
    }
    rows = [
        comment(comment_id, parent_id=parent) for comment_id, parent in parents.items()
    ]
    rows += [comment("twice", parent_id=parent) for parent in ("t3_s1", "t1_c4", None)]
    rows.append(comment(None, parent_id="t3_s1"))
    expected = [(f"c{n}", n) for n in range(257)] + [("twice", 5)]
    assert_rows_equal(
        threads.compute_reply_depths(make_comments_df(spark, *rows)), expected
    )
