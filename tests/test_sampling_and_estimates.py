"""Sampled and approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_rows_equal, fetch_sql_rows
from threadtone.forum import Forum
from threadtone.model import CLASSIFIERS
from threadtone.operators import evaluation
from threadtone.operators.pairing import labeled_examples
from threadtone.operators.sampling import sample_rows, assign_splits
from threadtone.queries import corpus, scoring, scoring_sql, text, text_sql
from threadtone.queries.shared_sql import LABELED_EXAMPLES, SCORED_COMMENTS


@pytest.fixture(params=["odd_forum", "sample_forum"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_sample_has_expected_size_regardless_of_partitioning(spark):
    df = spark.range(200_000).select(lit("one id").alias("key"), "id")
    sample = sample_rows(df).collect()
    assert abs(len(sample) - 400) < 80
    assert_rows_equal(sample_rows(df.repartition(7)), sample)
    assert len(set(sample) & set(sample_rows(df, seed=1).collect())) < 10


def test_sample_fraction_boundaries(spark, odd_forum):
    assert_rows_equal(
        corpus.sample_comments(spark, odd_forum, 1.0), Forum(spark, odd_forum).comments
    )
    assert_rows_equal(corpus.sample_comments(spark, odd_forum, 0.0), [])
    with pytest.raises(ValueError):
        corpus.sample_comments(spark, odd_forum, 1.5)


def test_splits_and_folds_are_balanced_and_independent_across_classifiers(spark):
    n_examples = 20_000
    examples = spark.range(n_examples).selectExpr(
        "conv(id, 10, 36) AS id", "1 AS copies"
    )
    rows = assign_splits(examples).collect()
    tolerance = 2.5 * math.sqrt(n_examples)
    for (_, split, _), count in Counter(
        (r.classifier, r.half, r.fold) for r in rows
    ).items():
        assert abs(count - n_examples / (2 if split == "test" else 10)) < tolerance
    test_ids = [
        {r.id for r in rows if (r.classifier, r.half) == (c, "test")}
        for c in CLASSIFIERS
    ]
    assert abs(len(test_ids[0] ^ test_ids[1]) - n_examples / 2) < tolerance


def test_split_covers_every_example_once_per_classifier(spark, odd_forum):
    split_df = corpus.train_test_split(spark, odd_forum)
    example_counts = fetch_sql_rows(
        odd_forum, f"SELECT id, count(*) FROM {LABELED_EXAMPLES} GROUP BY id"
    )
    expected = [
        (classifier, *row) for classifier in CLASSIFIERS for row in example_counts
    ]
    assert_rows_equal(split_df.select("classifier", "id", "n_examples"), expected)


def test_distinct_ngram_estimates_are_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(data_dir, text_sql.EXACT_DISTINCT_NGRAMS)
    }
    estimates = {
        row[:2]: row[2:]
        for row in text.approx_distinct_ngrams(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, (occurrences, *distinct_counts) in exact.items():
        assert estimates[key][0] == occurrences
        assert list(estimates[key][1:]) == pytest.approx(
            distinct_counts, rel=0.025, abs=1
        )


def test_all_frequent_phrases_are_found_across_arrow_batches(
    spark, configure, data_dir
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    exact = {
        row[:3]: row[3:]
        for row in fetch_sql_rows(data_dir, scoring_sql.EXACT_PHRASE_COUNTS)
    }
    estimates = {
        r[:3]: r[3:] for r in scoring.approx_frequent_phrases(spark, data_dir).collect()
    }
    assert {
        key for key, (count, total) in exact.items() if count >= total / 1000
    } <= estimates.keys()
    assert estimates
    for key, (estimate, total) in estimates.items():
        assert total == exact[key][1]
        assert (
            0.00075 * total <= estimate <= exact[key][0] <= estimate + 0.00025 * total
        )


def test_probability_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_group = defaultdict(list)
    for month, *probabilities in fetch_sql_rows(
        data_dir, f"SELECT month, p_pos, p_neg FROM {SCORED_COMMENTS}"
    ):
        for classifier, probability in zip(CLASSIFIERS, probabilities):
            values_by_group[month, classifier].append(probability)
    rows = scoring.approx_probability_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(values_by_group)
    for month, classifier, percentile, group_size, probability in rows:
        sorted_values = sorted(values_by_group[month, classifier])
        min_rank = bisect_left(sorted_values, probability * (1 - 1e-9)) + 1
        max_rank = bisect_right(sorted_values, probability * (1 + 1e-9))
        tolerance = 0.001 * group_size + 1
        assert group_size == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= group_size * percentile / 100
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("steps", [10, evaluation.CURVE_STEPS])
def test_downsampled_roc_points_lie_on_exact_curve(spark, data_dir, steps):
    forum = Forum(spark, data_dir)
    examples = labeled_examples(forum.comments, forum.labels)
    rows = sorted(evaluation.roc_curve(examples, forum.model(), steps).collect())
    exact_points = set(fetch_sql_rows(data_dir, scoring_sql.EXACT_ROC_CURVE))
    exact_aucs = {
        row[:2]: row[-1] for row in fetch_sql_rows(data_dir, scoring_sql.ROC_AUC)
    }
    for classifier in CLASSIFIERS:
        _, indices, fpr, tpr, aucs = zip(
            *(row for row in rows if row.classifier == classifier)
        )
        assert indices == tuple(range(len(indices))) and len(indices) <= 4 * steps + 2
        assert (fpr[0], tpr[0], fpr[-1], tpr[-1]) == (0, 0, 1, 1)
        assert min(np.diff(fpr)) >= 0 and min(np.diff(tpr)) >= 0
        assert {(classifier, *point) for point in zip(fpr[1:], tpr[1:])} <= exact_points
        assert aucs == pytest.approx([np.trapezoid(tpr, fpr)] * len(aucs))
        assert aucs[0] == pytest.approx(
            exact_aucs["current", classifier], abs=1 / steps
        )
