"""Validate training against a dense Newton solver and by performance on held-out examples."""

import math
from collections import defaultdict
from statistics import fmean, stdev

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Observation
from pyspark.sql.functions import count, lit, split

from tests import brute_force
from tests.builders import comment, make_comments_df, make_keyword_model, make_texts_df
from tests.comparison import assert_rows_equal, fetch_sql_rows
from threadtone.forum import Forum
from threadtone.jobs.exports import export_examples
from threadtone.model import CLASSIFIERS
from threadtone.operators import experiments
from threadtone.operators.reports import build_standard_reports
from threadtone.operators.sampling import assign_splits
from threadtone.operators.scoring import score_texts, score_with_each
from threadtone.operators.training import (
    TrainingSettings,
    materialize_examples,
    train_models,
)
from threadtone.operators.vocabulary import fit_vocabulary
from threadtone.plans.literals import create_literal_table
from threadtone.queries import jobs, jobs_sql, training, training_sql
from threadtone.queries.shared_sql import LABELED_EXAMPLES
from threadtone.schemas import LABELS_SCHEMA

FAST_SETTINGS = TrainingSettings(folds=2)


@pytest.fixture(scope="module")
def odd_examples(spark, odd_forum):
    forum = Forum(spark, odd_forum)
    return materialize_examples(forum.comments, forum.labels)


@pytest.fixture(scope="module")
def every_example(odd_forum) -> list[dict]:
    """Return one example per joined label and comment row, including duplicates."""
    rows = fetch_sql_rows(
        odd_forum, f"SELECT body, positive, negative FROM {LABELED_EXAMPLES}"
    )
    return [dict(zip(["body", *CLASSIFIERS], row)) for row in rows]


@pytest.fixture(scope="module")
def optimum(odd_forum, every_example) -> dict[str, tuple[dict, float, float]]:
    """Return each classifier's optimal weights by term, minimum objective and mean label."""
    terms = [row[0] for row in fetch_sql_rows(odd_forum, training_sql.FIT_VOCABULARY)]
    documents = [
        brute_force.feature_terms(example["body"]) for example in every_example
    ]
    counts = np.array([[*map(doc.count, terms), 1] for doc in documents], float)
    penalty = counts.var(axis=0, ddof=1)
    solutions = {}
    for classifier in CLASSIFIERS:
        labels = np.array([example[classifier] for example in every_example])
        weights = np.zeros(len(penalty))
        for _ in range(30):
            p = 1 / (1 + np.exp(-counts @ weights))
            gradient = counts.T @ (p - labels) / len(labels) + penalty * weights
            hessian = (counts.T * p * (1 - p)) @ counts / len(labels) + np.diag(penalty)
            weights -= np.linalg.solve(hessian, gradient)
        margins = counts @ weights
        objective = (
            np.mean(np.logaddexp(0, margins) - labels * margins)
            + penalty @ weights**2 / 2
        )
        solutions[classifier] = (
            dict(zip([*terms, None], weights)),
            objective,
            labels.mean(),
        )
    return solutions


def make_examples_df(spark, *labeled_texts: tuple[str, str]):
    comments = make_comments_df(
        spark, *(comment(f"c{n}", body) for n, (body, _) in enumerate(labeled_texts))
    )
    labels = [
        (f"c{n}", None, None, label) for n, (_, label) in enumerate(labeled_texts)
    ]
    return materialize_examples(
        comments, create_literal_table(spark, labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_vocabulary_size_limit_breaks_ties_by_term(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    examples = make_texts_df(
        spark, ["z z c b a rare", "z c b a rare once once once", "c b a z"]
    )
    examples = examples.withColumn("copies", lit(1))
    vocabulary = fit_vocabulary(
        examples, split("body", " "), min_examples=2, max_terms=3
    )
    assert_rows_equal(vocabulary, [("z", 0, 3, 4), ("a", 1, 3, 3), ("b", 2, 3, 3)])


def test_converged_fit_matches_newton_solver(spark, odd_forum, optimum):
    actual = {
        r[:2]: r[2]
        for r in training.fit_classifiers_converged(spark, odd_forum).collect()
    }
    expected = {
        (c, term): math.exp(w) for c in CLASSIFIERS for term, w in optimum[c][0].items()
    }
    assert actual == pytest.approx(expected, rel=1e-7)


def test_loss_decreases_from_label_entropy_to_optimum(spark, odd_forum, optimum):
    rows = sorted(training.training_loss_history(spark, odd_forum).collect())
    for classifier, (_, min_loss, rate) in optimum.items():
        history = [row.objective for row in rows if row.classifier == classifier]
        assert len(history) == 11 and history == sorted(history, reverse=True)
        assert history[0] == pytest.approx(
            -rate * math.log(rate) - (1 - rate) * math.log1p(-rate)
        )
        assert min_loss - 1e-12 <= history[-1] <= min_loss * 1.001


def test_saved_classifiers_beat_chance_on_test_split(spark, sample_forum):
    forum = Forum(spark, sample_forum)
    predictions = training.train_classifiers_job(spark, sample_forum)
    splits = assign_splits(materialize_examples(forum.comments, forum.labels))
    assert_rows_equal(
        predictions.groupBy("classifier", "id", "half").count(),
        splits.select("classifier", "id", "half", "n_examples"),
    )
    pairs_by_split = defaultdict(list)
    for row in predictions.collect():
        pairs_by_split[row.classifier, row.half].append((row.label, row.probability))
    for classifier in CLASSIFIERS:
        assert brute_force.auc(pairs_by_split[classifier, "test"]) > 0.65
        labels, probabilities = zip(*pairs_by_split[classifier, "train"])
        assert fmean(probabilities) == pytest.approx(fmean(labels), abs=0.01)


def test_each_party_model_learns_its_target_label(spark, sample_forum):
    test_pairs = defaultdict(list)
    predictions = training.train_party_classifiers(spark, sample_forum)
    for row in predictions.where("half = 'test'").collect():
        test_pairs[row.target, row.classifier].append((row.label, row.probability))
    assert len(test_pairs) == 4
    assert all(brute_force.auc(pairs) > 0.6 for pairs in test_pairs.values())


def test_experiment_aucs_are_within_expected_range(spark, sample_forum):
    def collect_rows(query) -> list:
        return query(spark, sample_forum).collect()

    fold_aucs = defaultdict(list)
    for row in collect_rows(training.cross_validate_classifiers):
        fold_aucs[row.classifier, row.held_out == "test"].append(row.auc)
    best_rows = [
        row for row in collect_rows(training.tune_regularization) if row.is_best
    ]
    comparison_rows = collect_rows(training.compare_ngram_orders) + collect_rows(
        training.compare_score_features
    )
    aucs = [*map(fmean, fold_aucs.values()), *(row.mean_auc for row in best_rows)]
    aucs += [row.test_auc for row in best_rows + comparison_rows]
    assert len(aucs) == 4 + 4 + 8 + 6
    assert 0.65 < min(aucs) and max(aucs) < 0.95


def test_promotes_model_only_when_both_test_aucs_improve(spark, sample_forum):
    rows = jobs.promote_model_job(spark, sample_forum).collect()
    assert [(len(rows),)] == fetch_sql_rows(
        sample_forum, f"SELECT 4 * count(*) FROM {LABELED_EXAMPLES}"
    )
    for incumbent in ("previous", "current"):
        incumbent_rows, auc_improved = [
            row for row in rows if row.incumbent == incumbent
        ], []
        for classifier in CLASSIFIERS:
            test_rows = [
                row
                for row in incumbent_rows
                if (row.classifier, row.half) == (classifier, "test")
            ]
            old_auc = brute_force.auc(
                [(row.label, row.old_margin) for row in test_rows]
            )
            new_auc = brute_force.auc(
                [(row.label, row.new_margin) for row in test_rows]
            )
            assert new_auc > 0.65
            auc_improved.append(new_auc > old_auc)
        served_column = "new_margin" if all(auc_improved) else "old_margin"
        assert all(
            (row.promoted, row.served_margin) == (all(auc_improved), row[served_column])
            for row in incumbent_rows
        )


def test_grid_search_selects_best_penalty_and_reports_final_model_auc(
    spark, odd_examples
):
    spark.range(1).observe(Observation(), count("*")).collect()
    settings = TrainingSettings(penalties=(0.01, 10.0), folds=2)
    (model,) = train_models(odd_examples, settings=settings)
    report = experiments.penalty_report(model).collect()
    predictions = experiments.example_predictions(
        odd_examples, [model], folds=2
    ).collect()
    for classifier in CLASSIFIERS:
        worst, best = sorted(
            (row for row in report if row.classifier == classifier),
            key=lambda row: row.mean_auc,
        )
        assert (worst.is_best, worst.test_auc, best.is_best) == (False, None, True)
        test_pairs = [
            (row.label, row.probability)
            for row in predictions
            if (row.classifier, row.half) == (classifier, "test")
        ]
        assert best.test_auc == pytest.approx(brute_force.auc(test_pairs), abs=1e-3)


def test_folds_partition_training_split(spark, odd_forum, odd_examples):
    sizes = defaultdict(int)
    for row in assign_splits(odd_examples).collect():
        sizes[
            row.classifier, "test" if row.fold is None else f"fold_{row.fold}"
        ] += row.n_examples
    rows = training.cross_validate_classifiers(spark, odd_forum).collect()
    assert {(row.classifier, row.held_out): row.n_evaluated for row in rows} == sizes
    for row in rows:
        n_unused = 0 if row.held_out == "test" else sizes[row.classifier, "test"]
        assert row.n_fitted + row.n_evaluated + n_unused == row.n_examples
        assert 0 <= row.auc <= 1


def test_duplicate_labels_are_aggregated_into_counts(spark):
    ratings = spark.range(25_000).selectExpr(
        "'c1' input_id", "'x' labeldem", "'' labelgop"
    )
    labels = ratings.withColumn("labeldjt", lit("1"))
    examples = materialize_examples(
        make_comments_df(spark, *[comment("c1")] * 3), labels
    )
    assert_rows_equal(examples.select("copies"), [(25_000,)] * 3)
    predictions = experiments.example_predictions(
        examples, [make_keyword_model(spark, "labeldjt")]
    )
    assert predictions.count() == 2 * 3 * 25_000


def test_model_trained_on_single_class_predicts_that_class(spark):
    examples = make_examples_df(spark, *[("good", "1")] * 30)
    (model,) = train_models(
        examples, settings=TrainingSettings(penalties=(0.1, 1.0), folds=2)
    )
    scores = score_texts(make_texts_df(spark, ["anything"]), model).select(
        "p_pos", "p_neg"
    )
    assert_rows_equal(scores, [(1.0, 0.0)])
    assert model.test_aucs == (None, None)
    assert model.metrics["positive"]["penalty"] == 1.0
    assert_rows_equal(experiments.converged_odds_ratios(examples), [])
    assert_rows_equal(experiments.loss_history(examples), [])


def test_empty_vocabulary_fits_intercept_only(spark):
    examples = make_examples_df(spark, ("a", "1"), ("b", "-1"), ("c", "-1"), ("d", "0"))
    expected = [("positive", None, 1 / 3), ("negative", None, 1.0)]
    assert_rows_equal(experiments.converged_odds_ratios(examples), expected)


def test_empty_vocabulary_exports_zero_length_vectors(spark, tmp_path):
    export_examples(make_examples_df(spark, ("a", "1"), ("b", "-1")), str(tmp_path))
    exported_df = spark.read.parquet(str(tmp_path / "examples"))
    assert_rows_equal(
        exported_df,
        [("c0", 1, 0, SparseVector(0, [])), ("c1", 0, 1, SparseVector(0, []))],
    )


def test_model_trained_on_empty_input_flags_nothing(spark):
    (model,) = train_models(make_examples_df(spark), settings=FAST_SETTINGS)
    flags = score_texts(make_texts_df(spark, ["good"]), model).select(
        "is_positive", "is_negative"
    )
    assert_rows_equal(flags, [(0, 0)])


def test_each_term_set_has_its_own_vocabulary(spark, odd_forum, every_example):
    def get_vocabulary_size(extract_terms) -> int:
        documents = [set(extract_terms(example["body"])) for example in every_example]
        return sum(
            sum(term in doc for doc in documents) >= 10
            for term in set().union(*documents)
        )

    def make_ngram_extractor(max_order: int):
        return lambda body: [
            g for n in range(1, max_order + 1) for g in brute_force.ngrams(body, n)
        ]

    sizes = map(
        get_vocabulary_size,
        [
            make_ngram_extractor(1),
            make_ngram_extractor(2),
            make_ngram_extractor(3),
            brute_force.feature_terms,
        ],
    )
    expected = [
        (c, name, n)
        for name, n in zip(experiments.TERM_SETS, sizes)
        for c in CLASSIFIERS
    ]
    assert_rows_equal(
        training.compare_ngram_orders(spark, odd_forum).drop("test_auc"), expected
    )


def test_predictive_score_feature_improves_auc(spark):
    scores = [None, -5, 2**63 - 1, 9] * 20
    comments = make_comments_df(
        spark, *(comment(f"c{n}", score=s) for n, s in enumerate(scores))
    )
    labels = [
        (f"c{n}", None, None, "1" if (s or 0) > 0 else "-1")
        for n, s in enumerate(scores)
    ]
    examples = materialize_examples(
        comments,
        create_literal_table(spark, labels, LABELS_SCHEMA),
        ["link_id", "score"],
    )
    stories = create_literal_table(
        spark, [("s1", 3), ("s1", 3)], "id string, score bigint"
    )
    feature_set_aucs = [
        ("terms", 2, 0.5),
        ("terms_story_score", 3, 0.5),
        ("terms_comment_score", 3, 1.0),
    ]
    expected = [
        (c, name, 160, size, auc)
        for c in CLASSIFIERS
        for name, size, auc in feature_set_aucs
    ]
    assert_rows_equal(experiments.compare_score_sets(examples, stories), expected)


def test_stability_report_matches_five_models_scored_individually(
    spark, sample_forum, monkeypatch
):
    trained_models = []

    def capture_models(df, models):
        trained_models.extend(models)
        return score_with_each(df, models)

    monkeypatch.setattr(experiments, "score_with_each", capture_models)
    rows = training.report_stability_across_splits(spark, sample_forum).collect()
    reports = fetch_sql_rows(sample_forum, jobs_sql.SCORE_AND_REPORT_JOB)
    groups = [row[:3] for row in reports if row[0] in ("day", "state")]
    assert_rows_equal([(r.report, r.group_key, r.n_comments) for r in rows], groups * 2)

    shares = defaultdict(list)
    for model in trained_models:
        for row in build_standard_reports(
            Forum(spark, sample_forum).scored(model)
        ).collect():
            shares[row.report, row.group_key, "positive"].append(row.pos_prob)
            shares[row.report, row.group_key, "negative"].append(row.neg_prob)
    for row in rows:
        group_shares = shares[row[:3]]
        expected = (
            5,
            fmean(group_shares),
            stdev(group_shares),
            min(group_shares),
            max(group_shares),
        )
        assert row[4:] == pytest.approx(expected, abs=1e-9)
    assert any(row.stddev_share > 0 for row in rows)
