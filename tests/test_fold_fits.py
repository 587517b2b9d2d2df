"""Tests that executor-side fits match MLlib's weights and AUCs. All comment data is synthetic."""

import math
import random
from contextlib import contextmanager

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import expr, lit

from tests.builders import comment, make_comments_df
from threadtone.operators import fold_fits, training
from threadtone.operators.training import (
    TrainingSet,
    TrainingSettings,
    build_classifier_tasks,
    materialize_examples,
)
from threadtone.plans.literals import create_literal_table
from threadtone.plans.scratch import cached
from threadtone.schemas import LABELS_SCHEMA

# Stop before convergence, so the two solvers agree only if they take identical steps.
LOW_ITERATION_SETTINGS = TrainingSettings(folds=2, max_iterations=3, min_examples=3)


def make_labeled_examples(spark, n_comments: int):
    """Build examples with label-correlated words. Every third comment is labeled three times."""
    rng, comments, labels = random.Random(0), [], []
    for n in range(n_comments):
        label = rng.choice([-1, 0, 1])
        words = (
            f"w{int(rng.gauss(20 + 2 * label, 8))}" for _ in range(rng.randrange(12))
        )
        comments.append(comment(f"c{n}", " ".join(["always", *words])))
        labels += [(f"c{n}", None, None, str(label))] * (1 if n % 3 else 3)
    return materialize_examples(
        make_comments_df(spark, *comments),
        create_literal_table(spark, labels, LABELS_SCHEMA),
    )


def compute_fold_aucs(training_set: TrainingSet) -> dict:
    grids = (
        selection.fold_fits for selection in training_set.cross_validate().values()
    )
    return {
        fit.trial: fit.auc for grid in grids for fits in grid.values() for fit in fits
    }


@pytest.mark.parametrize("size", [8, 900])
def test_large_grids_match_mllib_aucs_without_calling_mllib_fit(
    spark, monkeypatch, size
):
    settings = TrainingSettings(penalties=(0.01, 10.0), folds=2, min_examples=3)
    monkeypatch.setattr(training, "solver_partitions", lambda n_entries: 4)
    fit_calls = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, df):
        fit_calls.append(estimator)
        return original_fit(estimator, df)

    with TrainingSet.from_examples(
        make_labeled_examples(spark, size), build_classifier_tasks(), settings
    ) as training_set:
        expected = compute_fold_aucs(training_set)
        monkeypatch.setattr(training, "MAX_COLLECTED_ENTRIES", 0)
        monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
        assert compute_fold_aucs(training_set) == pytest.approx(expected, abs=1e-12)
    assert len(fit_calls) == 0


def compute_refit_results(training_set: TrainingSet) -> list[list]:
    fits = (selection.refit for selection in training_set.cross_validate().values())
    return [
        [*fit[2:], fit.regression.intercept, *fit.regression.coefficients]
        for fit in fits
    ]


def test_multi_target_refits_match_mllib_weights_without_collecting_gradients(
    spark, monkeypatch
):
    labeled_df = make_labeled_examples(spark, 300).withColumn(
        "labeldem", expr("string(-int(labeldjt))")
    )
    tasks = [*build_classifier_tasks(), *build_classifier_tasks("labeldem")]
    monkeypatch.setattr(training, "solver_partitions", lambda n_entries: 8)
    with TrainingSet.from_examples(
        labeled_df, tasks, LOW_ITERATION_SETTINGS
    ) as training_set:
        expected = compute_refit_results(training_set)
        monkeypatch.setattr(training, "MAX_COLLECTED_ENTRIES", 0)
        monkeypatch.setattr(
            LogisticRegression, "fit", lambda *_: pytest.fail("MLlib took steps")
        )
        assert compute_refit_results(training_set) == [
            pytest.approx(fit, abs=1e-10) for fit in expected
        ]


def test_large_single_class_refit_predicts_that_class(spark, monkeypatch):
    labeled_df = make_labeled_examples(spark, 30).withColumn("labeldjt", lit("1"))
    monkeypatch.setattr(training, "MAX_COLLECTED_ENTRIES", 0)
    (model,) = training.train_models(labeled_df, settings=LOW_ITERATION_SETTINGS)
    assert (model.pos_intercept, model.neg_intercept) == (math.inf, -math.inf)
    assert model.test_aucs == (None, None)


@pytest.fixture
def block_bytes(monkeypatch) -> list[int]:
    """Record the size in bytes of each block of examples passed to the solver tasks."""
    sizes = []

    @contextmanager
    def record_block_sizes(df):
        with cached(df) as blocks_df:
            table = blocks_df.toArrow()
            block_ids = table["block"].to_numpy()
            sizes.extend(
                table.filter(block_ids == block_id).nbytes
                for block_id in set(block_ids)
            )
            yield blocks_df

    monkeypatch.setattr(fold_fits, "cached", record_block_sizes)
    return sizes


def test_large_training_set_splits_into_compact_blocks_without_changing_weights(
    spark, monkeypatch, configure, block_bytes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2500")
    labeled_df = make_labeled_examples(spark, 9000)
    with TrainingSet.from_examples(
        labeled_df, build_classifier_tasks(), LOW_ITERATION_SETTINGS
    ) as training_set:
        expected = compute_refit_results(training_set)
        n_entries = sum(
            row.features.numNonzeros() for row in training_set.rows.collect()
        )
        monkeypatch.setattr(training, "MAX_COLLECTED_ENTRIES", 0)
        monkeypatch.setattr(fold_fits, "BLOCK_ENTRIES", n_entries // 5, raising=False)
        monkeypatch.setattr(fold_fits, "EXAMPLES_AT_ONCE", 1000)
        assert compute_refit_results(training_set) == [
            pytest.approx(fit, abs=1e-10) for fit in expected
        ]
    assert len(block_bytes) == 6
    # An unpacked entry takes 12 bytes.
    assert max(block_bytes) < 6 * fold_fits.BLOCK_ENTRIES
