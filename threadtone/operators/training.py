"""Train the positive and negative classifiers with MLlib's logistic regression.

The corpus is scanned once to extract the labelled comments. Their count vectors are cached, and all
cross-validation fits run concurrently on that cache. If collecting their gradients would overload
the driver, fold fits and refits are delegated to :mod:`threadtone.operators.fold_fits`.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from threadtone.functions.text import feature_terms
from threadtone.model import (
    CLASSIFIERS,
    NEGATIVE_THRESHOLD,
    POSITIVE_THRESHOLD,
    SentimentModel,
)
from threadtone.operators.fold_fits import FoldFit, fit_batched
from threadtone.operators.pairing import MAIN_TARGET, class_label, labeled_examples
from threadtone.operators.sampling import FOLDS, assign_fold
from threadtone.operators.vocabulary import (
    MAX_TERMS,
    MIN_EXAMPLES,
    Vectorizer,
    fit_vocabulary,
)
from threadtone.plans.concurrency import map_concurrently
from threadtone.plans.scratch import truncate_lineage, materialize
from threadtone.plans.sizing import repartition_if_small, solver_partitions
from threadtone.schemas import WEIGHTS_SCHEMA

# Fold number of the test split. Holding it out means fitting on the full training split.
TEST_HALF = -1
# Cross-validate with MLlib if the driver collects at most this many gradient entries across folds.
MAX_COLLECTED_ENTRIES = 4 << 20


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. ``penalties`` is the grid of L2 strengths, on standardised features."""

    penalties: Sequence[float] = (1.0,)
    folds: int = FOLDS
    max_iterations: int = 10
    min_examples: int = MIN_EXAMPLES
    max_terms: int = MAX_TERMS
    pos_threshold: float = POSITIVE_THRESHOLD
    neg_threshold: float = NEGATIVE_THRESHOLD


class ClassifierTask(NamedTuple):
    """A classifier to train. Its name and seed determine the train/test split and the folds."""

    classifier: str
    target: str = MAIN_TARGET
    seed: int = 0

    @property
    def label_column(self) -> str:
        """The name of this task's binary label column in a :class:`TrainingSet`."""
        return f"{self.target}_{self.classifier}"

    @property
    def fold_column(self) -> str:
        """The name of this task's fold column in a :class:`TrainingSet`."""
        return f"fold_{self.classifier}_{self.seed}"


def build_classifier_tasks(
    target: str = MAIN_TARGET, seed: int = 0
) -> list[ClassifierTask]:
    """Return the positive and negative classifier tasks for one model."""
    return [ClassifierTask(classifier, target, seed) for classifier in CLASSIFIERS]


class Trial(NamedTuple):
    """A fit on the training split excluding fold ``held_out``, to be evaluated on that fold."""

    task: ClassifierTask
    penalty: float
    held_out: int = TEST_HALF
    features: str = "features"


class TrialResult(NamedTuple):
    """The fitted model and metrics of a trial.

    ``regression`` is ``None`` if there was no training data or a fold's coefficients were not
    collected from the executors. ``auc`` is ``None`` if the held-out examples lack a class.
    """

    trial: Trial
    regression: LogisticRegressionModel | None
    n_fitted: int
    n_evaluated: int
    auc: float | None


class GridSearchResult(NamedTuple):
    """A task's per-fold results for every penalty, and the refit with the best penalty."""

    fold_fits: dict[float, list[TrialResult]]
    refit: TrialResult


def mean_auc(results: Sequence[TrialResult]) -> float | None:
    """Return the mean of the defined AUCs, or ``None`` if there are none."""
    aucs = [result.auc for result in results if result.auc is not None]
    return fmean(aucs) if aucs else None


def build_regression_model(
    name: str, weights: Sequence[float], intercept: float
) -> LogisticRegressionModel:
    """Build an MLlib logistic regression model from the given coefficients."""
    # MLlib has no public API for constructing a model from known coefficients.
    java_model = LogisticRegressionModel._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        name,
        DenseVector(weights),
        float(intercept),
    )
    return LogisticRegressionModel(java_model)


def materialize_examples(
    comments: DataFrame, labels: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Materialize the labelled examples to a scratch table to avoid rescanning the corpus."""
    # Rebalance to avoid writing one small file per input split of the corpus.
    return materialize(
        labeled_examples(comments, labels, keep).hint("rebalance"), "examples"
    )


def fit_vectorizer(
    examples: DataFrame,
    settings: TrainingSettings,
    terms: Callable[[Column], Column] = feature_terms,
) -> Vectorizer:
    """Fit a vectorizer on all examples, before any split and without using the labels."""
    vocabulary = fit_vocabulary(
        repartition_if_small(examples),
        terms(col("body")),
        settings.min_examples,
        settings.max_terms,
    )
    return Vectorizer(vocabulary)


class TrainingSet:
    """Feature vectors with each task's label and fold columns, cached inside a ``with`` block."""

    def __init__(
        self,
        vectors: DataFrame,
        vocabulary: Sequence[str],
        tasks: Sequence[ClassifierTask],
        settings: TrainingSettings,
        num_partitions: int,
        features: Sequence[str] = ("features",),
    ):
        self.spark = vectors.sparkSession
        self.vocabulary = vocabulary
        self.tasks = tasks
        self.settings = settings
        self.partitions = num_partitions
        columns = {}
        for task in tasks:
            fold = assign_fold(col("id"), task.classifier, settings.folds, task.seed)
            columns[task.fold_column] = coalesce(fold, lit(TEST_HALF))
            columns[task.label_column] = class_label(task.classifier, task.target)
        df = vectors.withColumns(columns).select("copies", *columns, *features)
        self.rows = df.repartition(num_partitions)
        self._census: list[Row] = []

    @classmethod
    def from_examples(
        cls,
        examples: DataFrame,
        tasks: Sequence[ClassifierTask],
        settings: TrainingSettings,
        terms: Callable[[Column], Column] = feature_terms,
    ) -> "TrainingSet":
        """Fit a vocabulary on the output of :func:`materialize_examples` and vectorize each row."""
        vectorizer = fit_vectorizer(examples, settings, terms)
        vectors = vectorizer.with_features(
            repartition_if_small(examples), terms(col("body"))
        )
        return cls(
            vectors, vectorizer.terms, tasks, settings, solver_partitions(examples)
        )

    def __enter__(self) -> "TrainingSet":
        task_structs = (
            struct(
                lit(task_index).alias("task"),
                col(task.fold_column).alias("fold"),
                col(task.label_column).alias("label"),
            )
            for task_index, task in enumerate(self.tasks)
        )
        # Truncate the lineage first, since every solver iteration serializes it with its tasks.
        self.rows = truncate_lineage(self.rows).persist()
        self._census = (
            self.rows.select("copies", inline(array(*task_structs)))
            .groupBy("task", "fold", "label")
            .agg(
                F.sum("copies").alias("copies"),
                F.sum(F.pow("copies", 2)).alias("squares"),
            )
            .collect()
        )
        return self

    def __exit__(self, *exc_info) -> None:
        self.rows.unpersist()

    def count(
        self,
        task: ClassifierTask,
        folds: Sequence[int] | None = None,
        labels: Sequence[int] = (0, 1),
    ) -> int:
        """Count the examples with one of ``labels`` in ``folds`` (train and test by default)."""
        return sum(
            row.copies for row in self._cells(task, folds) if row.label in labels
        )

    def has_both_classes(
        self, task: ClassifierTask, folds: Sequence[int] | None = None
    ) -> bool:
        """Return whether ``folds`` contain at least one example of each class."""
        return all(self.count(task, folds, [label]) for label in (0, 1))

    def fit(
        self,
        task: ClassifierTask,
        folds: Sequence[int] | None,
        penalty: float,
        **params,
    ) -> LogisticRegressionModel:
        """Fit on ``folds``, or all examples if ``None``, passing ``params`` to the estimator."""
        train_df = (
            self.rows
            if folds is None
            else self.rows.where(col(task.fold_column).isin(folds))
        )
        return LogisticRegression(
            labelCol=task.label_column,
            weightCol="copies",
            family="binomial",
            regParam=self._rescaled(task, folds, penalty),
            **params,
        ).fit(train_df)

    def run(self, trials: Sequence[Trial]) -> list[TrialResult]:
        """Fit and evaluate all trials concurrently."""
        return map_concurrently(self.spark, self._run, trials)

    def cross_validate(self) -> dict[ClassifierTask, GridSearchResult]:
        """Select each task's penalty by mean fold AUC, then refit on the full training split.

        Ties go to the stronger penalty. The test split is not used for model selection.
        """
        penalties = self.settings.penalties
        folds = range(self.settings.folds)
        # With a single penalty there is nothing to select, so the refit can run with the folds.
        early_refits = [
            Trial(task, penalties[0]) for task in self.tasks if len(penalties) == 1
        ]
        trials = [
            Trial(t, p, fold) for fold in folds for t in self.tasks for p in penalties
        ]
        gradient_entries = (
            len(self.vocabulary) * self.settings.max_iterations * len(trials)
        )
        run_trials = (
            self.run
            if gradient_entries <= MAX_COLLECTED_ENTRIES
            else self._run_on_executors
        )
        results = {result.trial: result for result in run_trials(early_refits + trials)}

        def get_fold_results(task: ClassifierTask) -> dict[float, list[TrialResult]]:
            return {
                p: [results[Trial(task, p, fold)] for fold in folds] for p in penalties
            }

        refits = [
            Trial(task, _best_penalty(get_fold_results(task))) for task in self.tasks
        ]
        pending = [trial for trial in refits if trial not in results]
        results.update(zip(pending, run_trials(pending)))
        return {
            trial.task: GridSearchResult(get_fold_results(trial.task), results[trial])
            for trial in refits
        }

    def build_model(
        self, name: str, positive: GridSearchResult, negative: GridSearchResult
    ) -> SentimentModel:
        """Build a model from the vocabulary, the two refitted classifiers and their metrics."""
        vocab_size = len(self.vocabulary)
        pos_weights, pos_intercept = _coefficients(positive.refit, vocab_size)
        neg_weights, neg_intercept = _coefficients(negative.refit, vocab_size)
        weights = pa.table(
            [pa.array(self.vocabulary, pa.string()), pos_weights, neg_weights],
            names=WEIGHTS_SCHEMA.names,
        )
        return SentimentModel(
            name,
            self.spark.createDataFrame(weights, WEIGHTS_SCHEMA),
            pos_intercept,
            neg_intercept,
            self.settings.pos_threshold,
            self.settings.neg_threshold,
            metrics={
                "n_examples": self.count(positive.refit.trial.task),
                "positive": _summarize_metrics(positive),
                "negative": _summarize_metrics(negative),
            },
        )

    def _cells(self, task: ClassifierTask, folds: Sequence[int] | None) -> list[Row]:
        task_counts = (row for row in self._census if self.tasks[row.task] == task)
        return [row for row in task_counts if folds is None or row.fold in folds]

    def _divisor(self, task: ClassifierTask, folds: Sequence[int] | None) -> float:
        """Return the denominator that MLlib's weighted variance uses in place of ``n - 1``."""
        n_examples = self.count(task, folds)
        return (
            n_examples
            - sum(row.squares for row in self._cells(task, folds)) / n_examples
        )

    def _rescaled(
        self, task: ClassifierTask, folds: Sequence[int] | None, penalty: float
    ) -> float:
        """Rescale the penalty for MLlib's weighted variance, to match a fit on repeated rows."""
        return max(
            penalty * self._divisor(task, folds) / max(self.count(task, folds) - 1, 1),
            0.0,
        )

    def _learnt(self, trial: Trial) -> list[int]:
        return [fold for fold in range(self.settings.folds) if fold != trial.held_out]

    def _unfitted(self, trial: Trial) -> TrialResult:
        """Return the baseline result for a trial with no model, where all examples score equally."""
        task, held_out = trial.task, [trial.held_out]
        split_sizes = self.count(task, self._learnt(trial)), self.count(task, held_out)
        return TrialResult(
            trial,
            None,
            *split_sizes,
            auc=0.5 if self.has_both_classes(task, held_out) else None,
        )

    def _fold_fit(self, trial: Trial) -> FoldFit:
        task = trial.task
        train_folds = self._learnt(trial)
        return FoldFit(
            task.label_column,
            task.fold_column,
            trial.held_out,
            self._rescaled(task, train_folds, trial.penalty),
            n_examples=self.count(task, train_folds),
            n_ones=self.count(task, train_folds, [1]),
            divisor=self._divisor(task, train_folds),
        )

    def _run_on_executors(self, trials: Sequence[Trial]) -> list[TrialResult]:
        """Run trials like :meth:`run`, without collecting gradients or per-fold coefficients."""
        eligible_trials = [
            trial
            for trial in dict.fromkeys(trials)
            if self.has_both_classes(trial.task, self._learnt(trial))
            and (
                trial.held_out == TEST_HALF
                or self.has_both_classes(trial.task, [trial.held_out])
            )
        ]
        vocab_size = len(self.vocabulary)
        max_iterations = self.settings.max_iterations
        fit_specs = [self._fold_fit(trial) for trial in eligible_trials]
        aucs, solutions = fit_batched(
            self.rows, fit_specs, vocab_size, max_iterations, self.partitions
        )

        def build_result(trial: Trial) -> TrialResult:
            result = self._unfitted(trial)
            is_refit = trial.held_out == TEST_HALF
            if trial not in eligible_trials:
                # MLlib handles single-class training data without running any iterations.
                return self._run(trial) if is_refit else result
            if not is_refit:
                return result._replace(auc=aucs[eligible_trials.index(trial)])
            solution = solutions[eligible_trials.index(trial)]
            regression = build_regression_model(
                trial.task.label_column, solution[:-1], solution[-1]
            )
            return self._measured(result._replace(regression=regression))

        return map_concurrently(self.spark, build_result, trials)

    def _run(self, trial: Trial) -> TrialResult:
        result = self._unfitted(trial)
        if result.n_fitted == 0:
            return result
        params = {
            "featuresCol": trial.features,
            "maxIter": self.settings.max_iterations,
        }
        regression = self.fit(trial.task, self._learnt(trial), trial.penalty, **params)
        return self._measured(result._replace(regression=regression))

    def _measured(self, fit: TrialResult) -> TrialResult:
        """Return ``fit`` with its AUC computed, if training and held-out data have both classes."""
        task = fit.trial.task
        held_out = [fit.trial.held_out]
        regression = fit.regression
        if fit.auc is None or not self.has_both_classes(task, self._learnt(fit.trial)):
            return fit
        # Clear the training summary: it references the session, which is not always serializable.
        regression._java_obj.setSummary(
            getattr(self.spark._jvm, "scala.Option").empty()
        )
        evaluator = BinaryClassificationEvaluator(
            labelCol=task.label_column, weightCol="copies", numBins=0
        )
        predictions = regression.transform(
            self.rows.where(col(task.fold_column).isin(held_out))
        )
        return fit._replace(auc=evaluator.evaluate(predictions))


def train_models(
    examples: DataFrame,
    targets: Sequence[str] = (MAIN_TARGET,),
    settings: TrainingSettings = TrainingSettings(),
) -> list[SentimentModel]:
    """Train one cross-validated model per label column, named after it, on a shared vocabulary."""
    tasks = [task for target in targets for task in build_classifier_tasks(target)]
    with TrainingSet.from_examples(examples, tasks, settings) as training_set:
        search_results = training_set.cross_validate()
        return [
            training_set.build_model(
                target,
                *(search_results[task] for task in build_classifier_tasks(target)),
            )
            for target in targets
        ]


def _best_penalty(fold_results: dict[float, list[TrialResult]]) -> float:
    def ranking_key(penalty: float) -> tuple[float, float]:
        auc = mean_auc(fold_results[penalty])
        return -math.inf if auc is None else auc, penalty

    return max(fold_results, key=ranking_key)


def _coefficients(fit: TrialResult, size: int) -> tuple[np.ndarray, float]:
    """Return the weights and intercept. A classifier with no training data always predicts 0."""
    if fit.regression is None:
        return np.zeros(size), -math.inf
    return fit.regression.coefficients.toArray()[:size], fit.regression.intercept


def _summarize_metrics(search_result: GridSearchResult) -> dict:
    return {
        "penalty": search_result.refit.trial.penalty,
        "test_auc": search_result.refit.auc,
        "cross_validation": [
            {
                "penalty": penalty,
                "mean_auc": mean_auc(results),
                "fold_aucs": [r.auc for r in results],
            }
            for penalty, results in search_result.fold_fits.items()
        ],
    }
