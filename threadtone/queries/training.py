"""Queries that fit vocabularies and classifiers on a data directory's labeled comments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadtone.forum import Forum
from threadtone.model import SentimentModel
from threadtone.operators import experiments, vocabulary
from threadtone.operators.pairing import MAIN_TARGET
from threadtone.operators.training import (
    TrainingSettings,
    materialize_examples,
    train_models,
)
from threadtone.plans.scratch import new_scratch_path
from threadtone.plans.sizing import repartition_if_small
from threadtone.sources.models import load_model, save_model

PENALTY_GRID = (0.01, 0.1, 1.0, 10.0)
PARTY_TARGETS = ("labeldem", "labelgop")


def _load_examples(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    forum = Forum(spark, data_dir)
    return materialize_examples(forum.comments, forum.labels, keep)


def _train_save_load(
    examples: DataFrame,
    targets: Sequence[str],
    settings: TrainingSettings = TrainingSettings(),
) -> list[SentimentModel]:
    spark = examples.sparkSession
    models_dir = new_scratch_path(spark, "models")
    for model in train_models(examples, targets, settings):
        save_model(model, f"{models_dir}/{model.name}")
    return [load_model(spark, f"{models_dir}/{target}") for target in targets]


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms found in at least ten labeled comments, with stable indices."""
    return vocabulary.fit_vocabulary(
        repartition_if_small(_load_examples(spark, data_dir))
    )


def term_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each comment as a sparse vector of raw term counts over the fitted vocabulary."""
    comments = Forum(spark, data_dir).comments
    vectors_df = vocabulary.count_vectors(comments, fit_vocabulary(spark, data_dir))
    return vectors_df.select("id", "vector", "n_nonzero", "n_known")


def term_label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vocabulary term's association with the positive and negative labels."""
    return vocabulary.term_label_association(
        repartition_if_small(_load_examples(spark, data_dir))
    )


def train_classifiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate, fit and save both classifiers, then return the saved model's predictions."""
    examples = _load_examples(spark, data_dir)
    models = _train_save_load(examples, [MAIN_TARGET])
    return experiments.example_predictions(examples, models).drop("target")


def train_party_classifiers(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = PARTY_TARGETS
) -> DataFrame:
    """Train and save a model for each party label, then return the saved models' predictions."""
    examples = _load_examples(spark, data_dir)
    return experiments.example_predictions(
        examples, _train_save_load(examples, targets)
    )


def cross_validate_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's ROC AUC on five folds and on its 50% test split."""
    return experiments.cross_validation_report(_load_examples(spark, data_dir))


def tune_regularization(
    spark: SparkSession, data_dir: str, penalties: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Grid-search regularization strengths with cross-validation and save the best classifiers."""
    settings = TrainingSettings(penalties=penalties)
    (model,) = _train_save_load(
        _load_examples(spark, data_dir), [MAIN_TARGET], settings
    )
    return experiments.penalty_report(model)


def fit_classifiers_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both classifiers to convergence and return each term's odds ratios."""
    return experiments.converged_odds_ratios(_load_examples(spark, data_dir))


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's training loss over ten iterations to check convergence."""
    return experiments.loss_history(_load_examples(spark, data_dir))


def compare_ngram_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether bigrams, trigrams and whole-text terms justify the larger vocabulary."""
    return experiments.compare_term_sets(_load_examples(spark, data_dir))


def compare_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate story score and comment score as additional classifier features."""
    examples = _load_examples(spark, data_dir, keep=["link_id", "score"])
    return experiments.compare_score_sets(examples, Forum(spark, data_dir).stories)


def report_stability_across_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how daily and per-state sentiment vary across models from five random 50% splits."""
    forum = Forum(spark, data_dir)
    return experiments.report_stability(
        _load_examples(spark, data_dir), forum.comments, forum.stories
    )
