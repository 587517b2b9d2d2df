"""Apply, evaluate and explain the models in a data directory's catalog."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.forum import Forum
from threadtone.operators import diagnostics, evaluation, ngrams
from threadtone.operators.pairing import labeled_examples, prepare_stories
from threadtone.operators.scoring import PREDICTION_COLUMNS, score_texts
from threadtone.plans.scratch import materialize


def _get_labeled_examples(forum: Forum) -> DataFrame:
    return labeled_examples(forum.comments, forum.labels)


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probabilities and flags for every eligible comment, materialized as Parquet."""
    return materialize(Forum(spark, data_dir).scored().rows(), "scored-comments")


def score_story_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probabilities and flags for every story title."""
    forum = Forum(spark, data_dir)
    predictions = score_texts(
        prepare_stories(forum.stories), forum.model(), text="post_title"
    )
    return predictions.select("submission_id", *PREDICTION_COLUMNS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of every saved classifier against the manual labels."""
    forum = Forum(spark, data_dir)
    return evaluation.roc_auc(_get_labeled_examples(forum), forum.models())


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each current classifier's ROC curve with up to about 1,000 points."""
    forum = Forum(spark, data_dir)
    return evaluation.roc_curve(_get_labeled_examples(forum), forum.model())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each threshold to validate the configured thresholds."""
    forum = Forum(spark, data_dir)
    return evaluation.threshold_sweep(_get_labeled_examples(forum), forum.model())


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model's predicted probabilities with the observed label rates."""
    forum = Forum(spark, data_dir)
    return evaluation.calibration(_get_labeled_examples(forum), forum.model())


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per month whose prediction differs between the previous and current models."""
    forum = Forum(spark, data_dir)
    return diagnostics.compare_models(
        forum.comments, forum.stories, forum.model("previous"), forum.model("current")
    )


def explain_flagged_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top contributing term for each flagged comment."""
    forum = Forum(spark, data_dir)
    return diagnostics.explain_flags(forum.comments, forum.stories, forum.model())


def top_driver_terms_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 contributing terms for positive and for negative sentiment."""
    forum = Forum(spark, data_dir)
    return diagnostics.top_terms_by_week(forum.comments, forum.stories, forum.model())


def vocabulary_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's monthly vocabulary coverage to indicate when to retrain."""
    forum = Forum(spark, data_dir)
    vocabulary = forum.read("saved_weights").where("model_name = 'current'")
    return ngrams.coverage_by_month(forum.comments, vocabulary)


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams and trigrams in positive and negative comments."""
    forum = Forum(spark, data_dir)
    return ngrams.frequent_phrases(forum.comments, forum.stories, forum.model())


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of both probabilities for comparison with the thresholds."""
    return diagnostics.probability_quantiles(Forum(spark, data_dir).scored())
