"""Corpus preparation and audit queries: joins, filters, samples and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from threadtone.forum import Forum
from threadtone.functions.fields import state_of
from threadtone.operators import audits, pairing, sampling


def labeled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join comments to their manual labels and encode the target label as two binary columns."""
    forum = Forum(spark, data_dir)
    return pairing.attach_labels(forum.comments, forum.labels)


def comments_with_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment to its story's title and score."""
    forum = Forum(spark, data_dir)
    return pairing.attach_stories(forum.comments, forum.stories)


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and unmatched join keys for the label and story joins."""
    forum = Forum(spark, data_dir)
    return audits.audit_keys(forum.comments, forum.stories, forum.labels)


def scoring_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments by day and filter outcome: kept, no story, null body, quote or sarcasm."""
    forum = Forum(spark, data_dir)
    return audits.scoring_funnel(forum.comments, forum.stories)


def flair_to_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author flair with its mapped state and comment count."""
    flair = col("author_flair_text")
    flair_counts = (
        Forum(spark, data_dir)
        .comments.groupBy(flair)
        .agg(count("*").alias("n_comments"))
    )
    return flair_counts.select(flair, state_of(flair).alias("state"), "n_comments")


def sample_comments(
    spark: SparkSession,
    data_dir: str,
    fraction: float = sampling.PREVIEW_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample of the comments for quick runs."""
    return sampling.sample_rows(Forum(spark, data_dir).comments, fraction, seed)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled comment a train/test split and a fold for each classifier."""
    forum = Forum(spark, data_dir)
    return sampling.assign_splits(
        pairing.labeled_examples(forum.comments, forum.labels)
    )


def label_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and joint distribution of the three stance labels."""
    forum = Forum(spark, data_dir)
    return audits.class_balance(pairing.labeled_examples(forum.comments, forum.labels))


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inter-rater agreement on comments with multiple ratings.

    Agreement limits the accuracy that any classifier can achieve.
    """
    return audits.rater_agreement(Forum(spark, data_dir).labels)
