"""Join comments with their manual labels and their stories.

Both are inner equi-joins. Join keys are not unique, so duplicates on either side cause fan-out.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, isnotnull, lit, when

from threadtone.functions.fields import label_class, state_of, strip_prefix
from threadtone.model import CLASSIFIERS
from threadtone.plans.key_filter import prefilter_by_keys, split_by_keys
from threadtone.plans.scratch import materialize
from threadtone.plans.sizing import fits_broadcast
from threadtone.plans.skew import balanced_join, lookup_join

# The stance labels that raters assign, and the one used in reports.
TARGETS = ("labeldem", "labelgop", "labeldjt")
MAIN_TARGET = "labeldjt"


def prepare_comments(comments: DataFrame) -> DataFrame:
    """Rename comment columns to avoid collisions with stories, and add the story key and state."""
    renamed = comments.withColumnsRenamed(
        {
            "id": "comment_id",
            "created_utc": "created_time",
            "author_flair_text": "com_state",
            "score": "c_score",
        }
    )
    return renamed.withColumns(
        {
            "submission_id": strip_prefix(col("link_id")),
            "state": state_of(col("com_state")),
        }
    )


def prepare_stories(stories: DataFrame) -> DataFrame:
    """Rename story columns to avoid collisions with comment columns."""
    return stories.withColumnsRenamed(
        {
            "id": "submission_id",
            "title": "post_title",
            "score": "s_score",
            "created_utc": "story_time",
        }
    )


def count_story_copies(stories: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows from :func:`prepare_stories` per story key and ``by`` columns.

    Weighting a comment by ``copies`` gives the same totals as joining it to every story row.
    """
    return stories.groupBy("submission_id", *by).agg(count("*").alias("copies"))


def select_story_keys(comments: DataFrame) -> DataFrame:
    """Select the ``submission_id`` referenced by each comment row."""
    return comments.select(strip_prefix(col("link_id")).alias("submission_id"))


def named_stories(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """Prefilter stories to those a small set of comments references, allowing false positives."""
    return prefilter_by_keys(stories, select_story_keys(comments).toDF("id"), "id")


def with_story_copies(
    comments: DataFrame, stories: DataFrame, story_keys: DataFrame
) -> DataFrame:
    """Add the story row count ``copies`` to prepared comments, dropping those without a story.

    Use this when the count is needed alongside the text. Most stories have exactly one row, so
    only comments on missing or duplicated stories are joined. ``story_keys``, from
    :func:`select_story_keys`, is used to find those stories without reading any text.
    """
    key = "submission_id"
    story_counts = count_story_copies(prepare_stories(stories))
    if fits_broadcast(story_counts):
        return comments.join(broadcast(story_counts), key)
    referenced = (
        story_keys.distinct().join(story_counts, key, "left").fillna(0, ["copies"])
    )
    missing_or_duplicated = materialize(
        referenced.where(col("copies") != 1), "irregular-stories"
    )
    to_join, rest = split_by_keys(
        comments.where(isnotnull(key)), missing_or_duplicated, key
    )
    return (
        lookup_join(to_join, missing_or_duplicated, key, "left", keys=story_keys)
        .unionByName(rest, allowMissingColumns=True)
        .fillna(1, ["copies"])
        .where(col("copies") > 0)
    )


def attach_stories(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """Join each comment row to every matching story row, adding the story's title and score."""
    columns = [
        "comment_id",
        "submission_id",
        "body",
        "created_time",
        "com_state",
        "c_score",
    ]
    return balanced_join(
        prepare_comments(comments).select(*columns),
        prepare_stories(stories).select("submission_id", "post_title", "s_score"),
        "submission_id",
    ).select(*columns, "post_title", "s_score")


def class_label(classifier: str, target: str = MAIN_TARGET) -> Column:
    """Derive the binary label for the positive or negative classifier from ``target``."""
    target_class = {"positive": 1, "negative": -1}[classifier]
    return (label_class(col(target)) == target_class).cast("int")


def attach_labels(
    comments: DataFrame,
    labels: DataFrame,
    target: str = MAIN_TARGET,
    keep: Sequence[str] = (),
    join: Callable[[DataFrame, DataFrame, str], DataFrame] = balanced_join,
) -> DataFrame:
    """Join each comment row to its ratings, adding ``positive`` and ``negative`` class labels.

    ``keep`` lists the comment columns to retain besides ``id`` and ``body``.
    """
    labels = labels.withColumnRenamed("input_id", "id")
    if not fits_broadcast(labels):
        # Few comments are labelled, so prefilter to avoid shuffling the text of the rest.
        comments, _ = split_by_keys(comments, labels, "id")
    joined = join(comments.select("id", "body", *keep), labels, "id")
    return joined.withColumns({name: class_label(name, target) for name in CLASSIFIERS})


def labeled_examples(
    comments: DataFrame, labels: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return labelled comments with a body; each row represents ``copies`` identical examples.

    Ratings are aggregated by class before the join, so a comment row yields at most 27 rows
    however often it was rated. Quotes and sarcasm are not filtered out.
    """
    classes = (
        label_class(col(target)).cast("string").alias(target) for target in TARGETS
    )
    ratings = labels.groupBy("input_id", *classes).agg(count("*").alias("copies"))
    return attach_labels(comments, ratings, keep=keep, join=lookup_join).where(
        isnotnull("body")
    )


def count_examples(condition: Column | None = None) -> Column:
    """Build an aggregate counting :func:`labeled_examples`, filtered by ``condition`` if given."""
    copies = col("copies")
    return coalesce(
        F.sum(copies if condition is None else when(condition, copies)), lit(0)
    )
