"""Compute the depth of each comment in its reply chain."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from threadtone.functions.fields import COMMENT_PREFIX, STORY_PREFIX, strip_prefix
from threadtone.operators.scoring import ScoredCorpus, shares_by
from threadtone.plans.scratch import materialize
from threadtone.plans.skew import lookup_join


def compute_reply_depths(comments: DataFrame) -> DataFrame:
    """Return ``comment_id`` and ``depth`` for every comment whose parent chain reaches a story.

    A comment's parent is the smallest ``parent_id`` among its fetches. Comments in a cycle or
    with a missing ancestor are omitted.

    Uses pointer jumping: an unresolved comment points to an ``ancestor`` at distance ``hops``,
    and each iteration replaces that pointer with the ancestor's own. Once the pointer is null,
    the comment is resolved and ``hops`` is its depth. The distance doubles each time, so depth
    ``d`` takes about ``log2(d)`` iterations, each over fewer rows than the last.
    """
    iterations = [materialize(_initial_parent_links(comments), "reply-links")]
    while _can_progress(iterations[-1]):
        iterations.append(materialize(_jump_pointers(iterations[-1]), "reply-links"))
    resolved = reduce(DataFrame.union, iterations).where(isnull("ancestor"))
    return resolved.select("comment_id", col("hops").cast("int").alias("depth"))


def shares_by_reply_depth(corpus: ScoredCorpus, depths: DataFrame) -> DataFrame:
    """Compute shares per depth from :func:`compute_reply_depths`; missing depths group as null."""
    counts = corpus.weighted("comment_id")
    with_depth = lookup_join(counts, depths, "comment_id", "left", keys=corpus.comments)
    return shares_by(with_depth, "depth")


def _initial_parent_links(comments: DataFrame) -> DataFrame:
    parent = col("parent")
    is_reply = parent.startswith(COMMENT_PREFIX)
    return (
        comments.where(isnotnull("id"))
        .groupBy(col("id").alias("comment_id"))
        .agg(F.min("parent_id").alias("parent"))
        .where(is_reply | parent.startswith(STORY_PREFIX))
        .select(
            "comment_id",
            when(is_reply, strip_prefix(parent)).alias("ancestor"),
            is_reply.cast("bigint").alias("hops"),
            lit(None).cast("string").alias("via"),
            lit(None).cast("bigint").alias("via_hops"),
        )
    )


def _jump_pointers(links: DataFrame) -> DataFrame:
    """Replace each unresolved comment's pointer with its ancestor's pointer.

    A comment resolved in an earlier iteration can still be referenced only if it is the ``via``
    of a newly resolved comment, so the previous iteration's output is the only input needed.
    """
    newly_resolved = links.where(isnull("ancestor") & isnotnull("via"))
    ancestor_links = (
        links.select("comment_id", "ancestor", "hops")
        .union(newly_resolved.select("via", "ancestor", "via_hops").distinct())
        .toDF("via", "ancestor", "via_hops")
    )
    unresolved = links.where(isnotnull("ancestor")).select(
        "comment_id", col("ancestor").alias("via"), "hops"
    )
    joined = lookup_join(unresolved, ancestor_links, "via")
    return joined.withColumn("hops", col("hops") + col("via_hops")).select(
        *links.columns
    )


def _can_progress(links: DataFrame) -> bool:
    """Return whether the last iteration resolved some, but not all, of its comments.

    Depths are contiguous, so once an iteration resolves nothing, the rest can never be resolved.
    """
    n_unresolved, n_links = links.agg(count("ancestor"), count("*")).first()
    return 0 < n_unresolved < n_links
