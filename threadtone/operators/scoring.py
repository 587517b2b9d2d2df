"""Score texts with sentiment models and aggregate the predictions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline_outer,
    lit,
    struct,
    zeroifnull,
)

from threadtone.functions.fields import binarize, is_eligible, sigmoid, strip_prefix
from threadtone.model import SentimentModel
from threadtone.operators.lookup import TermLookup
from threadtone.operators.pairing import (
    prepare_comments,
    named_stories,
    count_story_copies,
    prepare_stories,
    select_story_keys,
)
from threadtone.plans.scratch import materialize
from threadtone.plans.sizing import fits_broadcast
from threadtone.plans.skew import balanced_join, lookup_join

# Every report is derived from these three additive counts.
COUNT_COLUMNS = ("n_comments", "n_positive", "n_negative")
COUNTS_SCHEMA = "n_comments bigint, n_positive bigint, n_negative bigint"

PREDICTION_COLUMNS = ("p_pos", "p_neg", "is_positive", "is_negative")
SCORED_COLUMNS = (
    "comment_id",
    "submission_id",
    "created_time",
    "state",
    "c_score",
    "s_score",
    *PREDICTION_COLUMNS,
)
SCORED_SCHEMA = (
    "comment_id string, submission_id string, created_time bigint, state string, c_score bigint, "
    "s_score bigint, p_pos double, p_neg double, is_positive int, is_negative int"
)


def score_texts(df: DataFrame, model: SentimentModel, text: str = "body") -> DataFrame:
    """Add ``pos_margin``, ``neg_margin`` and :data:`PREDICTION_COLUMNS`, all null for null text."""
    with_sums = model.lookup.with_sums(df, text, "_sums")
    scores = _build_score_columns(
        model, col("_sums.pos_weight"), col("_sums.neg_weight")
    )
    return with_sums.select(*df.columns, *scores)


def score_with_each(
    df: DataFrame, models: Sequence[SentimentModel], text: str = "body"
) -> DataFrame:
    """Add a ``scores`` array with each model's ``model_name`` and :func:`score_texts` columns.

    The vocabularies are merged into one wide table, so each text is tokenised and looked up once.
    """
    renamed = (
        model.weights.withColumnsRenamed(
            {"pos_weight": f"pos_{i}", "neg_weight": f"neg_{i}"}
        )
        for i, model in enumerate(models)
    )
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), renamed)
    weights = unioned.groupBy("term").agg(
        *(
            zeroifnull(F.max(name)).alias(name)
            for name in unioned.columns
            if name != "term"
        )
    )
    scores = (
        struct(
            lit(model.name).alias("model_name"),
            *_build_score_columns(model, col(f"_sums.pos_{i}"), col(f"_sums.neg_{i}")),
        )
        for i, model in enumerate(models)
    )
    with_sums = TermLookup(weights).with_sums(df, text, "_sums")
    return with_sums.select(*df.columns, array(*scores).alias("scores"))


def explode_model_scores() -> Column:
    """Explode :func:`score_with_each` output into one row per model; for use in ``select``."""
    # With plain inline, Spark infers a non-empty filter and repeats the scoring to evaluate it.
    return inline_outer("scores")


def _build_score_columns(
    model: SentimentModel, pos_sum: Column, neg_sum: Column
) -> list[Column]:
    pos_margin = pos_sum + model.pos_intercept
    neg_margin = neg_sum + model.neg_intercept
    p_pos = sigmoid(pos_margin)
    p_neg = sigmoid(neg_margin)
    return [
        pos_margin.alias("pos_margin"),
        neg_margin.alias("neg_margin"),
        p_pos.alias("p_pos"),
        p_neg.alias("p_neg"),
        binarize(p_pos, model.pos_threshold).alias("is_positive"),
        binarize(p_neg, model.neg_threshold).alias("is_negative"),
    ]


def filter_eligible_comments(comments: DataFrame) -> DataFrame:
    """Drop comments with no body, a quote or sarcasm, then apply :func:`prepare_comments`."""
    return prepare_comments(comments.where(is_eligible(col("body"))))


def count_comments_by_link(comments: DataFrame, *by: Column) -> DataFrame:
    """Count eligible comments per ``link_id`` and ``by`` columns, and add the story key."""
    counts = filter_eligible_comments(comments).groupBy("link_id", *by).count()
    return counts.withColumn("submission_id", strip_prefix(col("link_id")))


def count_flags() -> list[Column]:
    """Build the aggregates that compute :data:`COUNT_COLUMNS` from scored rows."""
    return [
        count("*").alias("n_comments"),
        F.sum("is_positive").alias("n_positive"),
        F.sum("is_negative").alias("n_negative"),
    ]


def with_weighted_counts(scored: DataFrame, weight_col: str = "copies") -> DataFrame:
    """Add :data:`COUNT_COLUMNS` to scored rows, weighting each row by ``weight_col``."""
    weight = col(weight_col)
    return scored.withColumns(
        {
            "n_comments": weight,
            "n_positive": weight * col("is_positive"),
            "n_negative": weight * col("is_negative"),
        }
    )


def compute_count_deltas(versions: DataFrame, model: SentimentModel) -> DataFrame:
    """Compute each version's delta to its story's counts; a ``sign`` of -1 is a retraction."""
    scored = score_texts(versions.where(is_eligible(col("body"))), model)
    story_key = strip_prefix(col("link_id")).alias("submission_id")
    return with_weighted_counts(scored, "sign").select(story_key, *COUNT_COLUMNS)


def sum_counts() -> list[Column]:
    """Build the aggregates that sum :data:`COUNT_COLUMNS`."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def shares() -> list[Column]:
    """Return ``n_comments`` and the ``pos_prob`` and ``neg_prob`` shares derived from counts."""
    total = col("n_comments")
    return [
        total,
        (col("n_positive") / total).alias("pos_prob"),
        (col("n_negative") / total).alias("neg_prob"),
    ]


def shares_by(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum :data:`COUNT_COLUMNS` by ``keys`` and compute each group's :func:`shares`."""
    return counts.groupBy(*keys).agg(*sum_counts()).select(*keys, *shares())


@dataclass(frozen=True)
class ScoredCorpus:
    """Scored comments and their stories, not yet joined.

    Comments are scored map-side, so their text is never shuffled. Deferring the join lets each
    report pre-aggregate the comments and join far fewer rows. ``links`` holds only the comments'
    story keys, so that hot keys can be detected without reading any text.
    """

    comments: DataFrame
    stories: DataFrame
    links: DataFrame | None = None

    def rows(self, link_counts: DataFrame | None = None) -> DataFrame:
        """Join each comment row to every matching story row and select :data:`SCORED_COLUMNS`.

        Pass ``link_counts`` from :func:`count_comments_by_link` to find hot keys without a rescan.
        """
        comments = self.comments.select(
            *(name for name in SCORED_COLUMNS if name != "s_score")
        )
        stories = self.stories.select("submission_id", "s_score")
        joined = balanced_join(
            comments,
            stories,
            "submission_id",
            left_keys=self.links,
            left_counts=link_counts,
        )
        return joined.select(*SCORED_COLUMNS)

    def tally(self, *by: Column | str, by_story: Sequence[str] = ()) -> DataFrame:
        """Compute :data:`COUNT_COLUMNS` for :meth:`rows` per story, ``by`` and ``by_story``.

        Comments are aggregated before the join, so even a hot story reduces to one row per value
        of ``by``. For keys with unbounded cardinality per story, use :meth:`weighted`.
        """
        counts = self.comments.groupBy("submission_id", *by).agg(*count_flags())
        return counts.join(
            count_story_copies(self.stories, by_story), "submission_id"
        ).withColumns({name: col(name) * col("copies") for name in COUNT_COLUMNS})

    def weighted(self, *columns: Column | str) -> DataFrame:
        """Return ``columns`` and weighted :data:`COUNT_COLUMNS` for each comment with a story."""
        comments = self.comments.select(
            "submission_id", "is_positive", "is_negative", *columns
        )
        stories = count_story_copies(self.stories)
        return with_weighted_counts(
            lookup_join(comments, stories, "submission_id", keys=self.links)
        )

    def where(self, condition: Column) -> "ScoredCorpus":
        """Return a copy of the corpus with its comments filtered by ``condition``."""
        return replace(self, comments=self.comments.where(condition))


def score_corpus(
    comments: DataFrame, stories: DataFrame, model: SentimentModel
) -> ScoredCorpus:
    """Score the eligible comments in a table or micro-batch."""
    scored = score_texts(filter_eligible_comments(comments), model)
    return ScoredCorpus(scored, prepare_stories(stories), select_story_keys(comments))


def score_subset(
    comments: DataFrame,
    link_counts: DataFrame,
    stories: DataFrame,
    model: SentimentModel,
) -> DataFrame:
    """Score a small subset of the corpus and return its :meth:`ScoredCorpus.rows`.

    ``link_counts``, from :func:`count_comments_by_link`, identifies the referenced stories and
    hot keys, so the comments are scanned only for scoring. A large story table is scanned once:
    the referenced rows are materialized, and their actual size determines whether the scored rows
    have to be shuffled.
    """
    referenced_stories = named_stories(link_counts, stories).select("id", "score")
    if not fits_broadcast(stories):
        referenced_stories = materialize(referenced_stories, "named-stories")
    return score_corpus(comments, referenced_stories, model).rows(link_counts)
