"""Explain a saved model's predictions on the corpus and monitor drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    desc,
    explode,
    expr,
    get,
    inline_outer,
    lit,
    percentile_approx,
    row_number,
    transform,
)

from threadtone.functions.dates import is_valid_epoch, utc_month, utc_week
from threadtone.functions.fields import binarize, sigmoid, classify_sentiment
from threadtone.model import SentimentModel, explode_by_classifier
from threadtone.operators.pairing import (
    count_story_copies,
    prepare_stories,
    select_story_keys,
    with_story_copies,
)
from threadtone.operators.scoring import (
    ScoredCorpus,
    filter_eligible_comments,
    score_with_each,
)
from threadtone.plans.sizing import repartition_if_small
from threadtone.plans.skew import balanced_join

PERCENTS = (10, 25, 50, 75, 90, 99)
# Each setting adds at most 1 / value to a percentile's relative rank error.
SUMMARY_ACCURACY = 2_000
SUMMARY_POINTS = 1_000


def compare_models(
    comments: DataFrame,
    stories: DataFrame,
    previous: SentimentModel,
    current: SentimentModel,
) -> DataFrame:
    """Count comments per month for each pair of previous and current predicted sentiment."""
    sentiment_cols = (
        classify_sentiment(
            col("scores")[i]["is_positive"], col("scores")[i]["is_negative"]
        ).alias(name)
        for i, name in enumerate(["previous_verdict", "current_verdict"])
    )
    n_comments = col("n_comments")
    return (
        score_with_each(filter_eligible_comments(comments), [previous, current])
        .groupBy(
            "submission_id",
            utc_month(col("created_time")).alias("month"),
            *sentiment_cols,
        )
        .count()
        .join(count_story_copies(prepare_stories(stories)), "submission_id")
        .groupBy("month", "previous_verdict", "current_verdict")
        .agg(F.sum(col("count") * col("copies")).alias("n_comments"))
        .withColumn(
            "share", n_comments / F.sum(n_comments).over(Window.partitionBy("month"))
        )
    )


def explain_flags(
    comments: DataFrame, stories: DataFrame, model: SentimentModel
) -> DataFrame:
    """Return the top contributing term for each flag set on each scored row."""

    def term_contributions(weight_field: str) -> Column:
        return transform(
            "matches", lambda match: match["n_occurrences"] * match[weight_field]
        )

    per_classifier = explode_by_classifier(
        parts=(term_contributions("pos_weight"), term_contributions("neg_weight")),
        intercept=(lit(model.pos_intercept), lit(model.neg_intercept)),
        threshold=(lit(model.pos_threshold), lit(model.neg_threshold)),
    )
    margin = aggregate("parts", lit(0.0), lambda acc, x: acc + x) + col("intercept")
    # Matches are sorted by term, so ties go to the term that sorts first.
    top_index = (array_position("parts", array_max("parts")) - 1).cast("int")
    explanations = (
        model.lookup.with_matches(filter_eligible_comments(comments), "body", "matches")
        .select("submission_id", "comment_id", "matches", per_classifier)
        .where(binarize(sigmoid(margin), col("threshold")) == 1)
        .withColumn("cause", get("matches", top_index))
        .select(
            "submission_id",
            "comment_id",
            "classifier",
            "cause.term",
            "cause.n_occurrences",
            array_max("parts").alias("contribution"),
        )
    )
    story_keys = prepare_stories(stories).select("submission_id")
    joined = balanced_join(
        explanations, story_keys, "submission_id", left_keys=select_story_keys(comments)
    )
    return joined.drop("submission_id")


def top_terms_by_week(
    comments: DataFrame, stories: DataFrame, model: SentimentModel, top_n: int = 20
) -> DataFrame:
    """Return the top terms by total log-odds contribution for each week and classifier."""
    created_time = col("created_time")
    valid_comments = filter_eligible_comments(comments).where(
        is_valid_epoch(created_time)
    )
    texts = repartition_if_small(
        valid_comments.select(
            "submission_id", "body", utc_week(created_time).alias("week")
        )
    )
    joined = with_story_copies(texts, stories, select_story_keys(comments))
    occurrences = col("n_occurrences")
    contributions = (occurrences * col("pos_weight"), occurrences * col("neg_weight"))
    rank_window = Window.partitionBy("week", "classifier").orderBy(
        desc("contribution"), "term"
    )
    return (
        model.lookup.with_matches(joined, "body", "matches")
        .select("week", "copies", inline_outer("matches"))
        .groupBy("week", "term", "pos_weight", "neg_weight")
        .agg(F.sum(occurrences * col("copies")).alias("n_occurrences"))
        .select(
            "week",
            "term",
            occurrences,
            explode_by_classifier(contribution=contributions),
        )
        .where(col("contribution") > 0)
        .withColumn("term_rank", row_number().over(rank_window))
        .where(col("term_rank") <= top_n)
        .select("week", "classifier", "term_rank", "term", occurrences, "contribution")
    )


def probability_quantiles(
    corpus: ScoredCorpus, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Approximate monthly percentiles of both probabilities, with a rank error of at most 0.2%.

    ``percentile_approx`` does not support weights, so comments are summarised separately for each
    ``copies`` value, and the evenly spaced quantiles of those summaries are merged by weight.
    """
    midpoints = ", ".join(
        f"{(n + 0.5) / SUMMARY_POINTS}D" for n in range(SUMMARY_POINTS)
    )
    quantile_levels = expr(f"array({midpoints})")
    summaries = (
        corpus.weighted(utc_month(col("created_time")).alias("month"), "p_pos", "p_neg")
        .groupBy("month", "copies")
        .agg(
            F.sum("n_comments").alias("weight"),
            percentile_approx("p_pos", quantile_levels, SUMMARY_ACCURACY).alias(
                "p_pos"
            ),
            percentile_approx("p_neg", quantile_levels, SUMMARY_ACCURACY).alias(
                "p_neg"
            ),
        )
    )
    month_window = Window.partitionBy("month", "classifier")
    total_weight = F.sum("weight").over(month_window)
    cumulative_share = (
        F.sum("weight").over(month_window.orderBy("probability")) / total_weight
    )
    return (
        summaries.select(
            "month", "weight", explode_by_classifier(points=("p_pos", "p_neg"))
        )
        .select("month", "classifier", "weight", explode("points").alias("probability"))
        .withColumns(
            {
                "reached": cumulative_share,
                "n_comments": (total_weight / SUMMARY_POINTS).cast("bigint"),
            }
        )
        .withColumn("percent", explode(lit(list(percents))))
        .where(col("reached") >= col("percent") / 100)
        .groupBy("month", "classifier", "percent", "n_comments")
        .agg(F.min("probability").alias("probability"))
    )
