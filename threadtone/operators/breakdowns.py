"""Sentiment breakdowns by story, title, author and score."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    sqrt,
    try_divide,
    zeroifnull,
)

from threadtone.functions.fields import is_quote, is_sarcasm, classify_sentiment
from threadtone.functions.text import words
from threadtone.model import CLASSIFIERS, SentimentModel, explode_by_classifier
from threadtone.operators.pairing import prepare_comments, prepare_stories
from threadtone.operators.reports import has_state
from threadtone.operators.scoring import (
    COUNT_COLUMNS,
    ScoredCorpus,
    score_texts,
    shares,
    shares_by,
    sum_counts,
)
from threadtone.plans.literals import create_literal_table
from threadtone.plans.running_totals import with_running_totals

# Placeholder author names that do not identify a user.
ANONYMOUS_AUTHORS = ("", "[deleted]")


def top_stories(
    corpus: ScoredCorpus, top_n: int = 10, min_comments: int = 10
) -> DataFrame:
    """Return each classifier's top stories by share, among those with at least ``min_comments``.

    Spark applies the rank limit in every task before the shuffle.
    """
    rank_window = Window.partitionBy("classifier").orderBy(
        desc("share"), desc("n_comments"), "submission_id"
    )
    return (
        corpus.tally(by_story=["post_title"])
        .groupBy("submission_id")
        .agg(F.max("post_title").alias("title"), *sum_counts())
        .where(col("n_comments") >= min_comments)
        .select("submission_id", "title", *shares())
        .select("*", explode_by_classifier(share=("pos_prob", "neg_prob")))
        .withColumn("story_rank", row_number().over(rank_window))
        .where(col("story_rank") <= top_n)
        .select(
            "classifier", "story_rank", "submission_id", "title", "n_comments", "share"
        )
    )


def shares_by_title_word(corpus: ScoredCorpus, min_stories: int = 3) -> DataFrame:
    """Compute comment sentiment shares for each word found in at least ``min_stories`` titles."""
    word = explode(array_distinct(words(col("post_title")))).alias("word")
    return (
        corpus.tally(by_story=["post_title"])
        .select("submission_id", word, *COUNT_COLUMNS)
        .groupBy("word")
        .agg(count_distinct("submission_id").alias("n_stories"), *sum_counts())
        .where(col("n_stories") >= min_stories)
        .select("word", "n_stories", *shares())
    )


def shares_by_title_sentiment(corpus: ScoredCorpus, model: SentimentModel) -> DataFrame:
    """Compute shares by title sentiment, both pooled over comments and averaged over stories."""
    title_sentiment = coalesce(
        classify_sentiment(col("is_positive"), col("is_negative")), lit("no_title")
    )
    titles = score_texts(corpus.stories, model, "post_title").select(
        "submission_id", title_sentiment.alias("title_verdict")
    )
    return (
        ScoredCorpus(corpus.comments, titles)
        .tally(by_story=["title_verdict"])
        .groupBy("title_verdict")
        .agg(count("*").alias("n_stories"), *sum_counts(), *_mean_shares("story_"))
        .select(
            "title_verdict", "n_stories", *shares(), "story_pos_prob", "story_neg_prob"
        )
    )


def shares_by_filter_outcome(
    comments: DataFrame, stories: DataFrame, model: SentimentModel
) -> DataFrame:
    """Compute shares by quote and sarcasm flag, including the comments that reports filter out."""
    body = col("body")
    scored = score_texts(prepare_comments(comments.where(body.isNotNull())), model)
    counts = ScoredCorpus(scored, prepare_stories(stories)).tally(
        is_quote(body).alias("is_quote"), is_sarcasm(body).alias("is_sarcasm")
    )
    return shares_by(counts, "is_quote", "is_sarcasm")


def author_weighted_shares_by_state(corpus: ScoredCorpus) -> DataFrame:
    """Compute shares by state, weighting named authors equally regardless of comment count."""
    return (
        corpus.where(has_state() & ~col("author").isin(*ANONYMOUS_AUTHORS))
        .weighted("state", "author")
        .groupBy("state", "author")
        .agg(*sum_counts())
        .groupBy("state")
        .agg(
            count("*").alias("n_authors"),
            F.sum("n_comments").alias("n_comments"),
            *_mean_shares(),
            (F.max("n_comments") / F.sum("n_comments")).alias("top_author_share"),
        )
    )


def score_correlation(corpus: ScoredCorpus) -> DataFrame:
    """Compute each flag's Pearson and Spearman correlation with comment score and story score.

    Both are computed exactly from the counts per distinct score.
    """
    score_cols = {"comment": "c_score", "submission": "s_score"}
    score_counts = (
        corpus.tally("c_score", by_story=["s_score"])
        .unpivot(
            COUNT_COLUMNS,
            [col(c).alias(kind) for kind, c in score_cols.items()],
            "score_kind",
            "score",
        )
        .where(isnotnull("score"))
        .groupBy("score_kind", "score")
        .agg(*sum_counts())
        .withColumn("mass", col("score").cast("decimal(19,0)") * col("n_comments"))
    )
    ranked = with_running_totals(
        score_counts, ["score_kind"], asc("score"), ["n_comments", "mass"]
    )
    n_comments = col("n_comments")
    n_total = col("n_comments_total")
    # Centre in decimal arithmetic, as doubles would lose the differences between very large scores.
    score_offset = col("score").cast("decimal(19,0)") * n_total - col("mass_total")
    centred = ranked.select(
        "score_kind",
        n_comments,
        (score_offset.cast("double") / n_total).alias("score"),
        (col("n_comments_before") + (n_comments - n_total) / 2).alias("rank"),
        explode_by_classifier(n_flagged=("n_positive", "n_negative")),
    )
    # Placeholder rows add nothing to the counts, but give every pair a result even without comments.
    placeholders = create_literal_table(
        ranked.sparkSession,
        product(score_cols, CLASSIFIERS),
        "score_kind string, classifier string",
    )
    return (
        centred.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("score_kind", "classifier")
        .agg(
            zeroifnull(F.sum(n_comments)).alias("n_comments"),
            _correlation_with_flag(col("score")).alias("pearson"),
            _correlation_with_flag(col("rank")).alias("spearman"),
        )
    )


def _correlation_with_flag(centred: Column) -> Column:
    n_comments = col("n_comments")
    n_flagged = col("n_flagged")
    flag_sum_squares = (
        F.sum(n_flagged) / F.sum(n_comments) * F.sum(n_comments - n_flagged)
    )
    value_sum_squares = F.sum(n_comments * centred * centred)
    return try_divide(
        F.sum(n_flagged * centred), sqrt(value_sum_squares * flag_sum_squares)
    )


def _mean_shares(prefix: str = "") -> list[Column]:
    return [
        avg(col("n_positive") / col("n_comments")).alias(f"{prefix}pos_prob"),
        avg(col("n_negative") / col("n_comments")).alias(f"{prefix}neg_prob"),
    ]
