"""Sentiment reports computed with the current model in a data directory's catalog."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.forum import Forum
from threadtone.operators import breakdowns, evaluation, reports, threads, trends
from threadtone.operators.merge import get_latest_fetches
from threadtone.operators.pairing import labeled_examples
from threadtone.operators.scoring import score_corpus


def sentiment_by_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of positive and negative comments by story."""
    return reports.shares_by_submission(Forum(spark, data_dir).scored())


def sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of positive and negative comments by UTC day."""
    return reports.shares_by_day(Forum(spark, data_dir).scored())


def sentiment_by_local_day(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Compute sentiment shares by calendar day in the given time zone."""
    return reports.shares_by_day(Forum(spark, data_dir).scored(), time_zone)


def sentiment_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment shares for each US state named in author flairs."""
    return reports.shares_by_state(Forum(spark, data_dir).scored())


def sentiment_by_comment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment shares by comment score."""
    return reports.shares_by_comment_score(Forum(spark, data_dir).scored())


def sentiment_by_submission_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment shares by story score."""
    return reports.shares_by_submission_score(Forum(spark, data_dir).scored())


def state_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment shares and their gap for every state on the map, scaled for coloring."""
    forum = Forum(spark, data_dir)
    return reports.compare_states(
        reports.shares_by_state(forum.scored()), forum.read("map_regions")
    )


def state_share_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for state shares to distinguish differences from noise.

    Comments and stories are deduplicated so that each comment counts as one observation.
    """
    forum = Forum(spark, data_dir)
    story_ids = forum.stories.select("id").distinct()
    corpus = score_corpus(get_latest_fetches(forum.comments), story_ids, forum.model())
    return reports.share_intervals(reports.shares_by_state(corpus), "state")


def corrected_sentiment_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each state's sentiment shares for the error rates measured on the manual labels."""
    forum = Forum(spark, data_dir)
    model = forum.model()
    rates = evaluation.error_rates(
        labeled_examples(forum.comments, forum.labels), model
    )
    return evaluation.corrected_shares(
        reports.shares_by_state(forum.scored(model)), "state", rates
    )


def state_sentiment_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state shares with authors weighted equally, so a few accounts cannot dominate."""
    return breakdowns.author_weighted_shares_by_state(Forum(spark, data_dir).scored())


def sentiment_by_state_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment shares by state and month, with subtotals for each and a grand total."""
    return trends.shares_by_state_and_month(Forum(spark, data_dir).scored())


def rolling_state_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's daily sentiment shares over a trailing window of seven calendar days."""
    return trends.rolling_shares_by_state(Forum(spark, data_dir).scored())


def sentiment_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day with the previous four weeks and identify its top contributing story."""
    return trends.detect_daily_spikes(Forum(spark, data_dir).scored())


def top_stories_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stories by positive share and the top ten by negative share."""
    return breakdowns.top_stories(Forum(spark, data_dir).scored())


def score_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of comment and story scores with each sentiment flag."""
    return breakdowns.score_correlation(Forum(spark, data_dir).scored())


def sentiment_by_title_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment shares for each recurring title word, as a proxy for topic."""
    return breakdowns.shares_by_title_word(Forum(spark, data_dir).scored())


def title_vs_comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comment sentiment shares grouped by the sentiment of the story title."""
    forum = Forum(spark, data_dir)
    model = forum.model()
    return breakdowns.shares_by_title_sentiment(forum.scored(model), model)


def filtered_out_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of comments dropped and retained by the quote and sarcasm filters."""
    forum = Forum(spark, data_dir)
    return breakdowns.shares_by_filter_outcome(
        forum.comments, forum.stories, forum.model()
    )


def sentiment_by_reply_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment shares by reply depth."""
    forum = Forum(spark, data_dir)
    return threads.shares_by_reply_depth(
        forum.scored(), threads.compute_reply_depths(forum.comments)
    )
