"""Sentiment trends over time.

The window functions run over daily aggregates, so their partition size is bounded by the number
of days and does not grow with the number of comments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    grouping_id,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from threadtone.functions.dates import is_valid_epoch, utc_day, utc_month
from threadtone.model import explode_by_classifier
from threadtone.operators.reports import has_state
from threadtone.operators.scoring import COUNT_COLUMNS, ScoredCorpus, shares, sum_counts


def shares_by_state_and_month(corpus: ScoredCorpus) -> DataFrame:
    """Compute sentiment shares by state and month, with subtotals for each and a grand total."""
    level = get(
        lit(["state_month", "state", "month", "all"]), grouping_id().cast("int")
    )
    return (
        corpus.tally("state", utc_month(col("created_time")).alias("month"))
        .cube("state", "month")
        .agg(level.alias("level"), *sum_counts())
        .select("level", "state", "month", *shares())
    )


def rolling_shares_by_state(corpus: ScoredCorpus, days: int = 7) -> DataFrame:
    """Compute rolling shares over ``days`` calendar days for each state and date with comments."""
    created_time = col("created_time")
    daily_counts = (
        corpus.where(has_state() & is_valid_epoch(created_time))
        .tally("state", utc_day(created_time).alias("date"))
        .groupBy("state", "date")
        .agg(*sum_counts())
    )
    rolling_window = (
        Window.partitionBy("state").orderBy(unix_date("date")).rangeBetween(1 - days, 0)
    )
    return daily_counts.select(
        "state",
        "date",
        count("*").over(rolling_window).cast("int").alias("n_days"),
        *(F.sum(name).over(rolling_window).alias(name) for name in COUNT_COLUMNS),
    ).select("state", "date", "n_days", *shares())


def detect_daily_spikes(
    corpus: ScoredCorpus, baseline_days: int = 28, z_threshold: float = 3.0
) -> DataFrame:
    """Flag daily shares by z-score against a trailing baseline, with each day's top submission."""
    created_time = col("created_time")
    n_comments = col("n_comments")
    n_flagged = col("n_flagged")

    def get_top_submission(count_col: str) -> Column:
        sort_key = when(col(count_col) > 0, struct(-col(count_col), "submission_id"))
        return F.min(sort_key)["submission_id"].alias(f"{count_col}_leader")

    daily_counts = (
        corpus.where(is_valid_epoch(created_time))
        .tally(utc_day(created_time).alias("date"))
        .groupBy("date")
        .agg(
            *sum_counts(),
            get_top_submission("n_positive"),
            get_top_submission("n_negative"),
        )
        .select(
            "date",
            n_comments,
            explode_by_classifier(
                n_flagged=("n_positive", "n_negative"),
                top_submission_id=("n_positive_leader", "n_negative_leader"),
            ),
        )
    )
    baseline_window = (
        Window.partitionBy("classifier")
        .orderBy(unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    share = n_flagged / n_comments
    baseline = col("baseline")
    z_score = try_divide(share - baseline, sqrt(baseline * (1 - baseline) / n_comments))
    return daily_counts.withColumn(
        "baseline",
        F.sum(n_flagged).over(baseline_window)
        / F.sum(n_comments).over(baseline_window),
    ).select(
        "date",
        "classifier",
        n_comments,
        share.alias("share"),
        baseline,
        z_score.alias("z_score"),
        coalesce(F.abs(z_score) > z_threshold, lit(False)).alias("is_spike"),
        "top_submission_id",
    )
