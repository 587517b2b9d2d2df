"""Build the five standard reports and the state comparison used for maps.

``pos_prob`` and ``neg_prob`` are the shares of comments flagged positive and negative. A comment
can have both flags or neither, and null keys form their own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    grouping,
    least,
    lit,
    sqrt,
    when,
)
from pyspark.sql.types import DateType, StructField

from threadtone.functions.dates import local_day, utc_day
from threadtone.functions.fields import NOT_STATE
from threadtone.model import explode_by_classifier
from threadtone.operators.scoring import ScoredCorpus, shares, shares_by, sum_counts
from threadtone.schemas import BIGINT, STRING

# The grouping key of each standard report.
REPORT_KEYS = {
    "submission": StructField("submission_id", STRING),
    "day": StructField("date", DateType()),
    "state": StructField("state", STRING),
    "comment_score": StructField("c_score", BIGINT),
    "submission_score": StructField("s_score", BIGINT),
}

# The regions excluded from the maps, and the min and max shares of the colour scale.
UNMAPPED_REGIONS = ("District of Columbia", "Puerto Rico")
COLOUR_RANGE = (0.0, 0.3)


def has_state() -> Column:
    """Return whether a scored comment's flair identifies a state."""
    return col("state") != NOT_STATE


def shares_by_submission(corpus: ScoredCorpus) -> DataFrame:
    """Compute sentiment shares per story."""
    return corpus.tally().select("submission_id", *shares())


def shares_by_day(corpus: ScoredCorpus, time_zone: str | None = None) -> DataFrame:
    """Compute daily sentiment shares in ``time_zone`` or UTC, ignoring the session time zone."""
    created_time = col("created_time")
    day = local_day(created_time, time_zone) if time_zone else utc_day(created_time)
    return shares_by(corpus.tally(day.alias("date")), "date")


def shares_by_state(corpus: ScoredCorpus) -> DataFrame:
    """Compute sentiment shares per author flair state. Comments without one are not scored."""
    return shares_by(corpus.where(has_state()).tally("state"), "state")


def shares_by_comment_score(corpus: ScoredCorpus) -> DataFrame:
    """Compute sentiment shares per exact comment score."""
    return shares_by(corpus.tally("c_score"), "c_score")


def shares_by_submission_score(corpus: ScoredCorpus) -> DataFrame:
    """Compute sentiment shares per exact story score, across all stories with that score."""
    return shares_by(corpus.tally(by_story=["s_score"]), "s_score")


def build_standard_reports(corpus: ScoredCorpus) -> DataFrame:
    """Build all five reports in one pass over the corpus, in the :func:`stack_reports` format."""
    day = utc_day(col("created_time")).alias("date")
    counts = corpus.tally(day, "state", "c_score", by_story=["s_score"])
    return stack_reports(counts, list(REPORT_KEYS))


def stack_reports(
    counts: DataFrame, reports: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts into shares per ``report`` and ``group_key``, the report's key as a string.

    ``within`` lists additional grouping columns applied to every report.
    """
    keys = {report: REPORT_KEYS[report].name for report in reports}
    report = coalesce(*(when(grouping(key) == 0, name) for name, key in keys.items()))
    group_key = coalesce(*(col(key).cast("string") for key in keys.values()))
    return (
        counts.groupingSets(
            [[*within, key] for key in keys.values()], *within, *keys.values()
        )
        .agg(report.alias("report"), *sum_counts())
        .select(*within, "report", group_key.alias("group_key"), *shares())
        .where((col("report") != "state") | (col("group_key") != NOT_STATE))
    )


def share_intervals(report: DataFrame, key: str, z: float = 1.96) -> DataFrame:
    """Compute Wilson score intervals for a report's shares, to show small-sample uncertainty."""
    total, share = col("n_comments"), col("share")
    centre = (total * share + z**2 / 2) / (total + z**2)
    half_width = z * sqrt(total * share * (1 - share) + z**2 / 4) / (total + z**2)
    return report.select(
        key, total, explode_by_classifier(share=("pos_prob", "neg_prob"))
    ).select(
        key,
        "classifier",
        total,
        share,
        greatest(centre - half_width, lit(0.0)).alias("low"),
        least(centre + half_width, lit(1.0)).alias("high"),
    )


def compare_states(
    state_report: DataFrame,
    regions: DataFrame,
    colour_range: tuple[float, float] = COLOUR_RANGE,
    excluded: Sequence[str] = UNMAPPED_REGIONS,
) -> DataFrame:
    """Return each mapped region's shares and their gap, both raw and scaled to ``colour_range``.

    Scaled values are not clamped, and regions without comments get nulls.
    """
    low, high = colour_range
    states = regions.select(col("region_name").alias("state")).distinct()
    scaled = {"pos_scaled": "pos_prob", "neg_scaled": "neg_prob", "gap_scaled": "gap"}
    return (
        states.where(~col("state").isin(*excluded))
        .join(state_report.select("state", "pos_prob", "neg_prob"), "state", "left")
        .withColumn("gap", F.abs(col("pos_prob") - col("neg_prob")))
        .withColumns(
            {name: (col(value) - low) / (high - low) for name, value in scaled.items()}
        )
    )
