"""Backfill the scored-comments table by month, so an interruption loses at most one partition."""

import calendar
import json
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadtone.folders import StoragePath
from threadtone.functions.dates import SECONDS_PER_DAY, is_valid_epoch, utc_month
from threadtone.model import SentimentModel
from threadtone.operators.pairing import count_story_copies, prepare_stories
from threadtone.operators.scoring import (
    SCORED_SCHEMA,
    count_comments_by_link,
    score_subset,
)
from threadtone.plans.literals import create_literal_table
from threadtone.plans.scratch import new_scratch_path
from threadtone.sources.outputs import OutputStore, get_history_folder

MONTH_METADATA_FILE = "_month.json"
# The partition value that Parquet readers interpret as null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Month = date | None


class MonthlyScores:
    """A plain Parquet table of scored comments, with one ``month=`` partition per completed month.

    Each partition is committed together with its metadata file, only after it is fully written.
    """

    SCHEMA = f"{SCORED_SCHEMA}, written_by_run int, month date"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.outputs = OutputStore(self.folder, get_history_folder(self.folder))

    def finished_months(self) -> dict[Month, int]:
        """Map each completed month to its run ID. ``None`` covers comments with no valid date."""
        metadata_files = (
            self.folder / name / MONTH_METADATA_FILE
            for name in self.folder.names("month=*")
        )
        records = (json.loads(file.read_text()) for file in metadata_files)
        return {
            r["month"] and date.fromisoformat(r["month"]): r["run"] for r in records
        }

    def pending_months(
        self,
        comments: DataFrame,
        stories: DataFrame,
        link_counts: DataFrame | None = None,
    ) -> list[Month]:
        """Return the unfinished months that have comments to score, earliest first, ``None`` last.

        If per-``month`` ``link_counts`` are provided, they are used instead of scanning comments.
        """
        months = (
            (_count_monthly_links(comments) if link_counts is None else link_counts)
            .join(count_story_copies(prepare_stories(stories)), "submission_id")
            .select("month")
            .distinct()
            .collect()
        )
        pending = {month for (month,) in months} - self.finished_months().keys()
        return sorted(pending, key=lambda month: month or date.max)

    def read(self) -> DataFrame:
        """Read all completed partitions."""
        if not self.folder.exists():
            return create_literal_table(self.spark, [], self.SCHEMA)
        return self.folder.read_parquet(self.SCHEMA)

    def backfill(
        self,
        comments: DataFrame,
        stories: DataFrame,
        model: SentimentModel,
        max_months: int | None = None,
    ) -> list[Month]:
        """Score the pending months, earliest first, and return the months written by this run.

        ``max_months`` limits the run so that it fits in a maintenance window.
        """
        run_id = max(self.finished_months().values(), default=0) + 1
        link_counts = _materialize_by_month(_count_monthly_links(comments))
        pending = self.pending_months(comments, stories, link_counts)[:max_months]
        for month in pending:
            iso_month = month and month.isoformat()
            month_counts = link_counts.where(
                col("month").eqNullSafe(lit(iso_month).cast("date"))
            )
            scored = score_subset(
                comments.where(_in_month(month)), month_counts, stories, model
            )
            with self.outputs.adding(
                f"month={iso_month or NULL_PARTITION}"
            ) as staging_dir:
                scored.withColumn("written_by_run", lit(run_id)).write.parquet(
                    staging_dir.path
                )
                (staging_dir / MONTH_METADATA_FILE).write_text(
                    json.dumps({"month": iso_month, "run": run_id})
                )
        return pending


def _count_monthly_links(comments: DataFrame) -> DataFrame:
    return count_comments_by_link(
        comments, utc_month(col("created_time")).alias("month")
    )


def _materialize_by_month(link_counts: DataFrame) -> DataFrame:
    """Materialize the counts in one scan of the comments; each month reads only its partition."""
    spark = link_counts.sparkSession
    scratch_dir = StoragePath(spark, new_scratch_path(spark, "link-counts"))
    link_counts.write.parquet(scratch_dir.path, partitionBy="month")
    return scratch_dir.read_parquet(link_counts.schema)


def _in_month(month: Month) -> Column:
    """Build a range predicate for the month, so Parquet filter pushdown can skip row groups."""
    created_utc = col("created_utc")
    if month is None:
        return ~is_valid_epoch(created_utc)
    _, num_days = calendar.monthrange(month.year, month.month)
    month_start = calendar.timegm(month.timetuple())
    return created_utc.between(
        month_start, month_start + num_days * SECONDS_PER_DAY - 1
    )
