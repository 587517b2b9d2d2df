"""Ingest a new crawl: upsert it into the stored tables and update the per-story report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from threadtone.folders import StoragePath
from threadtone.model import SentimentModel
from threadtone.operators.scoring import (
    COUNT_COLUMNS,
    COUNTS_SCHEMA,
    compute_count_deltas,
    sum_counts,
)
from threadtone.plans.concurrency import run_concurrently
from threadtone.plans.literals import create_literal_table
from threadtone.schemas import COMMENTS_SCHEMA, STORIES_SCHEMA
from threadtone.sources.json_dumps import ingest_dump
from threadtone.sources.latest_tables import MONTH_PARTITION_GLOB, LatestTable
from threadtone.sources.models import load_model, save_model
from threadtone.sources.outputs import OutputStore
from threadtone.sources.tables import StoredTable

# The fields that determine a comment's contribution to the per-story report.
SCORED_FIELDS = ("link_id", "body")
STORE_TABLES = {"comments": COMMENTS_SCHEMA, "stories": STORIES_SCHEMA}


def merge_dump(
    table: LatestTable,
    dump_path: str,
    crawl_dir: str,
    tracked_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert a dump into ``table``, and return the inserted or updated rows.

    The dump's valid rows are stored at ``crawl_dir``, with the quarantined rows alongside.
    """
    crawl_table = StoredTable(table.spark, crawl_dir, table.schema)
    return table.merge(
        ingest_dump(dump_path, crawl_table, overwrite=True), tracked_columns
    )


class StoryReportStore:
    """A store of comments, stories, a model and its per-story report, always committed together.

    Sentiment counts are kept for every story key that comments reference, even if the story has
    not been ingested yet. A refresh therefore scores only the comments that a crawl changed: the
    earlier comments of a late-arriving story are already counted. In both tables, only the changed
    month partitions are rewritten.
    """

    REPORT = f"submission_id string, {COUNTS_SCHEMA}, has_story boolean, change string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self._outputs = OutputStore(self.folder)

    def create(
        self, comments: DataFrame, stories: DataFrame, model: SentimentModel
    ) -> None:
        """Store the latest record for each comment and story, and build the report from scratch."""
        with self._outputs.replacing(*STORE_TABLES, "model", "report") as staging_dir:
            run_concurrently(
                self.spark,
                lambda: _open_table(staging_dir, "comments").create(comments),
                lambda: _open_table(staging_dir, "stories").create(stories),
                lambda: save_model(model, (staging_dir / "model").path),
            )
            versions = (
                _open_table(staging_dir, "comments").read().withColumn("sign", lit(1))
            )
            deltas = compute_count_deltas(versions, model)
            new_stories = _open_table(staging_dir, "stories").read()
            empty_report = create_literal_table(self.spark, [], self.REPORT)
            (staging_dir / "report").store(
                _apply_deltas(deltas, new_stories, empty_report)
            )

    def refresh(self, comment_dump: str, story_dump: str) -> DataFrame:
        """Upsert both dumps, update the report incrementally, and return :meth:`changes`."""
        partition_globs = (f"{name}/{MONTH_PARTITION_GLOB}" for name in STORE_TABLES)
        with self._outputs.replacing(
            *partition_globs, "crawl", "report"
        ) as staging_dir:

            def upsert_dump(
                name: str, dump_path: str, tracked_columns: Sequence[str] = ()
            ) -> DataFrame:
                table = _open_table(self.folder, name)
                crawl_table = StoredTable(
                    self.spark, (staging_dir / "crawl" / name).path, table.schema
                )
                return table.write_changed_months(
                    ingest_dump(dump_path, crawl_table),
                    staging_dir / name,
                    tracked_columns,
                )

            comments, stories = run_concurrently(
                self.spark,
                lambda: upsert_dump("comments", comment_dump, SCORED_FIELDS),
                lambda: upsert_dump("stories", story_dump),
            )
            model = load_model(self.spark, (self.folder / "model").path)
            deltas = compute_count_deltas(_to_signed_versions(comments), model)
            (staging_dir / "report").store(
                _apply_deltas(deltas, stories, self._stored_report())
            )
        return self.changes()

    def comments(self) -> DataFrame:
        """Return the latest record for each comment."""
        return _open_table(self._current(), "comments").read()

    def stories(self) -> DataFrame:
        """Return the latest record for each story."""
        return _open_table(self._current(), "stories").read()

    def changes(self) -> DataFrame:
        """Return the report with each story's change type in the last refresh, including deletes."""
        total = col("n_comments")
        return (
            self._stored_report()
            .where(isnotnull("change"))
            .select(
                "submission_id",
                total,
                try_divide("n_positive", total).alias("pos_prob"),
                try_divide("n_negative", total).alias("neg_prob"),
                "change",
            )
        )

    def report(self) -> DataFrame:
        """Return the sentiment proportions for every ingested story that has a scored comment."""
        return self.changes().where(col("change") != "deleted").drop("change")

    def _stored_report(self) -> DataFrame:
        return (self._current() / "report").read_parquet(self.REPORT)

    def _current(self) -> StoragePath:
        self._outputs.finish_replacing()
        return self.folder


def _open_table(store_dir: StoragePath, name: str) -> LatestTable:
    return LatestTable(store_dir.spark, (store_dir / name).path, STORE_TABLES[name])


def _to_signed_versions(changes: DataFrame) -> DataFrame:
    """Explode each changed comment into its new version (``sign`` 1) and old version (-1)."""

    def build_version(prefix: str, sign: int) -> Column:
        fields = (col(prefix + field).alias(field) for field in SCORED_FIELDS)
        return struct(*fields, lit(sign).alias("sign"))

    versions = array(build_version("", 1), build_version("old_", -1))
    return changes.select(inline(versions))


def _apply_deltas(
    deltas: DataFrame, new_stories: DataFrame, old_report: DataFrame
) -> DataFrame:
    """Apply count deltas and new stories to a report in a single aggregation, without a join."""
    is_reported = col("has_story") & (col("n_comments") > 0)
    reported_counts = when(is_reported, struct(*COUNT_COLUMNS))
    previous = old_report.withColumn("before", reported_counts)
    story_flags = new_stories.select(
        col("id").alias("submission_id"), lit(True).alias("has_story")
    )
    return (
        previous.unionByName(deltas, allowMissingColumns=True)
        .unionByName(story_flags, allowMissingColumns=True)
        .groupBy("submission_id")
        .agg(
            *sum_counts(),
            F.max("has_story").alias("has_story"),
            F.max("before").alias("before"),
        )
        .withColumn("change", _change(col("before"), reported_counts))
        .where(col("has_story") | (col("n_comments") > 0))
        .drop("before")
    )


def _change(before: Column, after: Column) -> Column:
    """Return the change type, or null for a story that is in neither report."""
    return (
        when(before == after, "unchanged")
        .when(before != after, "updated")
        .when(after.isNotNull(), "inserted")
        .when(before.isNotNull(), "deleted")
    )
