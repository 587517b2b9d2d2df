"""Streaming sentiment reports that are updated incrementally as comments arrive.

Each job stores its tables and checkpoint under one ``job_dir``. ``start`` takes a stream of
comments, a static stories DataFrame and a model; ``read`` returns the report as of the last batch.
"""

import math
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnotnull,
    lit,
    struct,
    timestamp_seconds,
    try_subtract,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from threadtone.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MAX_EPOCH_SECONDS,
    is_valid_epoch,
    utc_day,
)
from threadtone.model import SentimentModel
from threadtone.operators.pairing import named_stories, count_story_copies
from threadtone.operators.scoring import (
    COUNT_COLUMNS,
    COUNTS_SCHEMA,
    count_flags,
    compute_count_deltas,
    score_corpus,
    shares,
    sum_counts,
)
from threadtone.plans.concurrency import run_concurrently
from threadtone.plans.key_filter import prefilter_by_keys
from threadtone.plans.scratch import cached
from threadtone.schemas import COMMENTS_SCHEMA
from threadtone.streaming.live_tables import AppendOnlyTable, UpsertTable
from threadtone.streaming.runner import start, start_stateful
from threadtone.streaming.versions import track_version_changes


class _StreamingReport(ABC):
    """Base class for jobs that maintain an :class:`UpsertTable` of counts by ``key``."""

    key: str
    key_schema: str

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.job_dir = job_dir
        schema = f"{self.key_schema}, {COUNTS_SCHEMA}"
        self.report = UpsertTable(spark, f"{job_dir}/report", schema, self.key)

    def start(
        self,
        comments: DataFrame,
        stories: DataFrame,
        model: SentimentModel,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that updates the report from the ``comments`` stream."""
        update = partial(self._update, stories=stories, model=model)
        return start(
            comments.writeStream.foreachBatch(update), self.job_dir, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the report as of the last completed batch."""
        return self.report.read().select(self.key, *shares())

    @abstractmethod
    def _update(
        self, batch: DataFrame, batch_id: int, stories: DataFrame, model: SentimentModel
    ) -> None:
        """Apply one batch to the stored report."""

    def _add_counts(self, batch_counts: DataFrame, batch_id: int) -> None:
        """Add a batch's counts to the stored totals. Keys are time buckets, so cardinality is low."""
        updated_counts = (
            batch_counts.select(self.key, *COUNT_COLUMNS, lit(True).alias("is_new"))
            .unionByName(self.report.read(before=batch_id), allowMissingColumns=True)
            .groupBy(self.key)
            .agg(*sum_counts(), F.max("is_new").alias("is_changed"))
            .where("is_changed")
        )
        self.report.upsert(updated_counts.drop("is_changed"), batch_id)


class DailySentiment(_StreamingReport):
    """Sentiment shares per UTC day. Late data updates the stored counts regardless of its age."""

    key, key_schema = "date", "date date"

    def _update(
        self, batch: DataFrame, batch_id: int, stories: DataFrame, model: SentimentModel
    ) -> None:
        corpus = score_corpus(batch, named_stories(batch, stories), model)
        self._add_counts(
            corpus.tally(utc_day(col("created_time")).alias("date")), batch_id
        )


class SlidingSentiment(_StreamingReport):
    """Sentiment shares over sliding windows, for comments fetched within ``max_delay`` of creation.

    Lateness is computed from each row's creation and retrieval times rather than a watermark, and
    each batch adds its counts to the stored windows, so arrival order and batch size never cause
    rows to be dropped.
    """

    key, key_schema = "window_start", "window_start bigint"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        length: int = 6 * SECONDS_PER_HOUR,
        slide: int = SECONDS_PER_HOUR,
        max_delay: int = SECONDS_PER_DAY,
    ):
        super().__init__(spark, job_dir)
        self.length = length
        self.slide = slide
        self.max_delay = max_delay
        self._set_aside = AppendOnlyTable(
            spark, f"{job_dir}/set_aside", COMMENTS_SCHEMA
        )

    def read_set_aside(self) -> DataFrame:
        """Return the comments rejected for late retrieval or invalid timestamps."""
        return self._set_aside.read()

    def _update(
        self, batch: DataFrame, batch_id: int, stories: DataFrame, model: SentimentModel
    ) -> None:
        created_utc = col("created_utc")
        retrieved_on = col("retrieved_on")
        is_on_time = (
            created_utc.between(0, MAX_EPOCH_SECONDS)
            & retrieved_on.between(0, MAX_EPOCH_SECONDS)
            & try_subtract(retrieved_on, created_utc).between(0, self.max_delay)
        )
        valid_rows = batch.where(is_on_time)
        rejected_rows = batch.where(~is_on_time.eqNullSafe(True))
        # Pre-aggregate by time bucket, since all comments in a bucket fall in the same windows.
        event_time = col("created_time")
        time_bucket = timestamp_seconds(
            event_time - event_time % math.gcd(self.length, self.slide)
        ).alias("slot")
        window_counts = (
            score_corpus(valid_rows, named_stories(valid_rows, stories), model)
            .tally(time_bucket)
            .select(
                F.window("slot", f"{self.length} seconds", f"{self.slide} seconds"),
                *COUNT_COLUMNS,
            )
            .withColumn("window_start", unix_seconds("window.start"))
        )
        run_concurrently(
            self.spark,
            lambda: self._add_counts(window_counts, batch_id),
            lambda: self._set_aside.append(rejected_rows, batch_id),
        )


class StoryBursts(_StreamingReport):
    """Sessionize each story's comments, splitting on inactivity longer than ``gap`` seconds.

    Spark's session windows must either drop late rows or emit every session in every batch. Here
    sessions are stored by story and day, and a batch is merged only with sessions on the affected
    days, so an arbitrarily late comment can extend a session or merge two. The few sessions that
    span midnight are merged on read.
    """

    key = "story_day"
    key_schema = (
        "story_day struct<id: string, day: bigint>, first_time bigint, last_time bigint"
    )

    def __init__(
        self, spark: SparkSession, job_dir: str, gap: int = SECONDS_PER_HOUR // 2
    ):
        super().__init__(spark, job_dir)
        self.gap = gap

    def read(self) -> DataFrame:
        """Return all sessions, including open ones, as of the last completed batch."""
        day_start = col("story_day.day") * SECONDS_PER_DAY
        is_within_day = (col("first_time") - self.gap >= day_start) & (
            col("last_time") + self.gap < day_start + SECONDS_PER_DAY
        )
        stored = self.report.read().withColumn("submission_id", col("story_day.id"))
        merged = merge_intervals(
            stored.where(~is_within_day), "submission_id", self.gap
        )
        sessions = merged.union(stored.where(is_within_day).select(*merged.columns))
        return sessions.select("submission_id", "first_time", "last_time", *shares())

    def _update(
        self, batch: DataFrame, batch_id: int, stories: DataFrame, model: SentimentModel
    ) -> None:
        event_time = col("created_time")
        corpus = score_corpus(batch, named_stories(batch, stories), model).where(
            is_valid_epoch(event_time)
        )
        # Comments in the same gap-sized bucket always share a session. Pre-aggregating leaves at
        # most one row per story and bucket, even for hot keys.
        bucket_keys = floor(event_time / SECONDS_PER_DAY).alias("day"), floor(
            event_time / self.gap
        )
        intervals = (
            corpus.comments.groupBy("submission_id", *bucket_keys)
            .agg(*_aggregate_time_bounds(event_time, event_time), *count_flags())
            .join(count_story_copies(corpus.stories), "submission_id")
            .select(
                struct(col("submission_id").alias("id"), "day").alias(self.key),
                "first_time",
                "last_time",
                *((col(name) * col("copies")).alias(name) for name in COUNT_COLUMNS),
            )
        )
        with cached(intervals):
            stored = self.report.read(before=batch_id, keys=intervals)
            self.report.upsert(
                merge_intervals(intervals.union(stored), self.key, self.gap), batch_id
            )


def merge_intervals(intervals: DataFrame, key: str, gap: int) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, summing their counts."""
    window = Window.partitionBy(key).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_pause", col("first_time") - max_previous_end > gap)
        .withColumn("burst", count_if("after_pause").over(window))
        .groupBy(key, "burst")
        .agg(
            *_aggregate_time_bounds(col("first_time"), col("last_time")), *sum_counts()
        )
        .drop("burst")
    )


def _aggregate_time_bounds(start_time: Column, end_time: Column) -> list[Column]:
    return [F.min(start_time).alias("first_time"), F.max(end_time).alias("last_time")]


class LatestStorySentiment(_StreamingReport):
    """Sentiment shares per story, counting only the latest version of each comment.

    The stateful stream emits the versions that each batch adds and retracts, and only those are
    scored. A job directory must therefore always be used with the same model.
    """

    key, key_schema = "submission_id", "submission_id string, has_story boolean"

    def start(
        self,
        comments: DataFrame,
        stories: DataFrame,
        model: SentimentModel,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a stateful query that updates the report from the ``comments`` stream."""
        changes_writer = track_version_changes(comments).writeStream.outputMode(
            "update"
        )
        writer = changes_writer.foreachBatch(
            partial(self._update, stories=stories, model=model)
        )
        return start_stateful(self.spark, writer, self.job_dir, trigger_interval)

    def read(self) -> DataFrame:
        """Return shares for known stories with counted comments, as of the last completed batch."""
        story_counts = self.report.read().where(
            col("has_story") & (col("n_comments") > 0)
        )
        return story_counts.select("submission_id", *shares())

    def _update(
        self, batch: DataFrame, batch_id: int, stories: DataFrame, model: SentimentModel
    ) -> None:
        story_keys = stories.select(
            col("id").alias(self.key), lit(True).alias("has_story")
        )
        with cached(batch):
            # State only advances when the batch is materialized, so force that even on replay.
            batch.count()
            comment_deltas = compute_count_deltas(batch, model).where(
                isnotnull(self.key)
            )
            with cached(
                comment_deltas.groupBy(self.key).agg(*sum_counts())
            ) as story_deltas:
                stored = self.report.read(before=batch_id, keys=story_deltas).drop(
                    "has_story"
                )
                totals = story_deltas.union(stored).groupBy(self.key).agg(*sum_counts())
                affected_stories = prefilter_by_keys(
                    story_keys, story_deltas, self.key
                ).distinct()
                self.report.upsert(
                    totals.join(affected_stories, self.key, "left"), batch_id
                )
