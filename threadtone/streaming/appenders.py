"""Streaming jobs that append each micro-batch to a table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from threadtone.functions.dates import SECONDS_PER_DAY, is_valid_epoch, utc_day
from threadtone.model import SentimentModel
from threadtone.operators.pairing import named_stories, count_story_copies
from threadtone.operators.scoring import (
    COUNT_COLUMNS,
    COUNTS_SCHEMA,
    SCORED_SCHEMA,
    count_flags,
    count_comments_by_link,
    score_corpus,
    shares_by,
)
from threadtone.plans.concurrency import run_concurrently
from threadtone.plans.key_filter import prefilter_by_keys
from threadtone.plans.scratch import materialize
from threadtone.plans.sizing import fits_broadcast
from threadtone.plans.skew import balanced_join, repartition_for_write
from threadtone.schemas import COMMENTS_SCHEMA, STRING
from threadtone.sources.json_dumps import parse_lines, read_lines
from threadtone.sources.tables import QUARANTINE_SCHEMA
from threadtone.streaming.live_tables import AppendOnlyTable
from threadtone.streaming.runner import MAX_BYTES_PER_BATCH, start


class CommentIngestor:
    """Validate incoming dump files, and append their comments to a table partitioned by UTC day.

    A single file sink writes valid lines under ``part=rows`` and rejected lines under
    ``part=quarantine``. Each partition leaves the other's columns null, at negligible storage cost.
    """

    SCHEMA = (
        StructType([*COMMENTS_SCHEMA, *QUARANTINE_SCHEMA])
        .add("part", STRING)
        .add("date", DateType())
    )

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.job_dir = job_dir
        self.table_dir = f"{job_dir}/table"

    def start(
        self, input_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting the JSON-lines files in ``input_dir``."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        is_valid = isnull("reason")
        routed_df = parse_lines(read_lines(reader, input_dir), COMMENTS_SCHEMA).select(
            *(when(is_valid, col(name)).alias(name) for name in COMMENTS_SCHEMA.names),
            *(
                when(~is_valid, col(name)).alias(name)
                for name in QUARANTINE_SCHEMA.names
            ),
            when(is_valid, "rows").otherwise("quarantine").alias("part"),
        )
        partitioned_df = repartition_for_write(
            routed_df.withColumn("date", utc_day(col("created_utc"))), "date"
        )
        writer = partitioned_df.writeStream.format("parquet").option(
            "path", self.table_dir
        )
        return start(writer.partitionBy("part", "date"), self.job_dir, trigger_interval)

    def read(self) -> DataFrame:
        """Return the valid comments, with their ``date``."""
        return self._part("rows").select(*COMMENTS_SCHEMA.names, "date")

    def read_quarantine(self) -> DataFrame:
        """Return the rejected lines, with source file and reason."""
        return self._part("quarantine").select(*QUARANTINE_SCHEMA.names)

    def _part(self, name: str) -> DataFrame:
        df = self.spark.read.schema(self.SCHEMA).parquet(self.table_dir)
        return df.where(col("part") == name)


class CommentScorer:
    """Stateless job that scores incoming comments against the stored stories they reference."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.job_dir = job_dir
        self.table = AppendOnlyTable(spark, f"{job_dir}/table", SCORED_SCHEMA)

    def start(
        self,
        comments: DataFrame,
        stories: DataFrame,
        model: SentimentModel,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start scoring the ``comments`` stream."""

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            if fits_broadcast(stories):
                # Broadcastable stories need no key filter; materializing counts would save no scan.
                scored_df = score_corpus(
                    batch_df, named_stories(batch_df, stories), model
                ).rows()
            else:
                link_counts_df = materialize(
                    count_comments_by_link(batch_df), "link-counts"
                )
                referenced_stories_df = named_stories(link_counts_df, stories)
                scored_df = score_corpus(batch_df, referenced_stories_df, model).rows(
                    link_counts_df
                )
            self.table.append(scored_df, batch_id)

        return start(
            comments.writeStream.foreachBatch(score_batch),
            self.job_dir,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the comments scored so far."""
        return self.table.read()


class FirstDaySentiment:
    """Join comment and story streams, and count the comments from each story's first day.

    Either side may arrive arbitrarily late, so both are persisted as counts per story and second.
    Each micro-batch joins only its new rows to the other side, reading only the time range
    that they can match.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.job_dir = job_dir
        key_ddl = "submission_id string"
        counts_ddl = f"created_time bigint, {COUNTS_SCHEMA}"
        story_ddl = f"{key_ddl}, story_time bigint"
        self.pairs = AppendOnlyTable(
            spark, f"{job_dir}/table", f"{story_ddl}, {counts_ddl}"
        )
        self._comments = AppendOnlyTable(
            spark, f"{job_dir}/comments", f"{key_ddl}, {counts_ddl}"
        )
        self._stories = AppendOnlyTable(
            spark, f"{job_dir}/stories", f"{story_ddl}, copies bigint"
        )

    def start(
        self,
        comments: DataFrame,
        stories: DataFrame,
        model: SentimentModel,
        trigger_interval: str | None = None,
        within_seconds: int = SECONDS_PER_DAY,
    ) -> StreamingQuery:
        """Start joining the ``comments`` and ``stories`` streams."""
        is_story = col("is_story")
        join_key = "submission_id"
        events_df = comments.withColumn("is_story", lit(False)).unionByName(
            stories.select("id", "created_utc", lit(True).alias("is_story")),
            allowMissingColumns=True,
        )

        def interval_join(
            new_df: DataFrame,
            new_time_col: str,
            other_df: DataFrame,
            other_time_col: str,
        ) -> DataFrame:
            min_time, max_time = new_df.agg(
                F.min(new_time_col), F.max(new_time_col)
            ).collect()[0]
            time_range = (min_time or 0) - within_seconds, (
                max_time or 0
            ) + within_seconds
            other_df = prefilter_by_keys(
                other_df.where(col(other_time_col).between(*time_range)),
                new_df,
                join_key,
            )
            age = col("created_time") - col("story_time")
            counts = ((col(name) * col("copies")).alias(name) for name in COUNT_COLUMNS)
            pairs_df = balanced_join(other_df, new_df, join_key).where(
                (age >= 0) & (age < within_seconds)
            )
            return pairs_df.select(join_key, "story_time", "created_time", *counts)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            corpus = score_corpus(
                batch_df.where(~is_story), batch_df.where(is_story), model
            )
            comment_counts_df = corpus.comments.groupBy(join_key, "created_time").agg(
                *count_flags()
            )
            story_counts_df = count_story_copies(corpus.stories, ["story_time"])
            new_comments_df, new_stories_df = run_concurrently(
                self.spark,
                lambda: self._comments.append(comment_counts_df, batch_id),
                lambda: self._stories.append(story_counts_df, batch_id),
            )
            previous_comments_df = self._comments.read(before=batch_id)
            comment_pairs_df, story_pairs_df = run_concurrently(
                self.spark,
                lambda: interval_join(
                    new_comments_df, "created_time", self._stories.read(), "story_time"
                ),
                lambda: interval_join(
                    new_stories_df, "story_time", previous_comments_df, "created_time"
                ),
            )
            self.pairs.append(comment_pairs_df.union(story_pairs_df), batch_id)

        valid_df = events_df.where(is_valid_epoch(col("created_utc")))
        return start(
            valid_df.writeStream.foreachBatch(process_batch),
            self.job_dir,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return each story's sentiment shares over the pairs joined so far."""
        return shares_by(self.pairs.read(), "submission_id")
