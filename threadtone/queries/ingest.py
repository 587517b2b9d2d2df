"""Validate, ingest and merge crawl data archived as raw-line tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from threadtone.forum import Forum
from threadtone.jobs.cleaning import clean_corpus
from threadtone.operators import audits
from threadtone.operators.merge import with_changes
from threadtone.plans.concurrency import run_concurrently
from threadtone.plans.scratch import new_scratch_path
from threadtone.schemas import COMMENTS_SCHEMA, LABELS_SCHEMA, STORIES_SCHEMA
from threadtone.sources import label_files
from threadtone.sources.json_dumps import ingest_dump
from threadtone.sources.latest_tables import LatestTable
from threadtone.sources.line_archives import restore_csv_files, restore_json_dump
from threadtone.sources.tables import StoredTable


def ingest_comment_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert crawled comments from bzip2 JSON to Parquet, quarantining invalid lines."""
    return _ingest(Forum(spark, data_dir), "comment_lines", COMMENTS_SCHEMA)


def ingest_submission_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert crawled stories from bzip2 JSON to Parquet, quarantining invalid lines."""
    return _ingest(Forum(spark, data_dir), "submission_lines", STORIES_SCHEMA)


def ingest_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawl's manual labels from CSV files with inconsistent headers."""
    work_dir = new_scratch_path(spark, "labels")
    files = restore_csv_files(
        Forum(spark, data_dir).read("label_lines"), f"{work_dir}/files"
    )
    return label_files.ingest_label_files(
        files, StoredTable(spark, f"{work_dir}/table", LABELS_SCHEMA)
    )


def clean_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed text and n-grams of every crawled comment."""
    work_dir = new_scratch_path(spark, "cleaning")
    dump = restore_json_dump(
        Forum(spark, data_dir).read("comment_lines"), f"{work_dir}/dump", "none"
    )
    return clean_corpus(spark, dump, f"{work_dir}/cleaned")


def dump_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dump file's valid lines and its rejected lines by reason."""
    forum = Forum(spark, data_dir)
    return _union_with_source(
        audits.validate_lines(forum.read("comment_lines"), COMMENTS_SCHEMA),
        audits.validate_lines(forum.read("submission_lines"), STORIES_SCHEMA),
    )


def dump_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types and frequency of each field in the dumps."""
    forum = Forum(spark, data_dir)
    lines = _union_with_source(
        forum.read("comment_lines"), forum.read("submission_lines")
    )
    return audits.profile_fields(lines)


def merge_comment_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert crawled comments into a copy of the stored table, keeping one row per id."""
    return _merge(Forum(spark, data_dir), "forum_comments", "comment_lines")


def merge_submission_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert crawled stories into a copy of the stored table and include their previous scores."""
    return _merge(
        Forum(spark, data_dir), "submissions", "submission_lines", remember=["score"]
    )


def _ingest(
    forum: Forum, archive_table: str, schema: StructType, codec: str = "bzip2"
) -> DataFrame:
    work_dir = new_scratch_path(forum.spark, "ingest")
    dump = restore_json_dump(forum.read(archive_table), f"{work_dir}/dump", codec)
    return ingest_dump(dump, StoredTable(forum.spark, f"{work_dir}/table", schema))


def _merge(
    forum: Forum, name: str, archive_table: str, remember: Sequence[str] = ()
) -> DataFrame:
    work_dir = new_scratch_path(forum.spark, "merge")
    stored_table = forum.table(name)
    target_table = LatestTable(forum.spark, f"{work_dir}/table", stored_table.schema)
    updates, _ = run_concurrently(
        forum.spark,
        lambda: _ingest(forum, archive_table, stored_table.schema, codec="none"),
        lambda: target_table.create(stored_table.read()),
    )
    changes = target_table.merge(updates, remember)
    return with_changes(target_table.read(), changes)


def _union_with_source(comments: DataFrame, stories: DataFrame) -> DataFrame:
    return comments.select(lit("comments").alias("source"), "*").union(
        stories.select(lit("submissions").alias("source"), "*")
    )
