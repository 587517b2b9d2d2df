"""Queries that run each operator with its standard settings, given ``(spark, data_dir)``.

Most return counts and digests instead of text, so that results are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from threadtone.llm import quality
from threadtone.llm.decontamination import flag_leaks
from threadtone.llm.documents import DOCUMENT_COLUMNS
from threadtone.llm.licenses import scan_licenses
from threadtone.llm.line_templates import drop_template_lines
from threadtone.llm.packing import pack_documents
from threadtone.llm.pii import find_personal_data
from threadtone.llm.pii.patterns import HIGH_CONFIDENCE_KINDS
from threadtone.llm.sharding import assign_shards, rendezvous_shard
from threadtone.llm.simhash import near_duplicate_groups
from threadtone.llm.substrings import remove_repeated_passages

N_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, removed line counts and pass/fail flags."""
    return quality.evaluate_quality(_read_documents(spark, data_dir)).drop("text")


def template_line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without boilerplate lines, and the number of lines removed."""
    return drop_template_lines(_read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their most restrictive category."""
    return scan_licenses(_read_documents(spark, data_dir)).drop("text")


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    return pack_documents(_read_documents(spark, data_dir), keep_ids=False)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard if one more is added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(col("doc_id"), N_SHARDS + 1)
    return assign_shards(records, N_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an item from the ``benchmark`` table, and identify the match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_leaks(_read_documents(spark, data_dir), benchmark).drop("text")


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages and a digest of the rest."""
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[ \t-\r]{2,}+|[\t-\r]", " "
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence spans."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        sha2(format_spans(filter_spans_by_kind(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(*DOCUMENT_COLUMNS)
