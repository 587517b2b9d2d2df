"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

The data directory must contain ``documents.parquet`` and ``benchmark.parquet``. Each stage reads
the previous stage's output and is materialized before the next one starts, so losing an executor
only reruns tasks of the current stage. See each stage's operator for how it handles edge cases.
All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from threadtone.llm.decontamination import drop_leaks
from threadtone.llm.documents import make_working_copy
from threadtone.llm.line_templates import drop_template_lines
from threadtone.llm.packing import assemble_sequences, pack_documents
from threadtone.llm.quality import filter_by_quality
from threadtone.llm.queries import read_table
from threadtone.llm.simhash import drop_near_duplicates
from threadtone.plans.scratch import materialize
from threadtone.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines, and documents that are short, null, repetitive or mostly noise."""
    return _refresh_char_counts(filter_by_quality(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching recurring templates. Rows left with null or empty text are retained.

    Each template is kept in the first text that contains it. Otherwise a large group of
    near-duplicates would lose all its shared lines, leaving the next stage no intact copy to keep.
    """
    working_df = make_working_copy(docs)
    cleaned_df = drop_template_lines(working_df, keep_first=True).select(
        *working_df.columns
    )
    return _refresh_char_counts(cleaned_df.toDF(*docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token IDs and position. Null text counts as empty."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the cleaned text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(get_session(), args.data_dir)).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
