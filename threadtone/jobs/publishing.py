"""Publish the tables and reports at fixed paths, for consumers that do not use this library.

Output directory layout::

    comments/  submissions/                                        Parquet
    submission/  day/  state/  comment_score/  submission_score/   CSV with headers
    crawl/                                                         latest crawl and quarantined rows
"""

from pyspark.sql import DataFrame, SparkSession

from threadtone.folders import StoragePath
from threadtone.forum import Forum
from threadtone.jobs.sentiment import RAW_FOLDERS
from threadtone.operators.merge import merge_fetches
from threadtone.operators.reports import REPORT_KEYS, build_standard_reports
from threadtone.operators.scoring import score_corpus
from threadtone.plans.concurrency import map_concurrently
from threadtone.plans.scratch import materialize
from threadtone.sources.json_dumps import ingest_dump
from threadtone.sources.models import load_model
from threadtone.sources.outputs import OutputStore
from threadtone.sources.report_files import export_reports
from threadtone.sources.tables import StoredTable

# Maps each published table to its source table.
PUBLISHED_TABLES = {"comments": "forum_comments", "submissions": "submissions"}
REPORT_COLUMNS = ("n_comments", "pos_prob", "neg_prob")
CRAWL_FOLDER = "crawl"


def publish_outputs(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    crawl_dir: str | None = None,
) -> None:
    """Replace both tables and all five reports together, without modifying the input.

    ``crawl_dir`` contains a ``comment_dump`` and a ``submission_dump``. If it is given, the latest
    record per id across the input and the crawl is published; otherwise, the input rows as is.
    """
    forum = Forum(spark, input_dir)
    model = load_model(spark, model_dir)
    outputs = OutputStore(StoragePath(spark, output_dir))
    with outputs.replacing(
        *PUBLISHED_TABLES, *REPORT_KEYS, CRAWL_FOLDER
    ) as staging_dir:

        def publish_table(name: str) -> DataFrame:
            source = forum.table(PUBLISHED_TABLES[name])
            df = source.read()
            if crawl_dir:
                crawl_table = StoredTable(
                    spark, (staging_dir / CRAWL_FOLDER / name).path, source.schema
                )
                dump_path = f"{crawl_dir}/{RAW_FOLDERS[PUBLISHED_TABLES[name]]}"
                df = merge_fetches(df, ingest_dump(dump_path, crawl_table))
            return (staging_dir / name).store(df)

        comments, stories = map_concurrently(spark, publish_table, PUBLISHED_TABLES)
        reports = materialize(
            build_standard_reports(score_corpus(comments, stories, model)), "reports"
        )
        export_reports(reports, staging_dir, REPORT_COLUMNS)
