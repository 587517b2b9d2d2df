"""The main jobs: train a model, generate reports from a model, or do both.

The input directory contains each table as Parquet, raw files, or both::

    forum_comments.parquet   comment_dump/      JSON lines, optionally compressed
    submissions.parquet      submission_dump/   JSON lines, optionally compressed
    labeled_data.parquet     label_files/       CSV files with headers

A dump is converted to Parquet on first use and the copy is reused. Label files keep growing, so
they are re-ingested for every training run; that table and its quarantined rows are stored in the
model directory, under ``labels``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadtone.folders import StoragePath
from threadtone.forum import Forum
from threadtone.model import SentimentModel
from threadtone.operators.pairing import MAIN_TARGET
from threadtone.operators.reports import build_standard_reports
from threadtone.operators.sampling import sample_rows
from threadtone.operators.scoring import score_corpus
from threadtone.operators.training import (
    TrainingSettings,
    materialize_examples,
    train_models,
)
from threadtone.plans.concurrency import map_concurrently
from threadtone.schemas import LABELS_SCHEMA
from threadtone.sources.csv_files import read_csv
from threadtone.sources.json_dumps import parse_dump
from threadtone.sources.label_files import ingest_label_files
from threadtone.sources.models import (
    check_replaceable,
    has_model,
    load_model,
    save_model,
)
from threadtone.sources.report_files import write_reports
from threadtone.sources.tables import StoredTable, load_or_convert

RAW_FOLDERS = {
    "forum_comments": "comment_dump",
    "submissions": "submission_dump",
    "labeled_data": "label_files",
}


def run_sentiment_job(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    report_dir: str,
    labels_csv: str | None = None,
    target: str = MAIN_TARGET,
    settings: TrainingSettings = TrainingSettings(),
    retrain: bool = False,
) -> DataFrame:
    """Train and save a model, score the corpus with it, and export the five reports.

    A restart reuses completed outputs: the Parquet copies and, unless ``retrain`` is set, the
    model. Returns the union of the reports, with each classifier's test AUC.
    """
    if retrain or not has_model(spark, model_dir):
        train_and_save(
            spark, input_dir, model_dir, labels_csv, target, settings, retrain
        )
    pos_auc, neg_auc = (
        lit(auc).cast("double") for auc in load_model(spark, model_dir).test_aucs
    )
    reports = score_and_report(spark, input_dir, model_dir, report_dir)
    return reports.withColumns({"pos_auc": pos_auc, "neg_auc": neg_auc})


def train_and_save(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    labels_csv: str | None = None,
    target: str = MAIN_TARGET,
    settings: TrainingSettings = TrainingSettings(),
    overwrite: bool = False,
) -> SentimentModel:
    """Cross-validate, fit and save both classifiers for the label column ``target``.

    ``labels_csv`` is the path of a standard CSV export that overrides the labels in ``input_dir``.
    """
    check_replaceable(spark, model_dir, overwrite)
    forum = Forum(spark, input_dir)
    labels = (
        read_csv(spark, labels_csv, LABELS_SCHEMA)
        if labels_csv
        else _load_labels(forum, model_dir)
    )
    examples = materialize_examples(_load_table(forum, "forum_comments"), labels)
    (model,) = train_models(examples, [target], settings)
    save_model(model, model_dir, overwrite)
    return model


def score_and_report(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    report_dir: str,
    fraction: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Score the corpus once with the saved model, and overwrite the five reports.

    If ``fraction`` is set, only a deterministic sample of the comments is scored, as a preview.
    """
    forum = Forum(spark, input_dir)
    comments, stories = map_concurrently(
        spark, lambda name: _load_table(forum, name), ["forum_comments", "submissions"]
    )
    if fraction is not None:
        comments = sample_rows(comments, fraction, seed)
    scored = score_corpus(comments, stories, load_model(spark, model_dir))
    return write_reports(build_standard_reports(scored), report_dir)


def _raw_folder(forum: Forum, name: str) -> StoragePath:
    return StoragePath(forum.spark, forum.data_dir) / RAW_FOLDERS[name]


def _load_table(forum: Forum, name: str) -> DataFrame:
    table = forum.table(name)
    dump_dir = _raw_folder(forum, name)
    if not dump_dir.exists():
        return table.read()
    return load_or_convert(
        table, lambda: parse_dump(forum.spark, dump_dir.path, table.schema)
    ).rows


def _load_labels(forum: Forum, model_dir: str) -> DataFrame:
    labels_dir = _raw_folder(forum, "labeled_data")
    if not labels_dir.exists():
        return forum.labels
    labels_table = StoredTable(forum.spark, f"{model_dir}/labels", LABELS_SCHEMA)
    return ingest_label_files(labels_dir.path, labels_table, overwrite=True)
