"""End-to-end jobs that read a data directory and write models and reports to a work directory."""

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline_outer,
    isnotnull,
    lit,
    unwrap_udt,
)

from threadtone.forum import Forum
from threadtone.functions.text import feature_terms
from threadtone.jobs import exports
from threadtone.jobs.charts import prepare_charts
from threadtone.jobs.crawls import StoryReportStore
from threadtone.jobs.promotion import promote_if_better
from threadtone.jobs.publishing import PUBLISHED_TABLES, publish_outputs
from threadtone.jobs.sentiment import RAW_FOLDERS, run_sentiment_job, score_and_report
from threadtone.model import CLASSIFIERS
from threadtone.operators.evaluation import example_margins
from threadtone.operators.reports import REPORT_KEYS
from threadtone.operators.sampling import PREVIEW_FRACTION
from threadtone.operators.scoring import sum_counts
from threadtone.operators.training import materialize_examples, train_models
from threadtone.plans.concurrency import map_concurrently, run_concurrently
from threadtone.plans.scratch import materialize, new_scratch_path
from threadtone.plans.sizing import repartition_if_small
from threadtone.plans.skew import lookup_join
from threadtone.schemas import BIGINT, DOUBLE, STRING, build_schema
from threadtone.sources.csv_files import read_csv, write_csv
from threadtone.sources.line_archives import restore_csv_parts, restore_json_dump
from threadtone.sources.models import load_model, save_model


def sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a CSV export of the labels, save the model, and export the five reports."""
    work_dir = new_scratch_path(spark, "sentiment")
    labels_csv = f"{work_dir}/labels.csv"
    write_csv(Forum(spark, data_dir).labels, labels_csv)
    return run_sentiment_job(
        spark, data_dir, f"{work_dir}/model", f"{work_dir}/reports", labels_csv
    )


def sentiment_job_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived crawl's raw files, train a model, and export the five reports."""
    forum = Forum(spark, data_dir)
    work_dir = new_scratch_path(spark, "sentiment")
    raw_paths = {
        table: f"{work_dir}/input/{folder}" for table, folder in RAW_FOLDERS.items()
    }
    run_concurrently(
        spark,
        lambda: restore_json_dump(
            forum.read("comment_lines"), raw_paths["forum_comments"]
        ),
        lambda: restore_json_dump(
            forum.read("submission_lines"), raw_paths["submissions"]
        ),
        lambda: restore_csv_parts(forum.read("label_lines"), raw_paths["labeled_data"]),
    )
    return run_sentiment_job(
        spark, f"{work_dir}/input", f"{work_dir}/model", f"{work_dir}/reports"
    )


def score_and_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus with the current model and export the five reports."""
    work_dir = _create_workspace_with_model(spark, data_dir)
    return score_and_report(spark, data_dir, f"{work_dir}/model", f"{work_dir}/reports")


def sampled_reports_job(
    spark: SparkSession,
    data_dir: str,
    fraction: float = PREVIEW_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Preview the five reports on a reproducible sample of the comments."""
    work_dir = _create_workspace_with_model(spark, data_dir)
    return score_and_report(
        spark, data_dir, f"{work_dir}/model", f"{work_dir}/reports", fraction, seed
    )


def chart_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reports, then build the chart data from the exported files."""
    work_dir = _create_workspace_with_model(spark, data_dir)
    score_and_report(spark, data_dir, f"{work_dir}/model", f"{work_dir}/reports")
    regions = Forum(spark, data_dir).read("map_regions")
    return prepare_charts(spark, f"{work_dir}/reports", regions, f"{work_dir}/charts")


def refresh_story_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-story report, refresh it from the archived crawl, and return the changes."""
    forum = Forum(spark, data_dir)
    work_dir = new_scratch_path(spark, "refresh")
    store = StoryReportStore(spark, f"{work_dir}/store")
    comment_dump, story_dump, _ = run_concurrently(
        spark,
        lambda: restore_json_dump(
            forum.read("comment_lines"), f"{work_dir}/comments", "none"
        ),
        lambda: restore_json_dump(
            forum.read("submission_lines"), f"{work_dir}/stories", "none"
        ),
        lambda: store.create(forum.comments, forum.stories, forum.model()),
    )
    return store.refresh(comment_dump, story_dump)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise model persistence: initial save, rejected overwrite, then explicit overwrite.

    After each stage, the model is reloaded from its directory and used to score the corpus.
    """
    forum = Forum(spark, data_dir)
    path = new_scratch_path(spark, "model")

    def score_with_saved_model(stage: str) -> DataFrame:
        model = load_model(spark, path)
        totals = forum.scored(model).tally().agg(*sum_counts()).fillna(0)
        return totals.select(
            lit(stage).alias("stage"),
            lit(model.name).alias("model_name"),
            model.weights.agg(count("*")).scalar().alias("n_terms"),
            "*",
        )

    current_model = forum.model("current")
    save_model(forum.model("previous"), path)
    after_save = score_with_saved_model("saved")
    try:
        save_model(current_model, path)
    except FileExistsError:
        after_rejected_overwrite = score_with_saved_model("refused")
    else:
        raise RuntimeError("a saved model was replaced without overwrite=True")
    save_model(current_model, path, overwrite=True)
    return after_save.union(after_rejected_overwrite).union(
        score_with_saved_model("replaced")
    )


def publish_outputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tables and reports before and after merging the crawl, and read back both runs."""
    forum = Forum(spark, data_dir)
    work_dir = _create_workspace_with_model(spark, data_dir)
    raw_paths = {
        table: f"{work_dir}/crawl/{folder}" for table, folder in RAW_FOLDERS.items()
    }

    def publish(run_number: int, crawl_dir: str | None) -> DataFrame:
        publish_outputs(
            spark, data_dir, f"{work_dir}/model", f"{work_dir}/published", crawl_dir
        )
        outputs = _read_published(spark, f"{work_dir}/published")
        return materialize(
            outputs.select(lit(run_number).alias("run"), "*"), "published"
        )

    initial_outputs, *_ = run_concurrently(
        spark,
        lambda: publish(1, None),
        lambda: restore_json_dump(
            forum.read("comment_lines"), raw_paths["forum_comments"], "none"
        ),
        lambda: restore_json_dump(
            forum.read("submission_lines"), raw_paths["submissions"], "none"
        ),
    )
    return initial_outputs.union(publish(2, f"{work_dir}/crawl"))


def promote_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to promote a candidate over each saved model and return the margins before and after."""
    forum = Forum(spark, data_dir)
    work_dir = new_scratch_path(spark, "service")
    examples = materialize_examples(forum.comments, forum.labels)
    (candidate,) = train_models(examples)

    def attempt_promotion(name: str) -> DataFrame:
        incumbent = forum.model(name)
        serving_dir = f"{work_dir}/{name}"
        save_model(incumbent, serving_dir)
        promoted = lit(promote_if_better(candidate, examples, serving_dir)).alias(
            "promoted"
        )
        models = {
            "old_margin": incumbent,
            "new_margin": candidate,
            "served_margin": load_model(spark, serving_dir),
        }
        margins = example_margins(examples, models)
        return margins.select(lit(name).alias("incumbent"), "*", promoted)

    return reduce(
        DataFrame.union,
        map_concurrently(spark, attempt_promotion, ["previous", "current"]),
    )


def export_standard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current model as an MLlib pipeline, reload it, and score every non-null body."""
    forum = Forum(spark, data_dir)
    path = f"{new_scratch_path(spark, 'export')}/pipeline"
    exports.export_pipeline_model(forum.model(), path)
    comments = repartition_if_small(forum.comments.where(isnotnull("body")))
    terms = comments.select("id", feature_terms(col("body")).alias("terms"))
    predictions = PipelineModel.load(path).transform(terms)
    return predictions.select(
        "id",
        *(
            vector_to_array(f"{prefix}_raw")[1].alias(f"{prefix}_margin")
            for prefix in ("pos", "neg")
        ),
        *(col(f"is_{name}").cast("int") for name in CLASSIFIERS),
    )


def export_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export examples as MLlib vectors with their vocabulary and return the stored term counts."""
    forum = Forum(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    exports.export_examples(
        materialize_examples(forum.comments, forum.labels), export_dir
    )
    vector = unwrap_udt("features")
    term_counts = spark.read.parquet(f"{export_dir}/{exports.EXAMPLES_FOLDER}").select(
        "id",
        *CLASSIFIERS,
        vector["size"].alias("n_features"),
        inline_outer(arrays_zip(vector["indices"], vector["values"])).alias(
            "term_index", "n"
        ),
    )
    vocabulary = spark.read.parquet(f"{export_dir}/{exports.VOCABULARY_FOLDER}").select(
        "term_index", "term"
    )
    return lookup_join(term_counts, vocabulary, "term_index", "left").select(
        *term_counts.columns[:-1], "term", col("n").cast("int").alias("term_count")
    )


def _read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read each report's rows and each table's row count directly from the published files."""

    def count_table_rows(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}").agg(count("*").alias("n_rows"))

    def read_report(name: str) -> DataFrame:
        key_field = {REPORT_KEYS[name].name: STRING}
        schema = build_schema(
            **key_field, n_comments=BIGINT, pos_prob=DOUBLE, neg_prob=DOUBLE
        )
        df = read_csv(spark, f"{folder}/{name}", schema)
        return df.toDF("group_key", "n_rows", "pos_prob", "neg_prob")

    def read_output(name: str) -> DataFrame:
        df = read_report(name) if name in REPORT_KEYS else count_table_rows(name)
        return df.select(lit(name).alias("output"), "*")

    outputs = map_concurrently(spark, read_output, [*REPORT_KEYS, *PUBLISHED_TABLES])
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), outputs)


def _create_workspace_with_model(spark: SparkSession, data_dir: str) -> str:
    """Create a work directory with the catalog's current model saved under ``model``."""
    work_dir = new_scratch_path(spark, "reports")
    save_model(Forum(spark, data_dir).model(), f"{work_dir}/model")
    return work_dir
