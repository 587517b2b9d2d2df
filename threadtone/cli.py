"""Sentiment analytics for forum comments. Every path may be local or on a shared file system."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from threadtone.forum import Forum
from threadtone.functions.text import GREEDY_URL, NARROW_URL
from threadtone.jobs.backfill import MonthlyScores
from threadtone.jobs.charts import prepare_charts
from threadtone.jobs.cleaning import clean_corpus
from threadtone.jobs.crawls import merge_dump
from threadtone.jobs.exports import export_examples, export_pipeline_model
from threadtone.jobs.promotion import promote_if_better
from threadtone.jobs.publishing import publish_outputs
from threadtone.jobs.sentiment import (
    run_sentiment_job,
    score_and_report,
    train_and_save,
)
from threadtone.operators.pairing import MAIN_TARGET, TARGETS
from threadtone.operators.training import TrainingSettings, materialize_examples
from threadtone.queries import (
    corpus,
    ingest,
    jobs,
    reports,
    scoring,
    streams,
    text,
    training,
)
from threadtone.schemas import COMMENTS_SCHEMA
from threadtone.session import get_session
from threadtone.sources.latest_tables import LatestTable
from threadtone.sources.models import load_model
from threadtone.streaming.appenders import CommentScorer
from threadtone.streaming.reports import (
    DailySentiment,
    LatestStorySentiment,
    SlidingSentiment,
    StoryBursts,
)
from threadtone.streaming.runner import await_termination, read_parquet_stream

QUERIES = {
    name: function
    for module in (corpus, ingest, jobs, reports, scoring, streams, text, training)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "scores": CommentScorer,
    "daily": DailySentiment,
    "sliding": SlidingSentiment,
    "bursts": StoryBursts,
    "stories": LatestStorySentiment,
}

# Shared argument definitions, referenced by name in COMMANDS.
ARGUMENTS = {
    "data_dir": {"help": "folder with the forum's tables or raw files"},
    "model_dir": {"help": "folder of the saved model"},
    "report_dir": {"help": "folder of the CSV reports"},
    "output_dir": {"help": "folder for the result"},
    "dump": {"help": "file or folder of JSON lines, compressed or not"},
    "crawl_dir": {
        "help": "folder for the dump's usable rows; its quarantine goes beside it"
    },
    "service_dir": {"help": "folder of the model in service"},
    "inbox": {"help": "folder in which Parquet files of comments arrive"},
    "table": {"choices": ["forum_comments", "submissions"]},
    "stream": {"choices": list(STREAMS)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "statement": {
        "help": "SQL over comments, submissions, labeled_data and scored_comments"
    },
    "--labels-csv": {"help": "a CSV export to use in place of the folder's labels"},
    "--target": {
        "choices": TARGETS,
        "default": MAIN_TARGET,
        "help": "label column to learn",
    },
    "--penalties": {
        "type": float,
        "nargs": "+",
        "default": [1.0],
        "help": "L2 strengths to try",
    },
    "--retrain": {"action": "store_true", "help": "train even if a model is saved"},
    "--overwrite": {"action": "store_true", "help": "replace an earlier result"},
    "--fraction": {"type": float, "help": "score only this share of the comments"},
    "--seed": {"type": int, "default": 0, "help": "seed of the sample"},
    "--narrow-urls": {
        "action": "store_true",
        "help": "remove URLs but not the prose after them",
    },
    "--dumps": {"help": "folder with a comment_dump and a submission_dump to merge in"},
    "--max-months": {"type": int, "help": "stop after this many months"},
    "--every": {"help": "keep running with this interval, such as '1 minute'"},
    "--model-dir": {"help": "saved model behind the view scored_comments"},
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing some"
    },
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Train a model unless one is saved, score the corpus and export the reports."""
    settings = TrainingSettings(penalties=args.penalties)
    paths = args.data_dir, args.model_dir, args.report_dir
    run_sentiment_job(
        spark, *paths, args.labels_csv, args.target, settings, args.retrain
    )
    _print_output_path(args.report_dir)


def train(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate, fit and save both classifiers."""
    settings = TrainingSettings(penalties=args.penalties)
    model = train_and_save(
        spark,
        args.data_dir,
        args.model_dir,
        args.labels_csv,
        args.target,
        settings,
        args.overwrite,
    )
    print("Test AUC: positive {}, negative {}".format(*model.test_aucs))
    _print_output_path(args.model_dir)


def report(spark: SparkSession, args: Namespace) -> None:
    """Score the corpus with a saved model and export the reports."""
    paths = args.data_dir, args.model_dir, args.report_dir
    score_and_report(spark, *paths, args.fraction, args.seed)
    _print_output_path(args.report_dir)


def charts(spark: SparkSession, args: Namespace) -> None:
    """Prepare data for the time series, maps and score plots from exported reports."""
    regions = Forum(spark, args.data_dir).read("map_regions")
    prepare_charts(spark, args.report_dir, regions, args.output_dir)
    _print_output_path(args.output_dir)


def clean(spark: SparkSession, args: Namespace) -> None:
    """Store the parsed text and n-grams of every comment in a dump."""
    url_pattern = NARROW_URL if args.narrow_urls else GREEDY_URL
    clean_corpus(spark, args.dump, args.output_dir, url_pattern, args.overwrite)
    _print_output_path(args.output_dir)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a crawl into a table of the latest record per id, initialized from data_dir."""
    source = Forum(spark, args.data_dir).table(args.table)
    table = LatestTable(spark, args.output_dir, source.schema)
    if not table.exists():
        table.create(source.read())
    merge_dump(table, args.dump, args.crawl_dir).groupBy("change").count().show()
    _print_output_path(args.output_dir)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite both tables and the five reports at fixed paths, optionally merging in a crawl."""
    publish_outputs(spark, args.data_dir, args.model_dir, args.output_dir, args.dumps)
    _print_output_path(args.output_dir)


def promote(spark: SparkSession, args: Namespace) -> None:
    """Promote a saved model if it outperforms the serving model on the held-out labels."""
    candidate = load_model(spark, args.model_dir)
    promoted = promote_if_better(
        candidate, _load_examples(spark, args), args.service_dir
    )
    print("The model is now in service" if promoted else "The model in service stays")


def export(spark: SparkSession, args: Namespace) -> None:
    """Save a model as an MLlib pipeline that loads without this library."""
    export_pipeline_model(
        load_model(spark, args.model_dir), args.output_dir, args.overwrite
    )
    _print_output_path(args.output_dir)


def vectors(spark: SparkSession, args: Namespace) -> None:
    """Store the labelled examples as MLlib vectors, with their vocabulary."""
    export_examples(_load_examples(spark, args), args.output_dir)
    _print_output_path(args.output_dir)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill scored comments for every month not yet completed."""
    forum = Forum(spark, args.data_dir)
    model = load_model(spark, args.model_dir)
    table = MonthlyScores(spark, args.output_dir)
    months = table.backfill(forum.comments, forum.stories, model, args.max_months)
    print(f"Months written: {len(months)}")


def follow(spark: SparkSession, args: Namespace) -> None:
    """Update a table from a stream of comments, resuming from the last checkpoint."""
    job = STREAMS[args.stream](spark, args.output_dir)
    comments = read_parquet_stream(spark, args.inbox, COMMENTS_SCHEMA)
    stories = Forum(spark, args.data_dir).stories
    model = load_model(spark, args.model_dir)
    await_termination(job.start(comments, stories, model, args.every))
    _write_or_show(job.read(), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the built-in queries."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args.output)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Execute a SQL statement using the forum's views and text functions."""
    model = load_model(spark, args.model_dir) if args.model_dir else None
    Forum(spark, args.data_dir).register_views(model)
    _write_or_show(spark.sql(args.statement), args.output)


COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    run: "data_dir model_dir report_dir --labels-csv --target --penalties --retrain",
    train: "data_dir model_dir --labels-csv --target --penalties --overwrite",
    report: "data_dir model_dir report_dir --fraction --seed",
    charts: "data_dir report_dir output_dir",
    clean: "dump output_dir --narrow-urls --overwrite",
    merge: "data_dir table dump crawl_dir output_dir",
    publish: "data_dir model_dir output_dir --dumps",
    promote: "data_dir model_dir service_dir",
    export: "model_dir output_dir --overwrite",
    vectors: "data_dir output_dir",
    backfill: "data_dir model_dir output_dir --max-months",
    follow: "stream inbox data_dir model_dir output_dir --every --output",
    query: "name data_dir --output",
    sql: "statement data_dir --model-dir --output",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the chosen command."""
    parser = ArgumentParser(prog="threadtone", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, argument_names in COMMANDS.items():
        summary = action.__doc__
        subparser = subparsers.add_parser(
            action.__name__, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        for name in argument_names.split():
            subparser.add_argument(name, **ARGUMENTS[name])
    args = parser.parse_args(argv)
    args.action(get_session(), args)


def _load_examples(spark: SparkSession, args: Namespace) -> DataFrame:
    forum = Forum(spark, args.data_dir)
    return materialize_examples(forum.comments, forum.labels)


def _print_output_path(path: str) -> None:
    print(f"Written to {path}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
