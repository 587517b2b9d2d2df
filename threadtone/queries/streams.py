"""Streaming jobs run on a replay of a data directory's historical records.

Tables are delivered in two batches in arrival order. To simulate a scheduled run, the job stops
after the first batch and resumes from its checkpoint for the second.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from threadtone.forum import Forum
from threadtone.plans.scratch import new_scratch_path
from threadtone.streaming.appenders import (
    CommentIngestor,
    CommentScorer,
    FirstDaySentiment,
)
from threadtone.streaming.replay import ReplaySource, replay
from threadtone.streaming.reports import (
    DailySentiment,
    LatestStorySentiment,
    SlidingSentiment,
    StoryBursts,
)
from threadtone.streaming.retraining import Retrainer, LatestModelScorer

POLL_INTERVAL = "100 milliseconds"


def stream_ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate crawled comments as their files arrive and store them partitioned by day."""
    work_dir = new_scratch_path(spark, "stream")
    lines = Forum(spark, data_dir).read("comment_lines")
    source = ReplaySource(
        lines, f"{work_dir}/inbox", order=col("line_id"), file_format="text"
    )
    job = CommentIngestor(spark, f"{work_dir}/job")
    replay([source], lambda: job.start(source.inbox.path))
    return job.read()


def stream_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score comments as they arrive."""
    return _replay_comments(Forum(spark, data_dir), CommentScorer)


def stream_sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment, updating past days as late comments arrive."""
    return _replay_comments(Forum(spark, data_dir), DailySentiment)


def stream_latest_story_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per story, using the latest version of refetched or edited comments."""
    return _replay_comments(Forum(spark, data_dir), LatestStorySentiment)


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment in six-hour sliding windows, dropping comments fetched over a day late."""
    return _replay_comments(Forum(spark, data_dir), SlidingSentiment)


def stream_story_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each story's comments and compute sentiment per session."""
    return _replay_comments(Forum(spark, data_dir), StoryBursts)


def stream_first_day_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment in each story's first 24 hours, streaming both comments and stories."""
    forum = Forum(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    comments = ReplaySource(forum.comments, f"{work_dir}/comments")
    stories = ReplaySource(forum.stories, f"{work_dir}/stories")
    job = FirstDaySentiment(spark, f"{work_dir}/job")
    model = forum.model()
    replay(
        [comments, stories],
        lambda: job.start(comments.stream(), stories.stream(), model),
    )
    return job.read()


def stream_retrain_and_switch(
    spark: SparkSession, data_dir: str, n_models: int = 2
) -> DataFrame:
    """Retrain as labels arrive and summarize each model's examples, test AUC and flagged comments.

    Labels and comments arrive in ``n_models`` batches, and both jobs keep running between batches.
    Labels have no timestamp, so they are ordered by a hash of ``input_id``.
    """
    forum = Forum(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    labels = ReplaySource(
        forum.labels, f"{work_dir}/labels", xxhash64("input_id"), lots=n_models
    )
    comments = ReplaySource(forum.comments, f"{work_dir}/comments", lots=n_models)
    trainer = Retrainer(spark, f"{work_dir}/trainer", f"{work_dir}/model")
    scorer = LatestModelScorer(spark, f"{work_dir}/scorer", f"{work_dir}/model")
    with ExitStack() as stack:
        training_query = trainer.start(
            labels.stream(max_bytes=None), forum.comments, POLL_INTERVAL
        )
        stack.callback(training_query.stop)
        scoring_query = scorer.start(comments.stream(), forum.stories, POLL_INTERVAL)
        stack.callback(scoring_query.stop)
        for batch_index in range(n_models):
            labels.deliver(batch_index)
            training_query.processAllAvailable()
            comments.deliver(batch_index)
            scoring_query.processAllAvailable()
    return scorer.summary()


def _replay_comments(forum: Forum, job_type: type) -> DataFrame:
    work_dir = new_scratch_path(forum.spark, "stream")
    source = ReplaySource(forum.comments, f"{work_dir}/inbox")
    job = job_type(forum.spark, f"{work_dir}/job")
    stories = forum.stories
    model = forum.model()
    replay([source], lambda: job.start(source.stream(), stories, model))
    return job.read()
