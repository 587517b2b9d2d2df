"""Retrain as manual labels arrive, and let a running scorer switch to each new model.

The two jobs share only a model directory. Models are saved atomically, so the scorer never reads
a partially written model and never blocks on training.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from threadtone.model import SentimentModel
from threadtone.operators.pairing import MAIN_TARGET, named_stories
from threadtone.operators.scoring import (
    SCORED_SCHEMA,
    count_flags,
    score_corpus,
    shares,
)
from threadtone.operators.training import (
    TrainingSettings,
    materialize_examples,
    train_models,
)
from threadtone.plans.literals import create_literal_table
from threadtone.schemas import LABELS_SCHEMA
from threadtone.sources.commits import CommitLog
from threadtone.sources.models import (
    has_model,
    load_model,
    load_model_history,
    save_model,
)
from threadtone.streaming.live_tables import AppendOnlyTable
from threadtone.streaming.runner import start


class Retrainer:
    """After each batch of labels, train on all labels so far and publish the model."""

    def __init__(self, spark: SparkSession, job_dir: str, model_dir: str):
        self.spark = spark
        self.job_dir = job_dir
        self.model_dir = model_dir
        self._labels = AppendOnlyTable(spark, f"{job_dir}/labels", LABELS_SCHEMA)

    def start(
        self,
        labels: DataFrame,
        comments: DataFrame,
        trigger_interval: str | None = None,
        target: str = MAIN_TARGET,
        settings: TrainingSettings = TrainingSettings(),
    ) -> StreamingQuery:
        """Start a query that retrains on a stream of ``labels`` for the static ``comments``."""

        def retrain(batch: DataFrame, batch_id: int) -> None:
            model_name = f"{target}_{batch_id + 1:04d}"
            self._labels.append(batch, batch_id)
            if self._published_name() == model_name:
                return
            examples = materialize_examples(comments, self._labels.read())
            (model,) = train_models(examples, [target], settings)
            save_model(replace(model, name=model_name), self.model_dir, overwrite=True)

        return start(
            labels.writeStream.foreachBatch(retrain), self.job_dir, trigger_interval
        )

    def _published_name(self) -> str | None:
        if not has_model(self.spark, self.model_dir):
            return None
        return load_model(self.spark, self.model_dir).name


class LatestModelScorer:
    """Score each batch of comments with the latest model and record the model's name."""

    def __init__(self, spark: SparkSession, job_dir: str, model_dir: str):
        self.spark = spark
        self.job_dir = job_dir
        self.model_dir = model_dir
        schema = f"{SCORED_SCHEMA}, model_name string"
        self._scored = AppendOnlyTable(spark, f"{job_dir}/table", schema)
        self._model: SentimentModel | None = None
        self._model_folder: str | None = None

    def start(
        self,
        comments: DataFrame,
        stories: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start scoring the ``comments`` stream. A model must be published before the first batch."""

        def score_batch(batch: DataFrame, batch_id: int) -> None:
            model = self._newest_model()
            scored = score_corpus(batch, named_stories(batch, stories), model).rows()
            self._scored.append(
                scored.withColumn("model_name", lit(model.name)), batch_id
            )

        return start(
            comments.writeStream.foreachBatch(score_batch),
            self.job_dir,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the comments scored so far, each with its ``model_name``."""
        return self._scored.read()

    def summary(self) -> DataFrame:
        """Return the example count, test AUCs and sentiment shares for each published model."""
        model_metrics = create_literal_table(
            self.spark,
            [
                (model.name, model.metrics.get("n_examples"), *model.test_aucs)
                for model in load_model_history(self.spark, self.model_dir)
            ],
            "model_name string, n_examples bigint, pos_auc double, neg_auc double",
        )
        flag_counts = self.read().groupBy("model_name").agg(*count_flags())
        summary = model_metrics.join(
            flag_counts.select("model_name", *shares()), "model_name", "left"
        )
        return summary.fillna(0, ["n_comments"])

    def _newest_model(self) -> SentimentModel:
        """Return the latest model, cached so each version is loaded and broadcast only once."""
        latest_path = CommitLog(self.spark, self.model_dir).current().path
        if latest_path != self._model_folder:
            self._model, self._model_folder = (
                load_model(self.spark, self.model_dir),
                latest_path,
            )
        return self._model
