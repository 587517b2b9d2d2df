"""Access to a forum's tables, stored in one data directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadtone import schemas
from threadtone.functions.sql import register_functions
from threadtone.model import SentimentModel
from threadtone.operators.scoring import ScoredCorpus, score_corpus
from threadtone.plans.sizing import repartition_if_small
from threadtone.sources.models import load_catalog_model, load_catalog_models
from threadtone.sources.tables import StoredTable

TABLES = {
    "forum_comments": schemas.COMMENTS_SCHEMA,
    "submissions": schemas.STORIES_SCHEMA,
    "labeled_data": schemas.LABELS_SCHEMA,
    "comment_lines": schemas.LINES_SCHEMA,
    "submission_lines": schemas.LINES_SCHEMA,
    "label_lines": schemas.LINES_SCHEMA,
    "saved_models": schemas.CATALOG_MODELS_SCHEMA,
    "saved_weights": schemas.CATALOG_WEIGHTS_SCHEMA,
    "map_regions": schemas.REGIONS_SCHEMA,
}


@dataclass(frozen=True)
class Forum:
    """The forum tables in a data directory. Only the tables a job reads need to exist."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> StoredTable:
        """Return a read/write handle for one of :data:`TABLES`."""
        return StoredTable(self.spark, f"{self.data_dir}/{name}.parquet", TABLES[name])

    def read(self, name: str) -> DataFrame:
        """Read one of :data:`TABLES` as a DataFrame."""
        return self.table(name).read()

    @property
    def comments(self) -> DataFrame:
        """The comments table, with one row per crawled snapshot of a comment."""
        return self.read("forum_comments")

    @property
    def stories(self) -> DataFrame:
        """The submissions table, with one row per crawled snapshot of a story."""
        return self.read("submissions")

    @property
    def labels(self) -> DataFrame:
        """The labels table, with one row per manual annotation of a comment."""
        return self.read("labeled_data")

    def model(self, name: str = "current") -> SentimentModel:
        """Load a model by name from the dataset's model catalog."""
        return load_catalog_model(
            self.read("saved_models"), self.read("saved_weights"), name
        )

    def models(self) -> list[SentimentModel]:
        """Load all models from the dataset's model catalog."""
        return load_catalog_models(
            self.read("saved_models"), self.read("saved_weights")
        )

    def scored(self, model: SentimentModel | None = None) -> ScoredCorpus:
        """Score the comments with ``model``, defaulting to the catalog's current model."""
        return score_corpus(self.comments, self.stories, model or self.model())

    def register_views(self, model: SentimentModel | None = None) -> None:
        """Register the SQL functions and the temporary views ``comments`` and ``submissions``.

        ``labeled_data`` is added if its table exists, and ``scored_comments`` if a model is given.
        """
        register_functions(self.spark)
        repartition_if_small(self.comments).createOrReplaceTempView("comments")
        self.stories.createOrReplaceTempView("submissions")
        if self.table("labeled_data").exists():
            self.labels.createOrReplaceTempView("labeled_data")
        if model is not None:
            self.scored(model).rows().createOrReplaceTempView("scored_comments")
