"""Save and load models, as self-contained folders or as rows of a shared catalog."""

import json
from dataclasses import fields

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from threadtone.folders import StoragePath
from threadtone.model import SentimentModel
from threadtone.schemas import WEIGHTS_SCHEMA
from threadtone.sources.commits import CommitLog

WEIGHTS_FOLDER = "weights"
SUMMARY_FILE = "model.json"


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a committed model exists at ``path``."""
    return CommitLog(spark, path).latest() is not None


def check_replaceable(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Raise ``FileExistsError`` if a model exists at ``path`` and ``overwrite`` is not set."""
    if not overwrite and has_model(spark, path):
        raise FileExistsError(f"{path} already holds a model; ask to overwrite it")


def save_model(model: SentimentModel, path: str, overwrite: bool = False) -> None:
    """Atomically save the model's name, vocabulary, classifiers, thresholds and metrics."""
    spark = model.weights.sparkSession
    check_replaceable(spark, path, overwrite)
    summary = {
        f.name: getattr(model, f.name) for f in fields(model) if f.name != "weights"
    }
    with CommitLog(spark, path).commit() as folder:
        model.weights.select(*WEIGHTS_SCHEMA.names).write.parquet(
            (folder / WEIGHTS_FOLDER).path
        )
        (folder / SUMMARY_FILE).write_text(json.dumps(summary, indent=2))


def load_model(spark: SparkSession, path: str) -> SentimentModel:
    """Load the latest model version at ``path``."""
    return _load_from_folder(CommitLog(spark, path).current())


def load_model_history(spark: SparkSession, path: str) -> list[SentimentModel]:
    """Load all retained model versions at ``path``, oldest first."""
    folders = (commit.folder for commit in CommitLog(spark, path).commits())
    return [_load_from_folder(folder) for folder in folders if folder.exists()]


def load_catalog_model(
    models_df: DataFrame, weights_df: DataFrame, name: str
) -> SentimentModel:
    """Load a model by ``model_name`` from a catalog's intercept and weight tables."""
    entries = models_df.where(col("model_name") == name).collect()
    if len(entries) != 1:
        raise LookupError(f"the catalog holds {len(entries)} models named {name!r}")
    return _load_from_catalog_entry(entries[0], weights_df)


def load_catalog_models(
    models_df: DataFrame, weights_df: DataFrame
) -> list[SentimentModel]:
    """Load all models in a catalog, sorted by name."""
    return [
        _load_from_catalog_entry(entry, weights_df)
        for entry in sorted(models_df.collect())
    ]


def _load_from_folder(folder: StoragePath) -> SentimentModel:
    weights_df = (folder / WEIGHTS_FOLDER).read_parquet(WEIGHTS_SCHEMA)
    return SentimentModel(
        weights=weights_df, **json.loads((folder / SUMMARY_FILE).read_text())
    )


def _load_from_catalog_entry(entry: Row, weights_df: DataFrame) -> SentimentModel:
    model_weights_df = weights_df.where(col("model_name") == entry.model_name).select(
        *WEIGHTS_SCHEMA.names
    )
    return SentimentModel(
        entry.model_name, model_weights_df, entry.pos_intercept, entry.neg_intercept
    )
