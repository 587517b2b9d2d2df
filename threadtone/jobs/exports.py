"""Export models and training data for use with Spark MLlib without this library."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadtone.folders import StoragePath
from threadtone.functions.text import feature_terms
from threadtone.model import CLASSIFIERS, SentimentModel
from threadtone.operators.lookup import collect_vocabulary
from threadtone.operators.training import build_regression_model
from threadtone.operators.vocabulary import (
    PLACEHOLDER_TERM,
    Vectorizer,
    fit_vocabulary,
    term_counter,
)
from threadtone.plans.sizing import repartition_if_small
from threadtone.plans.skew import repeat_rows
from threadtone.sources.outputs import OutputStore, get_history_folder

EXAMPLES_FOLDER = "examples"
VOCABULARY_FOLDER = "vocabulary"


def export_pipeline_model(
    model: SentimentModel, path: str, overwrite: bool = False
) -> None:
    """Save ``model`` so that ``PipelineModel.load(path)`` works in any Spark installation.

    The pipeline expects a ``terms`` column with arrays of feature terms. For ``pos`` and ``neg`` it
    adds ``<polarity>_raw``, whose second element is the log-odds, and ``<polarity>_probability``.
    The predictions ``is_positive`` and ``is_negative`` use the model's own thresholds.
    """
    spark = model.weights.sparkSession
    target = StoragePath(spark, path)
    if target.exists() and not overwrite:
        raise FileExistsError(f"{path} is taken; ask to overwrite it")
    weights = collect_vocabulary(model.weights)
    if weights is None:
        raise ValueError(
            "this vocabulary is too large for MLlib, which holds it in memory"
        )

    def build_classifier(polarity: str, name: str) -> LogisticRegressionModel:
        coefficients = weights[f"{polarity}_weight"].to_pylist() or [0.0]
        return (
            build_regression_model(
                name, coefficients, getattr(model, f"{polarity}_intercept")
            )
            .setRawPredictionCol(f"{polarity}_raw")
            .setProbabilityCol(f"{polarity}_probability")
            .setPredictionCol(f"is_{name}")
            .setThreshold(getattr(model, f"{polarity}_threshold"))
        )

    vectorizer = term_counter(
        spark, weights["term"].to_pylist() or [PLACEHOLDER_TERM], "terms"
    )
    pipeline = PipelineModel(
        [vectorizer, *map(build_classifier, ("pos", "neg"), CLASSIFIERS)]
    )
    with OutputStore(target.parent, get_history_folder(target)).replacing(
        target.name
    ) as staging_dir:
        pipeline.save((staging_dir / target.name).path)


def export_examples(examples: DataFrame, output_dir: str) -> None:
    """Overwrite the Parquet tables ``examples`` and ``vocabulary`` in ``output_dir``.

    ``examples`` is the output of :func:`~threadtone.operators.training.materialize_examples`. Each
    example is written as a row with its ``id``, both labels and ``features``, a sparse MLlib vector
    whose element ``i`` is the count of the term with ``term_index`` ``i``.
    """
    outputs = OutputStore(StoragePath(examples.sparkSession, output_dir))
    with outputs.replacing(EXAMPLES_FOLDER, VOCABULARY_FOLDER) as staging_dir:
        vocabulary = (staging_dir / VOCABULARY_FOLDER).store(
            fit_vocabulary(repartition_if_small(examples))
        )
        vectorizer = Vectorizer(vocabulary, pad_if_empty=False)
        vectors = vectorizer.with_features(
            repartition_if_small(examples), feature_terms(col("body"))
        )
        expanded = repeat_rows(
            vectors.select("id", *CLASSIFIERS, "features", "copies"), "copies"
        )
        expanded.drop("copies").write.parquet((staging_dir / EXAMPLES_FOLDER).path)
