"""Experiments that retrain the classifiers to evaluate one modelling choice at a time.

All of them take the output of :func:`~threadtone.operators.training.materialize_examples`, and
use the first penalty in the settings unless they cross-validate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    log1p,
    signum,
    stddev_samp,
    struct,
    zeroifnull,
)

from threadtone.functions.dates import utc_day
from threadtone.functions.fields import strip_prefix
from threadtone.functions.text import feature_terms, ngram_terms
from threadtone.model import CLASSIFIERS, SentimentModel, explode_by_classifier
from threadtone.operators.pairing import (
    class_label,
    count_story_copies,
    prepare_stories,
)
from threadtone.operators.reports import stack_reports
from threadtone.operators.sampling import FOLDS, assign_fold, fold_to_split
from threadtone.operators.scoring import (
    ScoredCorpus,
    explode_model_scores,
    filter_eligible_comments,
    score_with_each,
)
from threadtone.operators.training import (
    TEST_HALF,
    GridSearchResult,
    ClassifierTask,
    TrainingSet,
    TrainingSettings,
    Trial,
    build_classifier_tasks,
    fit_vectorizer,
)
from threadtone.operators.vocabulary import with_vector_size
from threadtone.plans.concurrency import map_concurrently
from threadtone.plans.literals import create_literal_table
from threadtone.plans.sizing import repartition_if_small, solver_partitions
from threadtone.plans.skew import balanced_join, repeat_rows

TERM_SETS = {
    "unigrams": partial(ngram_terms, max_order=1),
    "up_to_bigrams": partial(ngram_terms, max_order=2),
    "up_to_trigrams": partial(ngram_terms, max_order=3),
    "all_terms": feature_terms,
}
# The score column that each feature set adds to the term counts.
SCORE_SETS = {"terms_story_score": "s_score", "terms_comment_score": "score"}

UNLIMITED_ITERATIONS = 2**31 - 1
CONVERGED_TOLERANCE = 1e-12


def example_predictions(
    examples: DataFrame, models: list[SentimentModel], folds: int = FOLDS
) -> DataFrame:
    """Return each example's label, split and predicted probability per target and classifier.

    Each model must be named after the label column it was trained on.
    """
    target_structs = (
        struct(
            lit(model.name).alias("target"),
            *(class_label(name, model.name).alias(name) for name in CLASSIFIERS),
            col("scores")[i].alias("score"),
        )
        for i, model in enumerate(models)
    )
    splits = tuple(
        fold_to_split(assign_fold(col("id"), name, folds)) for name in CLASSIFIERS
    )
    per_classifier = explode_by_classifier(
        label=CLASSIFIERS, half=splits, probability=("score.p_pos", "score.p_neg")
    )
    return (
        score_with_each(examples, models)
        .select("id", "copies", inline(array(*target_structs)))
        .select("target", "id", "copies", per_classifier)
        .transform(repeat_rows, "copies")
        .select("target", "classifier", "id", "label", "half", "probability")
    )


def cross_validation_report(
    examples: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Report the ROC AUC on each fold and on the test split, using the best penalty."""
    with TrainingSet.from_examples(
        examples, build_classifier_tasks(), settings
    ) as training:
        rows = [
            (
                task.classifier,
                (
                    "test"
                    if fit.trial.held_out == TEST_HALF
                    else f"fold_{fit.trial.held_out}"
                ),
                training.count(task),
                fit.n_fitted,
                fit.n_evaluated,
                fit.auc,
            )
            for task, (fold_fits, refit) in training.cross_validate().items()
            for fit in [*fold_fits[refit.trial.penalty], refit]
        ]
    return create_literal_table(
        examples.sparkSession,
        rows,
        "classifier string, held_out string, n_examples bigint, n_fitted bigint, "
        "n_evaluated bigint, auc double",
    )


def penalty_report(model: SentimentModel) -> DataFrame:
    """Report a trained model's grid search results: the mean AUC per penalty and the best penalty."""
    rows = []
    for classifier in CLASSIFIERS:
        metrics = model.metrics[classifier]
        for cv_result in metrics["cross_validation"]:
            is_best = cv_result["penalty"] == metrics["penalty"]
            rows.append(
                (
                    classifier,
                    float(cv_result["penalty"]),
                    model.metrics["n_examples"],
                    cv_result["mean_auc"],
                    is_best,
                    metrics["test_auc"] if is_best else None,
                )
            )
    return create_literal_table(
        model.weights.sparkSession,
        rows,
        "classifier string, penalty double, n_examples bigint, mean_auc double, "
        "is_best boolean, test_auc double",
    )


def compare_term_sets(
    examples: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Compare vocabulary size and test AUC across :data:`TERM_SETS`, using the same splits."""
    spark = examples.sparkSession
    tasks = build_classifier_tasks()

    def evaluate_term_set(name: str) -> list[tuple]:
        with TrainingSet.from_examples(
            examples, tasks, settings, TERM_SETS[name]
        ) as training:
            fits = training.run([Trial(task, settings.penalties[0]) for task in tasks])
        return [
            (f.trial.task.classifier, name, len(training.vocabulary), f.auc)
            for f in fits
        ]

    return create_literal_table(
        spark,
        [
            row
            for rows in map_concurrently(spark, evaluate_term_set, TERM_SETS)
            for row in rows
        ],
        "classifier string, feature_set string, n_features int, test_auc double",
    )


def compare_score_sets(
    examples: DataFrame,
    stories: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Compare test AUC using term counts alone and with the story or comment score added.

    ``examples`` must include ``link_id`` and ``score``. Examples with no matching story are dropped.
    """
    vectorizer = fit_vectorizer(examples, settings)
    tasks = build_classifier_tasks()
    story_scores = count_story_copies(
        prepare_stories(stories), ["s_score"]
    ).withColumnRenamed("copies", "fetches")
    joined = balanced_join(
        repartition_if_small(examples).withColumn(
            "submission_id", strip_prefix(col("link_id"))
        ),
        story_scores,
        "submission_id",
    ).withColumn("copies", col("copies") * col("fetches"))
    vectors = vectorizer.with_features(joined, feature_terms(col("body")))
    vectors = vectors.withColumnRenamed("features", "terms")
    for name, score_col in SCORE_SETS.items():
        assembler = VectorAssembler(inputCols=["terms", score_col], outputCol=name)
        vectors = assembler.transform(
            vectors.withColumn(score_col, _signed_log(col(score_col)))
        )
        vectors = with_vector_size(vectors, name, vectorizer.size + 1)

    feature_cols = ["terms", *SCORE_SETS]
    trials = [
        Trial(task, settings.penalties[0], features=name)
        for task in tasks
        for name in feature_cols
    ]
    n_partitions = solver_partitions(examples)
    with TrainingSet(
        vectors, vectorizer.terms, tasks, settings, n_partitions, feature_cols
    ) as training:
        rows = [
            (
                trial.task.classifier,
                trial.features,
                training.count(trial.task),
                len(vectorizer.terms) + (trial.features in SCORE_SETS),
                fit.auc,
            )
            for trial, fit in zip(trials, training.run(trials))
        ]
    return create_literal_table(
        examples.sparkSession,
        rows,
        "classifier string, feature_set string, n_examples bigint, n_features int, test_auc double",
    )


def converged_odds_ratios(
    examples: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit on all examples until convergence and return each term's odds ratio.

    The row with a null term holds the baseline odds from the intercept.
    """
    with TrainingSet.from_examples(
        examples, build_classifier_tasks(), settings
    ) as training:
        models = _fit_all_examples(training, UNLIMITED_ITERATIONS)
    terms = [*training.vocabulary, None]
    log_odds = [
        np.append(
            model.coefficients.toArray()[: len(training.vocabulary)], model.intercept
        )
        for model in models.values()
    ]
    table = pa.table(
        {
            "classifier": pa.array(
                [name for name in models for _ in terms], pa.string()
            ),
            "term": pa.array(terms * len(models), pa.string()),
            "odds_ratio": np.exp(np.ravel(log_odds)),
        }
    )
    return examples.sparkSession.createDataFrame(table)


def loss_history(
    examples: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the training objective on all examples for iterations 0 to ``max_iterations``."""
    with TrainingSet.from_examples(
        examples, build_classifier_tasks(), settings
    ) as training:
        models = _fit_all_examples(training, settings.max_iterations)
    n_examples = training.count(training.tasks[0])
    histories = {name: model.summary.objectiveHistory for name, model in models.items()}
    return create_literal_table(
        examples.sparkSession,
        [
            (name, iteration, n_examples, history[min(iteration, len(history) - 1)])
            for name, history in histories.items()
            for iteration in range(settings.max_iterations + 1)
        ],
        "classifier string, iteration int, n_examples bigint, objective double",
    )


def report_stability(
    examples: DataFrame,
    comments: DataFrame,
    stories: DataFrame,
    n_splits: int = 5,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Measure how much the shares by day and by state vary across train/test splits.

    One model is trained per split, and all of them score the corpus in a single pass.
    """
    splits = [build_classifier_tasks(seed=seed) for seed in range(n_splits)]
    tasks = [task for split in splits for task in split]
    with TrainingSet.from_examples(examples, tasks, settings) as training:
        fits = dict(
            zip(tasks, training.run([Trial(t, settings.penalties[0]) for t in tasks]))
        )
        models = [
            training.build_model(
                f"split_{seed}", *(GridSearchResult({}, fits[task]) for task in split)
            )
            for seed, split in enumerate(splits)
        ]
    scored = score_with_each(filter_eligible_comments(comments), models).select(
        "submission_id",
        "state",
        utc_day(col("created_time")).alias("date"),
        explode_model_scores(),
    )
    counts = ScoredCorpus(scored, prepare_stories(stories)).tally(
        "model_name", "date", "state"
    )
    return (
        stack_reports(counts, ["day", "state"], within=["model_name"])
        .select(
            "report",
            "group_key",
            "n_comments",
            explode_by_classifier(share=("pos_prob", "neg_prob")),
        )
        .groupBy("report", "group_key", "classifier", "n_comments")
        .agg(
            count("*").cast("int").alias("n_splits"),
            avg("share").alias("mean_share"),
            stddev_samp("share").alias("stddev_share"),
            F.min("share").alias("min_share"),
            F.max("share").alias("max_share"),
        )
    )


def _fit_all_examples(
    training: TrainingSet, max_iterations: int
) -> dict[str, LogisticRegressionModel]:
    """Fit each classifier that has both classes on the combined train and test splits."""
    tasks = [task for task in training.tasks if training.has_both_classes(task)]

    def fit_task(task: ClassifierTask) -> LogisticRegressionModel:
        penalty = training.settings.penalties[0]
        return training.fit(
            task, None, penalty, maxIter=max_iterations, tol=CONVERGED_TOLERANCE
        )

    models = map_concurrently(training.spark, fit_task, tasks)
    return {task.classifier: model for task, model in zip(tasks, models)}


def _signed_log(score: Column) -> Column:
    """Compress a heavy-tailed score with an order-preserving signed log1p. Nulls count as 0."""
    value = zeroifnull(score).cast("double")
    return signum(value) * log1p(F.abs(value))
