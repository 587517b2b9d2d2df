"""Evaluate models against manually labelled examples.

``examples`` is the output of :func:`~threadtone.operators.pairing.labeled_examples`. Every metric
first aggregates the examples by margin or bin, which avoids moving them to a single partition.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from threadtone.functions.fields import is_eligible
from threadtone.model import CLASSIFIERS, SentimentModel, explode_by_classifier
from threadtone.operators.pairing import count_examples
from threadtone.operators.sampling import assign_fold, fold_to_split
from threadtone.operators.scoring import (
    explode_model_scores,
    score_texts,
    score_with_each,
)
from threadtone.plans.literals import create_literal_table
from threadtone.plans.running_totals import with_running_totals
from threadtone.plans.skew import repeat_rows

CURVE_STEPS = 250


def roc_auc(
    examples: DataFrame, models: Sequence[SentimentModel], test_half_only: bool = False
) -> DataFrame:
    """Compute the exact ROC AUC of each model's classifiers, counting tied pairs as 0.5.

    With ``test_half_only``, each classifier is evaluated only on its test split.
    """
    group_cols = ["model_name", "classifier"]
    scored = score_with_each(examples, models).select(
        "id", *CLASSIFIERS, "copies", explode_model_scores()
    )
    predictions = _explode_predictions(scored, "id", "model_name")
    if test_half_only:
        folds = (
            when(col("classifier") == c, assign_fold(col("id"), c)) for c in CLASSIFIERS
        )
        predictions = predictions.where(coalesce(*folds).isNull())
    pair_counts = _count_concordant_pairs(predictions, group_cols)
    # Placeholder rows add nothing to the counts, but give every classifier a result even without examples.
    placeholders = create_literal_table(
        examples.sparkSession,
        product([model.name for model in models], CLASSIFIERS),
        "model_name string, classifier string",
    )
    n_ones = zeroifnull(F.sum("ones"))
    n_zeros = zeroifnull(F.sum("zeros"))
    return (
        pair_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            n_ones.alias("n_ones"),
            n_zeros.alias("n_zeros"),
            try_divide(F.sum("wins"), n_ones.cast("double") * n_zeros).alias("auc"),
        )
    )


def auc_by_group(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ``auc`` per group from the ``margin``, ``label`` and ``copies`` columns."""
    auc = try_divide(F.sum("wins"), F.sum("ones").cast("double") * F.sum("zeros"))
    return (
        _count_concordant_pairs(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(auc.alias("auc"))
    )


def example_margins(
    examples: DataFrame, models: Mapping[str, SentimentModel]
) -> DataFrame:
    """Return each example's label and split per classifier, with one margin column per model."""
    margins = {
        column: (col("scores")[i]["pos_margin"], col("scores")[i]["neg_margin"])
        for i, column in enumerate(models)
    }
    splits = tuple(fold_to_split(assign_fold(col("id"), name)) for name in CLASSIFIERS)
    return (
        score_with_each(examples, list(models.values()))
        .select(
            "id",
            "copies",
            explode_by_classifier(label=CLASSIFIERS, half=splits, **margins),
        )
        .transform(repeat_rows, "copies")
        .select("classifier", "id", "label", "half", *models)
    )


def roc_curve(
    examples: DataFrame, model: SentimentModel, steps: int = CURVE_STEPS
) -> DataFrame:
    """Downsample each classifier's exact ROC curve to at most ``4 * steps + 2`` points.

    The unit square is divided into a ``steps`` by ``steps`` grid, and only the curve's first and
    last point in each cell are kept. The resulting AUC is within ``1 / steps`` of the exact value.
    """
    points = (
        _roc_steps(_explode_predictions(score_texts(examples, model)), ["classifier"])
        .where((col("ones_total") > 0) & (col("zeros_total") > 0))
        .select("classifier", inline(array(_curve_point(0), _curve_point(1))))
    )
    # FPR and TPR are non-decreasing, so their min and max give a cell's first and last point.
    endpoints = (
        struct(agg_fn("fpr").alias("fpr"), agg_fn("tpr").alias("tpr"))
        for agg_fn in (F.min, F.max)
    )
    downsampled = (
        points.groupBy(
            "classifier", floor(col("fpr") * steps), floor(col("tpr") * steps)
        )
        .agg(array_distinct(array(*endpoints)).alias("ends"))
        .select("classifier", inline("ends"))
    )
    classifier_window = Window.partitionBy("classifier")
    ordered_window = classifier_window.orderBy("fpr", "tpr")
    width = col("fpr") - lag("fpr").over(ordered_window)
    height = (col("tpr") + lag("tpr").over(ordered_window)) / 2
    return downsampled.withColumn("strip", width * height).select(
        "classifier",
        (row_number().over(ordered_window) - 1).alias("point_no"),
        "fpr",
        "tpr",
        F.sum("strip").over(classifier_window).alias("auc"),
    )


def threshold_sweep(examples: DataFrame, model: SentimentModel) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 at every whole-percent threshold."""
    probability = col("probability")
    rounded_pct = floor(probability * 100 + 0.5).cast("int")
    max_exceeded_pct = when(probability > rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    predictions = _explode_predictions(score_texts(examples, model)).select(
        "classifier", max_exceeded_pct.alias("threshold_pct"), "label", "copies"
    )
    all_thresholds = examples.sparkSession.range(1, 100, numPartitions=1).select(
        explode_by_classifier(), col("id").cast("int").alias("threshold_pct")
    )
    label_counts = _count_labels(
        predictions.unionByName(all_thresholds, allowMissingColumns=True),
        ["classifier", "threshold_pct"],
    )
    classifier_window = Window.partitionBy("classifier")
    cumulative_window = classifier_window.orderBy(desc("threshold_pct"))
    confusion = label_counts.select(
        "classifier",
        "threshold_pct",
        F.sum("ones").over(cumulative_window).alias("tp"),
        F.sum("zeros").over(cumulative_window).alias("fp"),
        (
            F.sum("ones").over(classifier_window)
            - F.sum("ones").over(cumulative_window)
        ).alias("fn"),
        (
            F.sum("zeros").over(classifier_window)
            - F.sum("zeros").over(cumulative_window)
        ).alias("tn"),
    )
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return confusion.where(col("threshold_pct").between(1, 99)).withColumns(
        {
            "precision": try_divide(tp, tp + fp),
            "recall": try_divide(tp, tp + fn),
            "f1": try_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def calibration(
    examples: DataFrame, model: SentimentModel, bins: int = 10
) -> DataFrame:
    """Compare the mean predicted probability with the observed label rate in equal-width bins."""
    bin_index = least(floor(col("probability") * bins), lit(bins - 1)).cast("int")
    return (
        _explode_predictions(score_texts(examples, model))
        .groupBy("classifier", bin_index.alias("bin"))
        .agg(
            count_examples().alias("n_examples"),
            _weighted_mean(col("probability")).alias("mean_probability"),
            _weighted_mean(col("label")).alias("label_rate"),
        )
    )


def error_rates(examples: DataFrame, model: SentimentModel) -> DataFrame:
    """Compute each classifier's ``tpr`` and ``fpr`` on the examples eligible for scoring."""
    label, flagged = col("label"), col("flagged")
    return (
        _explode_predictions(
            score_texts(examples.where(is_eligible(col("body"))), model)
        )
        .groupBy("classifier")
        .agg(
            _weighted_mean(when(label == 1, flagged)).alias("tpr"),
            _weighted_mean(when(label == 0, flagged)).alias("fpr"),
        )
    )


def corrected_shares(report: DataFrame, key: str, rates: DataFrame) -> DataFrame:
    """Estimate a report's true shares from its flagged shares and the :func:`error_rates`.

    A flagged share is ``true * tpr + (1 - true) * fpr``. Solving for ``true`` is meaningful
    only if the classifier is better than random (``tpr > fpr``).
    """
    share = col("share")
    tpr = col("tpr")
    fpr = col("fpr")
    estimate = least(greatest(try_divide(share - fpr, tpr - fpr), lit(0.0)), lit(1.0))
    return (
        report.select(
            key, "n_comments", explode_by_classifier(share=("pos_prob", "neg_prob"))
        )
        .join(rates, "classifier", "left")
        .select(key, "classifier", "n_comments", share, tpr, fpr)
        .withColumn("corrected_share", when(tpr > fpr, estimate))
    )


def _explode_predictions(scored: DataFrame, *passthrough_cols: str) -> DataFrame:
    return scored.select(
        *passthrough_cols,
        "copies",
        explode_by_classifier(
            label=CLASSIFIERS,
            margin=("pos_margin", "neg_margin"),
            probability=("p_pos", "p_neg"),
            flagged=("is_positive", "is_negative"),
        ),
    )


def _weighted_mean(value: Column) -> Column:
    """Return the mean of ``value`` weighted by ``copies``, ignoring nulls."""
    return try_divide(F.sum(value * col("copies")), count_examples(value.isNotNull()))


def _count_labels(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    label = col("label")
    return predictions.groupBy(*group_cols).agg(
        count_examples(label == 1).alias("ones"),
        count_examples(label == 0).alias("zeros"),
    )


def _roc_steps(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count labels per distinct margin, with running totals in descending margin order.

    Rank by margin because probabilities saturate near 0 and 1, which creates false ties.
    """
    label_counts = _count_labels(predictions, [*group_cols, "margin"])
    return with_running_totals(
        label_counts, group_cols, desc("margin"), ["ones", "zeros"]
    )


def _count_concordant_pairs(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """For each distinct margin, count the pairs where its label-1 examples outrank a label-0 one."""
    zeros_below = col("zeros_total") - col("zeros_before") - col("zeros") / 2
    return _roc_steps(predictions, group_cols).select(
        *group_cols, "ones", "zeros", (col("ones") * zeros_below).alias("wins")
    )


def _curve_point(step_offset: int) -> Column:
    """Return the ROC point before (``step_offset=0``) or after (``step_offset=1``) a step."""

    def cumulative_rate(count_col: str) -> Column:
        return (col(f"{count_col}_before") + step_offset * col(count_col)) / col(
            f"{count_col}_total"
        )

    return struct(
        cumulative_rate("zeros").alias("fpr"), cumulative_rate("ones").alias("tpr")
    )
