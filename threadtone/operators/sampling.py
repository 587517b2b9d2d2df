"""Deterministic sampling, train/test splits and cross-validation folds.

Rows are assigned by hash, so results do not depend on input order, partitioning or task
retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from threadtone.functions.fields import row_hash
from threadtone.model import CLASSIFIERS, explode_by_classifier
from threadtone.operators.pairing import count_examples

PREVIEW_FRACTION = 0.002
FOLDS = 5
HASH_RANGE = 1 << 53


def sample_rows(
    df: DataFrame, fraction: float = PREVIEW_FRACTION, seed: int = 0
) -> DataFrame:
    """Sample each row with probability ``fraction``. Duplicates are kept or dropped together."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    hash_value = pmod(row_hash(df.columns, seed), lit(HASH_RANGE))
    return df.where(hash_value < int(fraction * HASH_RANGE))


def assign_fold(
    key: Column, classifier: str, n_folds: int = FOLDS, seed: int = 0
) -> Column:
    """Return the key's fold in a classifier's training split, or null for the test split."""
    bucket = pmod(xxhash64(lit(seed), lit(classifier), key), lit(2 * n_folds)).cast(
        "int"
    )
    return when(bucket < n_folds, bucket)


def fold_to_split(fold: Column) -> Column:
    """Map a result of :func:`assign_fold` to ``train`` or ``test``."""
    return when(fold.isNull(), "test").otherwise("train")


def assign_splits(
    examples: DataFrame, n_folds: int = FOLDS, seed: int = 0
) -> DataFrame:
    """Assign each id a train/test split and a fold for each classifier.

    All examples with the same id share a split, so a comment rated twice cannot leak across them.
    """
    fold = tuple(
        assign_fold(col("id"), classifier, n_folds, seed) for classifier in CLASSIFIERS
    )
    return (
        examples.groupBy("id")
        .agg(count_examples().alias("n_examples"))
        .select("id", "n_examples", explode_by_classifier(fold=fold))
        .select(
            "classifier",
            "id",
            "n_examples",
            fold_to_split(col("fold")).alias("half"),
            "fold",
        )
    )
