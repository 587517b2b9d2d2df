"""The sentiment model: a vocabulary, two linear classifiers and their thresholds."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from threadtone.operators.lookup import TermLookup

CLASSIFIERS = ("positive", "negative")

# Comments are flagged above these probabilities, set below 0.5 because both classes are rare.
POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = 0.25


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """The model parameters needed to score a text.

    ``weights`` has one row per ``term``, with ``pos_weight`` and ``neg_weight``: the log-odds that
    each occurrence adds. ``metrics`` holds the metrics recorded during training.
    """

    name: str
    weights: DataFrame
    pos_intercept: float
    neg_intercept: float
    pos_threshold: float = POSITIVE_THRESHOLD
    neg_threshold: float = NEGATIVE_THRESHOLD
    metrics: dict = field(default_factory=dict)

    @property
    def test_aucs(self) -> tuple[float | None, ...]:
        """Each classifier's ROC AUC on its test split, or None if it was not measured."""
        return tuple(self.metrics.get(name, {}).get("test_auc") for name in CLASSIFIERS)

    @cached_property
    def lookup(self) -> TermLookup:
        """The term lookup for the weights, built on first use and cached."""
        return TermLookup(self.weights)


def explode_by_classifier(**column_pairs: tuple[Column | str, Column | str]) -> Column:
    """Explode each row into one row per ``classifier``; for use in ``select``.

    Each keyword argument maps an output column name to its (positive, negative) values.
    """

    def build_struct(index: int) -> Column:
        values = ((name, pair[index]) for name, pair in column_pairs.items())
        return struct(
            lit(CLASSIFIERS[index]).alias("classifier"),
            *((col(v) if isinstance(v, str) else v).alias(name) for name, v in values),
        )

    return inline(array(build_struct(0), build_struct(1)))
