"""Fit the classifiers' vocabulary, vectorize texts, and measure term-label association.

``examples`` is the output of :func:`~threadtone.operators.pairing.labeled_examples`.
"""

import json
from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    asc,
    col,
    concat,
    desc,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    row_number,
    signum,
    sort_array,
    try_divide,
    zip_with,
)

from threadtone.functions.text import feature_terms
from threadtone.model import CLASSIFIERS, explode_by_classifier
from threadtone.operators.lookup import TermLookup, collect_vocabulary
from threadtone.operators.pairing import count_examples
from threadtone.plans.scratch import materialize
from threadtone.plans.sizing import fits_broadcast

MIN_EXAMPLES = 10
MAX_TERMS = 262_144
# Pads an empty vocabulary, which MLlib rejects. Real terms never contain a tab.
PLACEHOLDER_TERM = "\t"


def explode_terms(
    df: DataFrame, terms: Column, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode the array ``terms`` into rows with ``keep_cols``, ``term`` and ``is_first``.

    ``is_first`` is true once per input row and term, so document frequency needs no row id.
    """
    exploded = df.select(*keep_cols, sort_array(terms).alias("_terms")).select(
        *keep_cols, "_terms", posexplode_outer("_terms").alias("_at", "term")
    )
    is_duplicate = col("term").eqNullSafe(get("_terms", col("_at") - 1))
    return exploded.where(isnotnull("term")).select(
        *keep_cols, "term", (~is_duplicate).alias("is_first")
    )


def fit_vocabulary(
    examples: DataFrame,
    terms: Column | None = None,
    min_examples: int = MIN_EXAMPLES,
    max_terms: int = MAX_TERMS,
    count_labels: Sequence[str] = (),
) -> DataFrame:
    """Select the most frequent terms that occur in at least ``min_examples`` examples.

    ``terms`` defaults to the feature terms of ``body``. Ties are broken by term, so
    ``term_index`` is deterministic. Each 0/1 column in ``count_labels`` is summed over
    the examples that contain the term.
    """
    terms = feature_terms(col("body")) if terms is None else terms
    is_first = col("is_first")
    sort_order = [desc("n_occurrences"), asc("term")]
    term_counts = (
        explode_terms(examples, terms, ["copies", *count_labels])
        .groupBy("term")
        .agg(
            count_examples(is_first).alias("n_examples"),
            count_examples().alias("n_occurrences"),
            *(
                count_examples(is_first & (col(name) == 1)).alias(name)
                for name in count_labels
            ),
        )
        .where(col("n_examples") >= min_examples)
    )
    if not fits_broadcast(examples):
        term_counts = _prune_rare_terms(
            materialize(term_counts, "term-counts"), max_terms
        )
    top_terms = term_counts.orderBy(*sort_order).limit(max_terms)
    # The unpartitioned window is safe because it processes at most max_terms rows.
    term_index = row_number().over(Window.orderBy(*sort_order)) - 1
    return top_terms.select(
        "term",
        term_index.alias("term_index"),
        "n_examples",
        "n_occurrences",
        *count_labels,
    )


def term_counter(
    spark: SparkSession, terms: Sequence[str], input_col: str
) -> CountVectorizerModel:
    """Build an MLlib stage that counts ``terms``, in order, from ``input_col`` into ``features``."""
    # Send the terms to the JVM as one JSON string; ``from_vocabulary`` makes a Py4J call per term.
    jvm = spark._jvm
    java_terms = jvm.com.fasterxml.jackson.databind.ObjectMapper().readValue(
        json.dumps(list(terms)), jvm.java.lang.Class.forName("[Ljava.lang.String;")
    )
    java_model = jvm.org.apache.spark.ml.feature.CountVectorizerModel(
        "term_counter", java_terms
    )
    return (
        CountVectorizerModel(java_model).setInputCol(input_col).setOutputCol("features")
    )


class Vectorizer:
    """Converts terms to MLlib count vectors over a fitted vocabulary, ordered by ``term_index``.

    MLlib estimators need at least one feature, so ``pad_if_empty`` adds a placeholder term to an
    empty vocabulary.
    """

    def __init__(self, vocabulary: DataFrame, pad_if_empty: bool = True):
        vocab_table = collect_vocabulary(vocabulary.select("term_index", "term"))
        if vocab_table is None:
            raise ValueError(
                "this vocabulary is too large for MLlib, which holds it in memory"
            )
        self.terms: list[str] = vocab_table["term"].to_pylist()
        feature_names = self.terms or [PLACEHOLDER_TERM] * pad_if_empty
        self.size = len(feature_names)
        self._counter = term_counter(vocabulary.sparkSession, feature_names, "_terms")

    def with_features(self, df: DataFrame, terms: Column) -> DataFrame:
        """Add ``features``, the raw counts of the vocabulary's terms in the array ``terms``."""
        vectors = self._counter.transform(df.withColumn("_terms", terms)).drop("_terms")
        return with_vector_size(vectors, "features", self.size)


def with_vector_size(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Replace a vector column's metadata with just its size.

    MLlib's default metadata has an entry per dimension and is serialized with every plan and task.
    """
    return df.withMetadata(vector_col, {"ml_attr": {"num_attrs": size}})


def count_vectors(
    df: DataFrame, vocabulary: DataFrame, text_col: str = "body"
) -> DataFrame:
    """Add each text's term counts as ``vector``, in the sparse exchange format ``0:2 7:1``.

    ``n_nonzero`` is the number of entries and ``n_known`` is the sum of their counts.
    """
    lookup = TermLookup(vocabulary.select("term_index", "term"))
    indices = col("_matches.term_index")
    counts = col("_matches.n_occurrences")
    entries = zip_with(
        indices, counts, lambda index, count: concat(index, lit(":"), count)
    )
    return lookup.with_matches(df, text_col, "_matches").select(
        *df.columns,
        array_join(entries, " ").alias("vector"),
        array_size(counts).alias("n_nonzero"),
        aggregate(counts, lit(0), lambda total, count: total + count).alias("n_known"),
    )


def term_label_association(
    examples: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Compute chi-square and its direction between each vocabulary term's presence and each label.

    ``examples`` is scanned twice, so it should be materialized first.
    """
    class_counts = (count_examples(col(name) == 1).alias(name) for name in CLASSIFIERS)
    totals = examples.agg(count_examples().alias("all"), *class_counts).first()
    contingency_counts = fit_vocabulary(
        examples, min_examples=min_examples, count_labels=CLASSIFIERS
    ).select(
        "term",
        "n_examples",
        explode_by_classifier(
            n_with_label=CLASSIFIERS,
            n_labeled=tuple(lit(totals[name]).cast("bigint") for name in CLASSIFIERS),
        ),
    )
    # Use exact decimal arithmetic to preserve the sign of the 2x2 contingency table's determinant.
    decimal_type = "decimal(18,0)"
    n = lit(totals["all"])
    n_with_term = col("n_examples")
    n_labeled = col("n_labeled")
    n_joint = col("n_with_label")
    determinant = n.cast(decimal_type) * n_joint.cast(decimal_type) - n_with_term.cast(
        decimal_type
    ) * n_labeled.cast(decimal_type)
    marginal_product = (
        n_with_term.cast("double") * (n - n_with_term) * n_labeled * (n - n_labeled)
    )
    return contingency_counts.select(
        "classifier",
        "term",
        n_joint,
        (n_with_term - n_joint).alias("n_without_label"),
        try_divide(n * F.pow(determinant, 2), marginal_product).alias("chi_square"),
        signum(determinant).cast("int").alias("direction"),
    )


def _prune_rare_terms(term_counts: DataFrame, max_terms: int) -> DataFrame:
    """Drop terms too rare to reach the top ``max_terms``, to keep the final global sort small."""
    frequency_window = Window.orderBy(desc("n_occurrences"))
    (min_occurrences,) = (
        term_counts.groupBy("n_occurrences")
        .count()
        .withColumn("ahead", F.sum("count").over(frequency_window) - col("count"))
        .where(col("ahead") < max_terms)
        .agg(F.min("n_occurrences"))
        .first()
    )
    return term_counts.where(col("n_occurrences") >= lit(min_occurrences))
