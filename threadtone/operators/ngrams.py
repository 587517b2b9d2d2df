"""Compute corpus-wide n-gram statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from threadtone.functions.batches import iter_ngrams_by_order
from threadtone.functions.dates import is_valid_epoch, utc_month
from threadtone.functions.text import ngram_slots, plain_text
from threadtone.model import CLASSIFIERS, SentimentModel
from threadtone.operators.ngram_buckets import (
    aggregate_bucket,
    bucket_ngrams,
    bucket_terms,
)
from threadtone.operators.pairing import select_story_keys, with_story_copies
from threadtone.operators.scoring import (
    filter_eligible_comments,
    score_texts,
    with_weighted_counts,
)
from threadtone.plans.scratch import materialize
from threadtone.plans.sizing import repartition_if_small, estimate_term_partitions

# Sketches of 2**15 registers have a standard error of about 0.6%.
SKETCH_BITS = 15
PHRASE_ORDERS = (2, 3)


def count_ngrams(comments: DataFrame, min_comments: int = 10) -> DataFrame:
    """Return exact counts of the n-grams found in at least ``min_comments`` comment rows."""

    def count_frequent(bucket: pa.Table) -> pa.Table:
        counts = aggregate_bucket(bucket).drop_columns("month")
        counts = counts.filter(pc.greater_equal(counts["n_comments"], min_comments))
        return counts.set_column(1, "ngram", counts["ngram"].cast(pa.string()))

    texts = _plain_texts(comments, month=lit(None).cast("date"))
    return bucket_ngrams(texts, estimate_term_partitions(comments)).applyInArrow(
        count_frequent, "n int, ngram string, n_comments bigint, n_occurrences bigint"
    )


def distinct_ngrams_by_month(comments: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct n-gram counts.

    Only fixed-size HyperLogLog sketches are shuffled, never the n-grams themselves.
    """
    monthly = (
        _monthly_ngrams(comments.where(is_valid_epoch(col("created_utc"))))
        .groupBy("month", "n")
        .agg(
            count("*").alias("n_occurrences"),
            hll_sketch_agg(xxhash64("ngram"), SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("n").orderBy("month")
    )
    return monthly.select(
        "month",
        "n",
        "n_occurrences",
        hll_sketch_estimate("sketch").alias("distinct_in_month"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def coverage_by_month(comments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute vocabulary coverage and the top out-of-vocabulary n-gram per month and order."""

    def summarise_bucket(bucket: pa.Table, terms: pa.Table) -> pa.Table:
        keys = ["month", "n", "is_known"]
        counts = aggregate_bucket(bucket)
        counts = counts.append_column(
            "is_known", pc.is_in(counts["ngram"], terms["term"])
        )
        by_frequency = counts.group_by([*keys, "n_occurrences"], use_threads=False)
        summary = by_frequency.aggregate([("ngram", "min"), ("ngram", "count")])
        min_ngram = summary["ngram_min"].cast(pa.string())
        return summary.drop_columns("ngram_min").append_column("ngram", min_ngram)

    n_buckets = estimate_term_partitions(comments)
    texts = _plain_texts(comments, utc_month(col("created_utc")))
    frequency = col("n_occurrences")
    is_known = col("is_known")
    occurrences = frequency * col("ngram_count")
    n_total = F.sum(occurrences)
    n_known = F.sum(when(is_known, occurrences).otherwise(0))
    # Each bucket collapses equally frequent n-grams into one row, keeping the smallest n-gram.
    return (
        bucket_ngrams(texts, n_buckets)
        .cogroup(bucket_terms(vocabulary, n_buckets))
        .applyInArrow(
            summarise_bucket,
            "month date, n int, is_known boolean, n_occurrences bigint, ngram_count bigint, "
            "ngram string",
        )
        .groupBy("month", "n")
        .agg(
            n_total.alias("n_occurrences"),
            n_known.alias("n_known"),
            (n_known / n_total).alias("coverage"),
            F.min(when(~is_known, struct(-frequency, "ngram")))["ngram"].alias(
                "top_unknown"
            ),
        )
    )


def frequent_phrases(
    comments: DataFrame,
    stories: DataFrame,
    model: SentimentModel,
    min_share: float = 0.001,
    max_error: float = 0.00025,
) -> DataFrame:
    """Find bigrams and trigrams with at least ``min_share`` of occurrences in flagged comments.

    Uses lossy counting: each batch emits only the phrases above ``max_error`` of its own total,
    so the long tail is never shuffled. Counts are underestimated by at most ``max_error`` of the
    overall total, so no frequent phrase is missed and none below ``min_share - max_error`` is
    returned.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams_by_order = iter_ngrams_by_order(batch["text"], PHRASE_ORDERS)
            for order, (row_idx, ngrams) in zip(PHRASE_ORDERS, ngrams_by_order):
                encoded = ngrams.dictionary_encode()
                for classifier in CLASSIFIERS:
                    weights = batch[f"n_{classifier}"].to_numpy()[row_idx]
                    counts = np.bincount(encoded.indices.to_numpy(), weights).astype(
                        np.int64
                    )
                    frequent_idx = np.flatnonzero(counts > max_error * counts.sum())
                    # The last row has a null phrase and holds the batch's exact total.
                    phrases = [*encoded.dictionary.take(frequent_idx).to_pylist(), None]
                    yield pa.record_batch(
                        {
                            "classifier": [classifier] * len(phrases),
                            "n": np.full(len(phrases), order, np.int32),
                            "ngram": pa.array(phrases, pa.string()),
                            "count": np.append(counts[frequent_idx], counts.sum()),
                        }
                    )

    # Null out the text of unflagged comments instead of filtering them: Spark would push a filter
    # on the flags below the scoring step, and so score twice.
    is_flagged = col("is_positive") + col("is_negative") > 0
    flagged_text = plain_text(when(is_flagged, col("body"))).alias("text")
    texts = repartition_if_small(
        filter_eligible_comments(comments).select("submission_id", "body")
    )
    phrase_counts = (
        with_weighted_counts(
            score_texts(
                with_story_copies(texts, stories, select_story_keys(comments)), model
            )
        )
        .select(flagged_text, "n_positive", "n_negative")
        .mapInArrow(
            count_batches, "classifier string, n int, ngram string, count bigint"
        )
        .groupBy("classifier", "n", "ngram")
        .agg(F.sum("count").alias("estimated_count"))
    )
    phrase_counts = materialize(phrase_counts, "phrase-counts")
    totals = phrase_counts.where(isnull("ngram")).select(
        "classifier", "n", col("estimated_count").alias("n_total")
    )
    # Safe to broadcast: there is only one total per classifier and order.
    return (
        phrase_counts.where(isnotnull("ngram"))
        .join(broadcast(totals), ["classifier", "n"])
        .where(col("estimated_count") >= (min_share - max_error) * col("n_total"))
    )


def _plain_texts(comments: DataFrame, month: Column) -> DataFrame:
    text = plain_text(col("body"))
    return repartition_if_small(comments).select(
        text.alias("text"), month.alias("month")
    )


def _ngram_slots_by_order(comments: DataFrame, *keep: Column) -> DataFrame:
    """Explode each comment with a body into three rows: the order ``n`` and its ``slots``."""
    df = repartition_if_small(comments).select("body", *keep)
    extra_columns = df.columns[1:]
    return df.select(
        *extra_columns, posexplode(ngram_slots(col("body"))).alias("place", "slots")
    ).select(*extra_columns, (col("place") + 1).alias("n"), "slots")


def _monthly_ngrams(comments: DataFrame) -> DataFrame:
    return (
        _ngram_slots_by_order(comments, utc_month(col("created_utc")).alias("month"))
        .select("month", "n", explode("slots").alias("ngram"))
        .where(isnotnull("ngram"))
    )
