"""Match the feature terms of texts against a vocabulary."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegerType

from threadtone.functions.batches import count_feature_terms
from threadtone.functions.text import feature_terms, plain_text
from threadtone.plans.sizing import repartition_if_small
from threadtone.plans.skew import lookup_join
from threadtone.schemas import DOUBLE, build_schema

MAX_BROADCAST_TERMS = 1 << 20
MAX_BROADCAST_BYTES = 128 << 20


def collect_vocabulary(
    vocabulary: DataFrame, max_terms: int = MAX_BROADCAST_TERMS
) -> pa.Table | None:
    """Collect a vocabulary sorted by its first column; return ``None`` if too large to broadcast.

    A term can be as long as a whole text, so both the row count and the byte size are checked
    before any rows are collected.
    """
    n_bytes = zeroifnull(F.sum(octet_length("term")))
    fits = vocabulary.agg((count("*") <= max_terms) & (n_bytes <= MAX_BROADCAST_BYTES))
    table = vocabulary.where(fits.scalar()).toArrow()
    return (
        table.sort_by(vocabulary.columns[0]) if len(table) or fits.first()[0] else None
    )


class TermLookup:
    """Look up the terms of texts in a vocabulary table with one row per ``term``.

    A vocabulary within the broadcast limits, as every trained one is by default, is broadcast
    once and matched map-side, with no shuffle. Larger vocabularies fall back to a join that gives
    bit-identical results. Streams are matched per micro-batch.
    """

    def __init__(
        self, vocabulary: DataFrame, max_broadcast_terms: int = MAX_BROADCAST_TERMS
    ):
        self._vocabulary = vocabulary
        self._match_type = ArrayType(
            build_schema(
                **{field.name: field.dataType for field in vocabulary.schema},
                n_occurrences=IntegerType(),
            )
        )
        table = collect_vocabulary(vocabulary, max_broadcast_terms)
        sc = vocabulary.sparkSession.sparkContext
        self._shared = None if table is None else sc.broadcast(table)

    def with_sums(self, df: DataFrame, text: str, output: str) -> DataFrame:
        """Add a struct that sums each numeric column over all occurrences of in-vocabulary terms.

        The struct is null for a null text. Terms are summed in vocabulary order, so texts with
        the same terms get bit-identical sums.
        """
        names = [name for name in self._vocabulary.columns if name != "term"]
        broadcast_vocabulary = self._shared
        if broadcast_vocabulary is None:
            sums = struct(
                *(_sum_match_weights(output, name).alias(name) for name in names)
            )
            matched = self._join_matches(df, text, output)
            return matched.withColumn(output, when(isnotnull(text), sums))

        @arrow_udf(build_schema(**dict.fromkeys(names, DOUBLE)))
        def sum_weights(texts: pa.Array) -> pa.Array:
            vocabulary = broadcast_vocabulary.value
            row_idx, term_idx, counts = count_feature_terms(texts, vocabulary["term"])
            totals = (
                np.bincount(
                    row_idx, vocabulary[name].to_numpy()[term_idx] * counts, len(texts)
                )
                for name in names
            )
            columns = [pa.array(total, pa.float64()) for total in totals]
            return pa.StructArray.from_arrays(columns, names, mask=texts.is_null())

        return repartition_if_small(df).withColumn(
            output, sum_weights(plain_text(col(text)))
        )

    def with_matches(self, df: DataFrame, text: str, output: str) -> DataFrame:
        """Add an array of the vocabulary rows found in the text, each with ``n_occurrences``.

        The array is sorted by the vocabulary's first column, and is null for a null text.
        """
        broadcast_vocabulary = self._shared
        if broadcast_vocabulary is None:
            return self._join_matches(df, text, output)

        @arrow_udf(self._match_type)
        def match_terms(texts: pa.Array) -> pa.Array:
            vocabulary = broadcast_vocabulary.value
            row_idx, term_idx, counts = count_feature_terms(texts, vocabulary["term"])
            matches = vocabulary.take(term_idx)
            matches = matches.append_column(
                "n_occurrences", pa.array(counts, pa.int32())
            )
            columns = [column.combine_chunks() for column in matches.columns]
            return pa.ListArray.from_arrays(
                pa.array(
                    np.searchsorted(row_idx, np.arange(len(texts) + 1)), pa.int32()
                ),
                pa.StructArray.from_arrays(columns, matches.column_names),
                mask=texts.is_null(),
            )

        return repartition_if_small(df).withColumn(
            output, match_terms(plain_text(col(text)))
        )

    def _join_matches(self, df: DataFrame, text: str, output: str) -> DataFrame:
        """Match each distinct text once via a join. Group size is bounded by one text's terms."""
        with_digest = df.withColumn("_digest", sha2(text, 256))
        term_counts = (
            with_digest.select("_digest", text)
            .distinct()
            .select("_digest", explode(feature_terms(col(text))).alias("term"))
            .groupBy("_digest", "term")
            .agg(count("*").cast("int").alias("n_occurrences"))
        )
        match = struct(*self._vocabulary.columns, "n_occurrences")
        matches = (
            lookup_join(term_counts, self._vocabulary, "term")
            .groupBy("_digest")
            .agg(sort_array(collect_list(match)).alias(output))
        )
        matches_or_empty = coalesce(output, array().cast(self._match_type))
        return (
            lookup_join(with_digest, matches, "_digest", "left")
            .withColumn(output, when(isnotnull(text), matches_or_empty))
            .drop("_digest")
        )


def _sum_match_weights(matches: str, name: str) -> Column:
    return aggregate(
        matches, lit(0.0), lambda acc, match: acc + match[name] * match["n_occurrences"]
    )
