"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct
from xxhash import xxh64_intdigest

from threadtone.llm.batches import iter_text_bytes
from threadtone.llm.byte_index import close_pairs
from threadtone.llm.components import connected_components
from threadtone.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    restore_columns_with_results,
    exclude_documents,
    make_working_copy,
)
from threadtone.plans.scratch import materialize
from threadtone.plans.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed integer of the bits set in over half of the XXH64 hashes of a text's shingles.

    A-Z are lowercased, and every occurrence of a shingle counts. A text shorter than a shingle is
    treated as one shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Fingerprints are deduplicated before the search,
    so a group of exact duplicates costs no more than a single document.

    Null and empty texts have fingerprint 0 and are matched like any other. Texts are not truncated.
    Duplicate rows each produce an output row. A null id sorts last, so it is only used if the
    component has no other id. Other columns are ignored, and empty input returns an empty result.
    """
    grouped_df = _with_representatives(
        with_document_key(make_working_copy(docs)), shingle_words, max_distance
    )
    return grouped_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`.

    All columns are preserved. Ties between rows with the same id and text are broken arbitrarily.
    """
    working_df = with_document_key(make_working_copy(docs))
    is_representative = (col("leader.order_id") == col("order_id")) & (
        col("leader.version") == col("version")
    )
    # Materialize only the duplicates' keys to avoid shuffling most of the texts.
    grouped = _with_representatives(working_df, shingle_words, max_distance).groupBy(
        *DOCUMENT_KEY, is_representative.alias("leads")
    )
    duplicates = materialize(
        grouped.count().where(~col("leads") | (col("count") > 1)), "duplicates"
    )
    deduped_df = exclude_documents(working_df, duplicates)
    duplicate_representatives = duplicates.where("leads")
    if not duplicate_representatives.isEmpty():
        deduped_df = deduped_df.unionByName(
            working_df.join(
                duplicate_representatives, DOCUMENT_KEY, "semi"
            ).dropDuplicates(DOCUMENT_KEY)
        )
    return restore_columns_with_results(docs, deduped_df, [])


def _with_representatives(
    df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``leader`` (its representative's key and id)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in iter_text_bytes(texts)],
            pa.int64(),
        )

    fingerprints = df.select(
        "doc_id", *DOCUMENT_KEY, simhash_udf("text").alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    doc_ref = struct(*DOCUMENT_KEY, "doc_id")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(doc_ref).alias("first"), count("*").alias("n_rows")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")

    components = connected_components(close_pairs(distinct_fingerprints, max_distance))
    members = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("root", coalesce("root", "fingerprint")), "members"
    )
    duplicate_groups = (
        members.groupBy("root")
        .agg(F.min("first").alias("leader"), F.sum("n_rows").alias("size"))
        .where(col("size") > 1)
    )
    representatives = lookup_join(
        members.select("fingerprint", "root"), duplicate_groups, "root"
    )
    representatives = materialize(
        representatives.select("fingerprint", "leader"), "leaders"
    )
    return lookup_join(fingerprints, representatives, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", doc_ref)
    )
