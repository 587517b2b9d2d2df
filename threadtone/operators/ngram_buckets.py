"""Compute exact n-gram counts in hash buckets, whose number scales with the corpus size.

Most n-grams are rare, so shuffling one row per n-gram moves nearly as many rows as there are
occurrences. Instead, each batch of texts is counted with Arrow and emits one serialized row per
bucket. A task holds one batch or one bucket at a time, and neither grows with the corpus.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf

from threadtone.functions.batches import TEXT_TYPE, iter_ngrams_by_order
from threadtone.functions.text import NGRAM_ORDERS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_FIELDS = {"month": pa.date32(), "n": pa.int32(), "ngram": TEXT_TYPE}
COUNT_FIELDS = {"n_comments": pa.int64(), "n_occurrences": pa.int64()}
NGRAM_COUNTS_SCHEMA = pa.schema(KEY_FIELDS | COUNT_FIELDS)


def bucket_ngrams(texts: DataFrame, n_buckets: int) -> GroupedData:
    """Count n-grams in plain ``text`` per ``month``, bucketed for :func:`aggregate_bucket`."""

    def serialize_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.concat_batches(list(_count(batch)))
            buckets = _hash_to_bucket(counts["ngram"], n_buckets)
            counts, sizes = counts.take(np.argsort(buckets)), np.bincount(buckets)
            nonempty, starts = np.flatnonzero(sizes), np.cumsum(sizes) - sizes
            blobs = (
                counts.slice(starts[i], sizes[i]).serialize().to_pybytes()
                for i in nonempty
            )
            columns = {
                "bucket": nonempty.astype(np.int32),
                "counts": pa.array(blobs, pa.binary()),
            }
            yield pa.record_batch(columns)

    return _group_by_bucket(
        texts.mapInArrow(serialize_counts, "bucket int, counts binary"), n_buckets
    )


def bucket_terms(vocabulary: DataFrame, n_buckets: int) -> GroupedData:
    """Group vocabulary terms by hash bucket, co-partitioned with the matching n-grams."""

    @arrow_udf("int")
    def to_bucket(terms: pa.Array) -> pa.Array:
        return pa.array(_hash_to_bucket(terms.cast(TEXT_TYPE), n_buckets))

    return _group_by_bucket(
        vocabulary.select(to_bucket("term").alias("bucket"), "term"), n_buckets
    )


def aggregate_bucket(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts by month, order and n-gram into :data:`NGRAM_COUNTS_SCHEMA`."""
    batches = [
        pa.ipc.read_record_batch(blob.as_py(), NGRAM_COUNTS_SCHEMA)
        for blob in bucket["counts"]
    ]
    groups = (
        pa.Table.from_batches(batches, NGRAM_COUNTS_SCHEMA)
        .combine_chunks()
        .group_by([*KEY_FIELDS], False)
    )
    totals = groups.aggregate([(name, "sum") for name in COUNT_FIELDS])
    return totals.rename_columns({f"{name}_sum": name for name in COUNT_FIELDS})


def _group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    return df.repartitionById(n_buckets, "bucket").groupBy("bucket")


def _count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    batch = batch.sort_by("month")
    months = batch["month"].dictionary_encode("encode")
    for order, (row_idx, ngrams) in zip(
        NGRAM_ORDERS, iter_ngrams_by_order(batch["text"])
    ):
        encoded = ngrams.dictionary_encode()
        packed_keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32 | row_idx
        )
        ngram_id = packed_keys >> 32
        month_id = months.indices.to_numpy()[packed_keys & 0xFFFFFFFF]
        starts = np.flatnonzero(
            np.diff(ngram_id, prepend=-1) | np.diff(month_id, prepend=-1)
        )
        columns = [
            months.dictionary.take(month_id[starts]),
            np.full(len(starts), order, np.int32),
            encoded.dictionary.take(ngram_id[starts]),
            np.add.reduceat(
                np.diff(packed_keys, prepend=-1) > 0, starts, dtype=np.int64
            ),
            np.diff(starts, append=len(packed_keys)),
        ]
        yield pa.record_batch(columns, NGRAM_COUNTS_SCHEMA)


def _hash_to_bucket(strings: pa.LargeStringArray, n_buckets: int) -> np.ndarray:
    """Hash each string to a bucket by mixing each byte with its position and summing."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    byte_values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    hashes = np.arange(len(byte_values), dtype=np.uint32)
    hashes -= np.repeat(offsets[:-1].astype(np.uint32), np.diff(offsets))
    hashes <<= 8
    hashes |= byte_values
    hashes *= np.uint32(0x9E3779B1)
    hashes ^= hashes >> 15
    prefix_sums = np.zeros(len(byte_values) + 1, np.uint32)
    np.cumsum(hashes, dtype=np.uint32, out=prefix_sums[1:])
    return (np.diff(prefix_sums[offsets]) % n_buckets).astype(np.int32)
