"""Find duplicate hashes among billions and return their positions in each document.

A corpus produces several hashes per ten words, so one Spark row per hash would be many times
larger than the corpus. Hashes are instead shuffled as packed NumPy records, in one block per input
slice and bucket. Each slice is deduplicated map-side and emits one record per hash, so even a
passage shared by a third of the corpus causes little bucket skew.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from threadtone.llm.batches import mix64, is_run_start
from threadtone.plans.skew import get_shuffle_partitions

# Records a task compares at once. Also keeps collisions of short hashes rare at any corpus size.
RECORDS_PER_BUCKET = 1 << 20
BLOCKS_SCHEMA = "bucket int, is_settled boolean, records binary"
POSITION = np.dtype("<i4")

# Maps an input batch to records and the 64-bit hash that each ``digest`` was truncated from.
Hasher = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]


def find_repeated_runs(
    df: DataFrame,
    hasher: Hasher,
    record_dtype: np.dtype,
    max_records: int,
    include_first: bool,
) -> DataFrame:
    """Return each document's ``runs`` of positions whose hash also occurs at an earlier location.

    ``record_dtype`` has a ``digest``, optional extra hash bits in ``check``, a ``position``, and
    then the fields that identify and order documents, which become the other output columns. With
    ``include_first``, the first occurrence of a duplicate hash is also returned. Decode ``runs``
    with :func:`unpack_runs`. ``max_records`` is an estimated upper bound used to size the buckets.
    """
    n_partitions = get_shuffle_partitions(df)
    n_buckets = n_partitions * max(
        math.ceil(max_records / RECORDS_PER_BUCKET / n_partitions), 1
    )
    doc_fields = _document_fields(record_dtype)
    location_dtype = np.dtype(
        [(name, record_dtype[name]) for name in ("position", *doc_fields)]
    )

    def bucket_by_document(records: np.ndarray) -> pa.RecordBatch:
        records = records[np.argsort(records[doc_fields[0]], kind="stable")]
        return _build_blocks(
            records, mix64(records[doc_fields[0]].astype(np.uint64)), n_buckets, True
        )

    def hash_and_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records, hashes in (
            hashed for batch in batches for hashed in hasher(batch)
        ):
            is_first, duplicate_indices = _classify_occurrences(records, include_first)
            yield _build_blocks(
                records[is_first], hashes[is_first] >> np.uint64(32), n_buckets, False
            )
            yield bucket_by_document(records[duplicate_indices])

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_bucket = None
        for bucket, batch in _split_by_bucket(batches):
            if bucket != current_bucket:
                current_bucket = bucket
                seen = np.empty(0, record_dtype)
            is_resolved = batch["is_settled"].to_numpy(zero_copy_only=False)
            records = np.concatenate(
                [seen, _unpack(batch.filter(~is_resolved), record_dtype)]
            )
            is_first, duplicate_indices = _classify_occurrences(records, include_first)
            seen = records[is_first]
            duplicates = np.concatenate(
                [
                    _unpack(batch.filter(is_resolved), record_dtype),
                    records[duplicate_indices],
                ]
            )
            yield bucket_by_document(
                duplicates[list(location_dtype.names)].astype(location_dtype)
            )

    def encode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_runs(_unpack(batch, location_dtype))
            for _, batch in _split_by_bucket(batches)
        )

    def shuffle_by_bucket(blocks: DataFrame) -> DataFrame:
        return blocks.repartitionById(
            n_partitions, col("bucket") % n_partitions
        ).sortWithinPartitions("bucket")

    doc_schema = ", ".join(
        f"{name} {_sql_type(record_dtype[name])}" for name in doc_fields
    )
    # Map-side deduplication depends on a slice's rows, so task retries must produce the same slices.
    return (
        df.sortWithinPartitions(doc_fields[0])
        .mapInArrow(hash_and_bucket, BLOCKS_SCHEMA)
        .transform(shuffle_by_bucket)
        .mapInArrow(find_duplicates, BLOCKS_SCHEMA)
        .transform(shuffle_by_bucket)
        .mapInArrow(encode_runs, f"{doc_schema}, runs binary")
        .groupBy(*doc_fields)
        .agg(collect_set("runs").alias("runs"))
    )


def unpack_runs(runs: pa.Array) -> Iterator[np.ndarray]:
    """Yield each row's runs as unsorted (first, last) positions, or an empty array for a null."""
    for blocks in runs.to_pylist():
        yield np.frombuffer(b"".join(blocks or []), POSITION).reshape(-1, 2)


def _split_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches of blocks at bucket boundaries."""
    for batch in batches:
        bucket_ids = batch["bucket"].to_numpy()
        boundaries = [*np.flatnonzero(is_run_start(bucket_ids)), len(batch)]
        yield from (
            (bucket_ids[start], batch[start:end]) for start, end in pairwise(boundaries)
        )


def _document_fields(record_dtype: np.dtype) -> tuple[str, ...]:
    return record_dtype.names[record_dtype.names.index("position") + 1 :]


def _sql_type(field: np.dtype) -> str:
    return "bigint" if field.itemsize == 8 else "int"


def _mark_group_starts(records: np.ndarray, fields: tuple[str, ...]) -> np.ndarray:
    return np.logical_or.reduce([is_run_start(records[field]) for field in fields])


def _classify_occurrences(
    records: np.ndarray, include_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each hash's first occurrence and the indices of the duplicates to report."""
    order = np.argsort(records["digest"])
    is_new_digest = is_run_start(records["digest"][order])
    candidate_indices = order[~(is_new_digest & np.roll(is_new_digest, -1))]

    hash_fields = records.dtype.names[: records.dtype.names.index("position")]
    location_fields = (*_document_fields(records.dtype), "position")
    candidate_indices = candidate_indices[
        np.lexsort(
            [
                records[field][candidate_indices]
                for field in reversed(hash_fields + location_fields)
            ]
        )
    ]
    candidates = records[candidate_indices]
    is_first = _mark_group_starts(candidates, hash_fields)
    first_mask = np.ones(len(records), bool)
    first_mask[candidate_indices[~is_first]] = False
    if include_first:
        return first_mask, candidate_indices[~(is_first & np.roll(is_first, -1))]
    # A duplicate input row emits the same record twice, which is not an earlier occurrence.
    return (
        first_mask,
        candidate_indices[~is_first & _mark_group_starts(candidates, location_fields)],
    )


def _build_blocks(
    records: np.ndarray, hashes: np.ndarray, n_buckets: int, is_resolved: bool
) -> pa.RecordBatch:
    bucket_ids = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "is_settled": np.full(len(starts), is_resolved),
            "records": _pack(records[order], starts),
        }
    )


def _build_runs(locations: np.ndarray) -> pa.RecordBatch:
    doc_fields = _document_fields(locations.dtype)
    locations = locations[
        np.lexsort([locations[field] for field in locations.dtype.names])
    ]
    positions = locations["position"]
    is_doc_start = _mark_group_starts(locations, doc_fields)
    starts_run = is_doc_start | (np.diff(positions, prepend=0) > 1)
    runs = np.column_stack(
        [positions[starts_run], positions[np.roll(starts_run, -1)]]
    ).ravel()
    columns = {field: locations[field][is_doc_start] for field in doc_fields}
    return pa.record_batch(
        {**columns, "runs": _pack(runs, 2 * np.flatnonzero(is_doc_start[starts_run]))}
    )


def _unpack(blocks: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(
        b"".join(blocks["records"].to_numpy(zero_copy_only=False)), dtype
    )


def _pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialize ``values`` to a binary array with one element per index in ``starts``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)
