"""Latent semantic analysis (LSA) passage embeddings using TF-IDF and a distributed randomised SVD."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, spark_partition_id

from threadtone.llm.batches import (
    WHITE_SPACE,
    HashedWords,
    concat_ranges,
    hash_words,
    iter_batch_slices,
    is_run_start,
)

# Number of hash buckets for words. Bounds the size of every collected or broadcast array.
N_TERMS = 1 << 18
# Term id used to pad the last passage of a text. Its weight is 0.
PADDING = N_TERMS
# A passage is two strides long, so adjacent passages overlap by half.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

SEPARATORS = WHITE_SPACE + string.punctuation.encode()
WIDE_PUNCTUATION = (
    r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}\x{ff01}-\x{ff0f}\x{ff1f}]"
)
# Scripts that are written without spaces; each character counts as a word.
UNSPACED = r"[\x{3040}-\x{30ff}\x{3400}-\x{9fff}]"

# Extra components beyond the target rank, and subspace iterations. Both improve SVD accuracy.
OVERSAMPLING = 16
SVD_PASSES = 3
PASSAGES_AT_ONCE = 8192
VECTORS_AT_ONCE = 512
WIDTH_STEP = 1.25
TERMS_PER_BLOCK = 1024
TASKS_PER_SUM = 64


def hash_normalized_words(texts: pa.Array) -> HashedWords:
    """Split ``texts`` into words and hash them, ignoring case and punctuation."""
    spaced = pc.replace_substring_regex(
        texts, f"({UNSPACED})|{WIDE_PUNCTUATION}", r" \1 "
    )
    return hash_words(pc.utf8_lower(spaced), SEPARATORS)


def to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a term id."""
    return (hashes & np.uint64(N_TERMS - 1)).astype(np.int32)


@dataclass(frozen=True)
class Passages:
    """Overlapping passages for a batch of texts. A text without words has no passages.

    Passage ``i`` is rows ``first[i]`` and ``first[i] + 1`` of ``strides``, a matrix of term ids,
    and begins at word ``starts[i]`` of text ``rows[i]``.
    """

    strides: np.ndarray
    first: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @property
    def terms(self) -> np.ndarray:
        """The term ids of each passage, padded to :data:`PASSAGE_WORDS`."""
        return np.hstack([self.strides[self.first], self.strides[self.first + 1]])


def split_passages(words: HashedWords) -> Passages:
    """Split tokenised texts into overlapping :class:`Passages`."""
    counts = words.counts
    n_strides = np.where(counts > 0, np.maximum(-(-counts // STRIDE), 2), 0)
    first_stride = np.cumsum(n_strides) - n_strides
    padded_terms = np.full(n_strides.sum() * STRIDE, PADDING, np.int32)
    offsets = np.repeat(first_stride * STRIDE - words.bounds[:-1], counts)
    padded_terms[np.arange(len(offsets)) + offsets] = to_term_ids(words.hashes)
    n_passages = np.maximum(n_strides - 1, 0)
    rows = np.repeat(np.arange(len(counts)), n_passages)
    passage_idx = concat_ranges(n_passages)
    return Passages(
        padded_terms.reshape(-1, STRIDE),
        first_stride[rows] + passage_idx,
        rows,
        passage_idx * STRIDE,
    )


def compute_idf(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed inverse document frequency, and the document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_TERMS + 1, np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            words = hash_normalized_words(texts)
            doc_term_keys = np.sort(words.rows * N_TERMS + to_term_ids(words.hashes))
            counts += np.bincount(
                doc_term_keys[is_run_start(doc_term_keys)] & (N_TERMS - 1),
                minlength=len(counts),
            )
            counts[PADDING] += len(texts)
        seen_terms = np.flatnonzero(counts)
        yield pa.record_batch(
            {"term": seen_terms.astype(np.int32), "n": counts[seen_terms]}
        )

    doc_freqs = docs.select("text").mapInArrow(
        count_doc_frequencies, "term int, n bigint"
    )
    doc_freqs = doc_freqs.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_TERMS + 1)
    counts[doc_freqs["term"].to_numpy()] = doc_freqs["n"].to_numpy()
    weights = np.log((counts[PADDING] + 2) / (counts + 1)).astype(np.float32)
    weights[PADDING] = 0
    return weights, int(counts[PADDING])


@dataclass(frozen=True)
class LatentSpace:
    """Embedding table mapping term ``t`` to ``vectors[rows[t]]``; row 0 (unknown terms) is zero."""

    rows: np.ndarray
    vectors: np.ndarray

    def embed(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Sum each passage's term vectors and return the unit vectors and original L2 norms."""
        vector_rows = self.rows[passages.strides]
        stride_vectors = np.empty((len(vector_rows), self.vectors.shape[1]), np.float32)
        # Small chunks keep the gathered vectors in the CPU cache.
        for start in range(0, len(vector_rows), 64):
            chunk = slice(start, start + 64)
            self.vectors.take(vector_rows[chunk].T, axis=0).sum(
                axis=0, out=stride_vectors[chunk]
            )
        embeddings = stride_vectors[passages.first]
        embeddings += stride_vectors[passages.first + 1]
        norms = np.maximum(
            np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings)), 1e-12
        )
        embeddings /= norms[:, None]
        return embeddings, norms


def fit_latent_space(
    passages: DataFrame,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    rank: int,
    corpus: DataFrame | None = None,
) -> LatentSpace:
    """Fit the top ``rank`` components of the TF-IDF matrix of stored ``passages`` and ``corpus``.

    Each DataFrame has either the ``terms`` of one passage per row, or a ``text`` column to split
    into passages. The matrix has one column per ``vocabulary`` term and one row per passage. Rows
    are L2-normalised, and a larger corpus is downweighted to the same total weight as ``passages``.

    Subspace iteration over ``passages`` finds a basis, and the full matrix is approximated from
    its product with that basis (Nyström's method; Halko et al., 2011). The corpus is therefore
    scanned only once, and the matrix stays on the executors.

    Components are divided by their singular values so that none dominates cosine similarity. The
    divisor is floored at 1: the weakest components distinguish near-duplicates and must not be
    amplified.
    """
    rows = np.zeros(N_TERMS + 1, np.int32)
    rows[vocabulary] = np.arange(1, len(vocabulary) + 1)
    noise = np.random.default_rng(0).standard_normal(
        (len(vocabulary) + 1, rank + OVERSAMPLING)
    )
    sketch = noise
    for _ in range(SVD_PASSES):
        # Noise completes the basis when too few passages make the sketch rank-deficient.
        basis = np.linalg.qr(sketch + 1e-5 * noise[:, : sketch.shape[1]])[0].astype(
            np.float32
        )
        sketch, n_passages = _gram_product(passages, rows, idf, basis)
    if corpus is not None:
        corpus_sketch, n_corpus_passages = _gram_product(corpus, rows, idf, basis)
        sketch += corpus_sketch * (n_passages / max(n_corpus_passages, n_passages))
    eigenvalues, eigenvectors = _significant_eigenpairs(basis.T @ sketch)
    factor = sketch @ (eigenvectors / np.sqrt(eigenvalues))
    eigenvalues, eigenvectors = _significant_eigenpairs(factor.T @ factor)
    singular_values = np.sqrt(eigenvalues[-rank:])
    vectors = factor @ (
        eigenvectors[:, -rank:] / (singular_values * np.maximum(singular_values, 1))
    )
    return LatentSpace(
        rows, (vectors * np.append(0, idf[vocabulary])[:, None]).astype(np.float32)
    )


def _significant_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues above rounding error, ascending, and eigenvectors."""
    values, vectors = np.linalg.eigh(matrix)
    is_significant = values > 1e-5 * values.max()
    return values[is_significant], vectors[:, is_significant]


def _gram_product(
    passages: DataFrame, rows: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return ``A.T @ A @ basis`` and the row count of the TF-IDF matrix ``A``.

    Spark aggregates the partial products block by block.
    """
    broadcast_arrays = passages.sparkSession.sparkContext.broadcast((rows, idf, basis))

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_rows, term_weights, local_basis = broadcast_arrays.value
        total, n_passages = np.zeros_like(local_basis), 0
        for chunk in (chunk for batch in batches for chunk in _iter_passages(batch)):
            for start in range(0, len(chunk.first), PASSAGES_AT_ONCE):
                first_strides = chunk.first[start : start + PASSAGES_AT_ONCE]
                strides = chunk.strides[first_strides[0] : first_strides[-1] + 2]
                _add_product(
                    total,
                    strides,
                    first_strides - first_strides[0],
                    term_rows,
                    term_weights,
                    local_basis,
                )
            n_passages += len(chunk.first)
        starts = range(0, len(total), TERMS_PER_BLOCK)
        blocks = [total[start : start + TERMS_PER_BLOCK].tobytes() for start in starts]
        yield pa.record_batch(
            {"start": starts, "values": blocks, "n": [n_passages] * len(starts)}
        )

    def sum_blocks(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(block, np.float32)
            for block in sorted(partials["values"].to_pylist())
        )
        sums = {"values": [total.tobytes()], "n": [pc.sum(partials["n"]).as_py()]}
        return pa.table({"start": partials["start"][:1], **sums})

    schema = "start bigint, values binary, n bigint"
    # Aggregate in two stages so that no single group receives a block from every task.
    task_group = floor(spark_partition_id() / TASKS_PER_SUM)
    partials = passages.mapInArrow(compute_partial_product, schema).withColumn(
        "team", task_group
    )
    partials = partials.groupBy("start", "team").applyInArrow(sum_blocks, schema)
    blocks = (
        partials.groupBy("start")
        .applyInArrow(sum_blocks, schema)
        .toArrow()
        .sort_by("start")
    )
    broadcast_arrays.destroy()
    if not len(blocks):
        return np.zeros(basis.shape), 0
    product = np.frombuffer(b"".join(blocks["values"].to_pylist()), np.float32)
    return product.reshape(basis.shape).astype(np.float64), blocks["n"][0].as_py()


def _iter_passages(batch: pa.RecordBatch) -> Iterator[Passages]:
    if "text" in batch.column_names:
        texts = batch["text"]
        yield from (
            split_passages(hash_normalized_words(texts[rows]))
            for rows in iter_batch_slices(texts)
        )
    else:
        rows = np.arange(len(batch))
        terms = batch["terms"].flatten().to_numpy()
        yield Passages(terms.reshape(-1, STRIDE), 2 * rows, rows, np.zeros_like(rows))


def _squared_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each passage's TF-IDF vector."""
    terms = np.sort(terms, axis=1).T.copy()
    # Square the term frequencies incrementally: n**2 is the sum of the first n odd numbers.
    increments = np.ones(terms.shape, np.uint8)
    for pos in range(1, len(terms)):
        increments[pos] += (terms[pos] == terms[pos - 1]) * (increments[pos - 1] + 1)
    return (increments * idf.take(terms) ** 2).sum(axis=0)


def _add_product(
    total: np.ndarray,
    terms: np.ndarray,
    first_strides: np.ndarray,
    rows: np.ndarray,
    idf: np.ndarray,
    basis: np.ndarray,
) -> None:
    """Add the Gram product of a chunk of passages to ``total`` in place.

    ``terms`` has one stride per row, and ``first_strides`` gives each passage's first row. A stride
    shared by two passages is processed only once.
    """
    columns = rows.take(terms)
    weights = idf.take(terms)
    scale = np.zeros((len(terms) - 1, 1), np.float32)
    scale[first_strides, 0] = 1 / _squared_norms(
        np.hstack([terms[first_strides], terms[first_strides + 1]]), idf
    )
    stride_vectors = _weighted_sums(basis, columns, weights)
    projected = stride_vectors[:-1] + stride_vectors[1:]
    projected *= scale
    stride_vectors[0], stride_vectors[-1] = projected[0], projected[-1]
    np.add(projected[:-1], projected[1:], out=stride_vectors[1:-1])

    # Out-of-vocabulary terms share column 0, each with its own weight.
    total[0] += (weights * (columns == 0)).sum(axis=1) @ stride_vectors
    positions = np.flatnonzero(columns)
    packed_keys = np.sort(columns.ravel()[positions].astype(np.int64) << 32 | positions)
    segment_ids = packed_keys >> 32
    positions = packed_keys & 0xFFFFFFFF
    _add_segment_sums(
        total,
        segment_ids,
        stride_vectors,
        positions // STRIDE,
        weights.ravel()[positions],
    )


def _add_segment_sums(
    total: np.ndarray,
    segment_ids: np.ndarray,
    vectors: np.ndarray,
    rows: np.ndarray,
    values: np.ndarray,
) -> None:
    """Add each ``values[i] * vectors[rows[i]]`` to ``total[segment_ids[i]]``.

    ``segment_ids`` must be sorted.
    """
    starts = np.flatnonzero(is_run_start(segment_ids))
    counts = np.diff(starts, append=len(segment_ids))
    # Bucket segments by length and pad each bucket to one width, so it is summed as one matrix.
    widths = np.ceil(WIDTH_STEP ** np.ceil(np.log(counts) / np.log(WIDTH_STEP))).astype(
        np.int64
    )
    for width in np.unique(widths):
        in_bucket = widths == width
        offsets = np.arange(width)
        positions = starts[in_bucket, None] + offsets
        padded = values.take(positions, mode="clip") * (
            offsets < counts[in_bucket, None]
        )
        sums = _weighted_sums(vectors, rows.take(positions, mode="clip"), padded)
        total[segment_ids[starts[in_bucket]]] += sums


def _weighted_sums(
    vectors: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute ``values[i] @ vectors[rows[i]]`` for each ``i``, in chunks that fit the CPU cache."""
    sums = np.empty((len(rows), 1, vectors.shape[1]), np.float32)
    chunk_size = max(VECTORS_AT_ONCE // rows.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.matmul(
            values[chunk, None], vectors.take(rows[chunk], axis=0), out=sums[chunk]
        )
    return sums[:, 0]
