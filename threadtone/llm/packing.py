"""Pack tokenised documents into fixed-length training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts open sequences by remaining capacity (gap), and assigns
each piece so as to minimise the sum of the squared counts. This keeps gaps of all sizes available,
so later pieces can find an exact fit. Pieces are processed longest first, and a new sequence is
opened only if none has room, because a finite corpus may never fill gaps created in advance.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threadtone.llm.batches import iter_texts, iter_batch_slices
from threadtone.llm.documents import DOCUMENT_COLUMNS, make_working_copy
from threadtone.llm.sharing import broadcast_model
from threadtone.llm.tokenizing import Encoder, read_definition

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
# Approximate number of documents per packing group, with one group per task. Each group leaves
# about one sequence out of thousands partly empty.
DOCUMENTS_PER_GROUP = 16_384
# Number of low bits of a sequence id that hold its index in the group; the rest hold the group id.
SEQUENCE_BITS = 32

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)


class SumOfSquaresPacker:
    """Online bin packer that tracks only the sequences with remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_sequences = 0
        self._with_gap: dict[int, list[int]] = defaultdict(list)
        # Number of open sequences per gap size. Full sequences are excluded, so index 0 stays 0.
        self._counts = np.zeros(capacity, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset."""
        gap = self._best_gap(length)
        if gap == self.capacity:
            sequence_idx = self.n_sequences
            self.n_sequences += 1
        else:
            sequence_idx = self._with_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._with_gap[gap - length].append(sequence_idx)
            self._counts[gap - length] += 1
        return sequence_idx, self.capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the smallest gap that minimises the sum of squares, or ``capacity`` if none fits."""
        gaps = np.flatnonzero(self._counts[length:]) + length
        if not len(gaps):
            return self.capacity
        cost_increase = 2 * self._counts[gaps - length] + (gaps > length)
        cost_decrease = 2 * self._counts[gaps] - 1
        return int(gaps[np.argmin(cost_increase - cost_decrease)])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
    keep_ids: bool = True,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Tokenise ``docs`` and assign each piece to a sequence of up to ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``separator_id``. Only documents longer
    than ``capacity`` are split, with every piece but the first filling a whole sequence. Returns
    one row per piece, with:

    - ``doc_id``, ``piece`` (zero-based), ``start`` in the document, and ``length``;
    - ``ids_crc32``, the checksum of its token ids encoded as little-endian 32-bit integers;
    - ``sequence_id``, and ``offset`` in that sequence, where pieces are contiguous from 0;
    - ``token_ids``, the encoded bytes; set ``keep_ids`` to false to return only the layout.

    A null or empty text yields only the separator. Texts are not truncated. Every row is packed,
    including duplicates and rows with a null id. Ties in length are broken by id, so the layout is
    deterministic. Other columns are ignored. Empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for a token")
    broadcast_encoder = broadcast_model(
        docs.sparkSession, Encoder(read_definition(tokenizer_path))
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[rows]
            for input_batch in batches
            for rows in iter_batch_slices(input_batch["text"])
        ):
            pieces = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), iter_texts(batch["text"])
            ):
                token_ids = np.append(
                    broadcast_encoder.value.ids(text), separator_id
                ).astype("<u4")
                ends = range(
                    (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
                )
                for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
                    pieces.append(
                        (
                            doc_id,
                            piece_idx,
                            start,
                            end - start,
                            token_ids[start:end].tobytes(),
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), PIECES_SCHEMA)

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        packer = SumOfSquaresPacker(capacity)
        for group_ids, lengths in batches:
            sequence_indices, offsets = np.array(
                [packer.place(n) for n in lengths.to_pylist()]
            ).T
            sequence_ids = (
                group_ids.to_numpy().astype(np.int64) << SEQUENCE_BITS
                | sequence_indices
            )
            yield pa.StructArray.from_arrays(
                [sequence_ids, offsets], ["sequence_id", "offset"]
            )

    piece_key = ["doc_id", "piece", "ids_crc32"]
    n_groups = max(math.ceil(docs.count() / documents_per_group), 1)
    # Each assignment depends on the preceding rows. Marking the UDF nondeterministic stops Spark
    # from moving the sort or a filter past it. The UDF receives lengths, not token ids.
    return (
        make_working_copy(docs)
        .select(*DOCUMENT_COLUMNS)
        .mapInArrow(tokenize_and_split, from_arrow_schema(PIECES_SCHEMA))
        .withColumn("ids_crc32", crc32("token_ids"))
        .withColumn("group", pmod(xxhash64(*piece_key), lit(n_groups)).cast("int"))
        .drop(*([] if keep_ids else ["token_ids"]))
        .repartitionById(n_groups, "group")
        .sortWithinPartitions(desc("length"), *piece_key)
        .withColumn("place", assign_sequences.asNondeterministic()("group", "length"))
        .select(
            *PIECES_SCHEMA.names[:-1],
            "ids_crc32",
            "place.*",
            *(["token_ids"] if keep_ids else []),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into one row per ``sequence_id``.

    Each row has the concatenated ``token_ids``, plus the ``doc_ids`` and ``lengths`` of its pieces
    in order, from which a trainer builds its attention mask.
    """
    piece = struct("offset", "doc_id", "length", "token_ids")
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
