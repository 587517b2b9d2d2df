"""Tests for sequence packing. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.builders import documents, prose, add_conflicting_columns
from threadtone.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from threadtone.llm.tokenizing import load_tokenizer, read_definition


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_tokenizer(read_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_chunk_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: list[int], sequence: int, length: int) -> int:
        remaining_gaps = (
            gap - length * (index == sequence) for index, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in Counter(remaining_gaps).items() if gap)

    rng = random.Random(0)
    packer = SumOfSquaresPacker(20)
    gaps = []
    for length in rng.choices(range(2, 21), k=600):
        candidates = [index for index, gap in enumerate(gaps) if gap >= length]
        sequence, offset = packer.place(length)
        if candidates:
            assert sequence in candidates
            assert sum_of_squares(gaps, sequence, length) == min(
                sum_of_squares(gaps, n, length) for n in candidates
            )
        else:
            gaps.append(20)
        assert offset == 20 - gaps[sequence]
        gaps[sequence] -= length


def test_sequence_count_is_close_to_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6, 1, 10_000).astype(int) % 2048 + 1
    packer = SumOfSquaresPacker(2048)
    for length in sorted(lengths.tolist(), reverse=True):
        packer.place(length)
    assert packer.n_sequences <= math.ceil(lengths.sum() / 2048) * 1.002


def test_packs_each_token_once_without_gaps_on_edge_cases(spark, no_broadcast, ids_of):
    rows = [(n, prose(n, n % 40)) for n in range(200)] + [
        (n, "copy") for n in range(200, 300)
    ]
    rows += [
        (300, None),
        (301, ""),
        (302, " a" * 63),
        (303, " a" * 64),
        (304, prose(0, 30_000)),
    ]
    rows += [(None, "no id"), (305, "<|endoftext|> 😀"), (306, "twice"), (306, "twice")]
    docs_df = add_conflicting_columns(documents(spark, rows), "length")
    packed_df = pack_documents(docs_df, capacity=64, documents_per_group=100)
    chunks = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        token_ids = np.array(ids_of(text), "<u4")
        for index, end in enumerate(range(len(token_ids), 0, -64)[::-1]):
            chunk = token_ids[max(end - 64, 0) : end]
            metadata = (doc_id, index, end - len(chunk), len(chunk))
            expected.append((*metadata, zlib.crc32(chunk), chunk.tobytes()))
    assert_rows_equal(
        [(*chunk[:5], bytes(chunk.token_ids)) for chunk in chunks], expected
    )

    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    assert len(chunks_by_sequence) <= sum(chunk.length for chunk in chunks) / 64 + 4
    for sequence in assemble_sequences(packed_df).collect():
        sequence_chunks = chunks_by_sequence.pop(sequence.sequence_id)
        *offsets, total = accumulate(sequence.lengths, initial=0)
        assert offsets == [chunk.offset for chunk in sequence_chunks] and total <= 64
        assert sequence.token_ids == b"".join(
            chunk.token_ids for chunk in sequence_chunks
        )
    assert not chunks_by_sequence

    layout_df = pack_documents(
        docs_df.coalesce(1), capacity=64, keep_ids=False, documents_per_group=100
    )
    assert_rows_equal(layout_df, [chunk[:-1] for chunk in chunks])


def test_empty_input_returns_no_sequences(spark):
    assert_rows_equal(assemble_sequences(pack_documents(documents(spark, {}))), [])
