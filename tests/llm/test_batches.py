"""Tests for the word kernels and the fast encoder. All texts are synthetic."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from threadtone.llm import batches
from threadtone.llm.tokenizing import DEFAULT_TOKENIZER, Encoder

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\x00 　.'1aBéß中😀",
    "  ",
    "'ll",
    "12345678",
    "abcdefgh",
    "<|turn|>",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)


@settings(database=None, deadline=None)
@given(st.lists(st.none() | TEXTS, max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = batches.hash_words(pa.array(texts, pa.string()))
    expected = [brute_force.split_words(text) for text in texts]
    assert actual.counts.tolist() == [len(words) for words in expected]
    words = sum(expected, [])
    hashes = actual.hashes.tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_slices_cover_batch_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    texts = pa.array(["ab", None, "cd", "a very long one", "", "e"])
    assert list(batches.iter_batch_slices(texts)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(batches.iter_batch_slices(texts[:0])) == []


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_ids_and_offsets(name):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    tokenizer.add_special_tokens(["<|turn|>"])
    encoder = Encoder(tokenizer.to_str())

    def assert_matches_tokenizer(text: str) -> None:
        expected = tokenizer.encode(text, add_special_tokens=False)
        ids, spans = encoder.ids_and_spans(text)
        assert ids.tolist() == encoder.ids(text).tolist() == expected.ids
        assert list(map(tuple, spans.tolist())) == expected.offsets

    settings(database=None, deadline=None, max_examples=500)(
        given(TEXTS)(assert_matches_tokenizer)
    )()
    vocabulary_text = tokenizer.decode(list(range(49_000)))
    for text in (
        "",
        "a <|endoftext|> b",
        "a" * 50_000,
        " " * 1_100_000 + "x",
        vocabulary_text,
    ):
        assert_matches_tokenizer(text)
