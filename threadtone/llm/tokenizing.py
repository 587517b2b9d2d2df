"""Load a tokenizer file and encode texts with it efficiently."""

import json
import os
from contextlib import suppress
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex for byte-level BPE. The group lets the branches without lookahead run as
# one automaton.
BYTE_LEVEL_SPLIT = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to U+0100 onward.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def read_definition(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file. Only the machine that launches the job needs the file.

    ``path`` defaults to :data:`DEFAULT_TOKENIZER` in the ``TOKENIZER_DIR`` directory.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from a JSON ``definition``, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes text with the tokenizer in a JSON ``definition``, without adding special tokens.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids four times as fast; offsets
    are then derived from token lengths. Other tokenizers fall back to the ``tokenizers`` library.

    Lookup tables are built lazily, so a new encoder is small enough to broadcast and each worker
    builds the tables once for all its tasks.
    """

    def __init__(self, definition: str):
        self._definition = definition

    def ids(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``."""
        ids = self._ranked_ids(text)
        return self._usual(text)[0] if ids is None else ids

    def ids_and_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the (start, end) span of code points that each token overlaps."""
        ids = self._ranked_ids(text)
        if ids is None:
            return self._usual(text)
        is_continuation = np.frombuffer(text.encode(), np.uint8) & 0xC0 == 0x80
        byte_to_char = np.cumsum(~is_continuation) - 1
        token_lengths = self._token_bytes[ids]
        ends = np.cumsum(token_lengths)
        return ids, np.column_stack(
            [byte_to_char[ends - token_lengths], byte_to_char[ends - 1] + 1]
        )

    @cached_property
    def _ranked(self) -> tiktoken.Encoding | None:
        return _to_tiktoken_encoding(json.loads(self._definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        encoding = self._ranked
        token_lengths = np.zeros(self._ranked.n_vocab, np.int64)
        for token in [
            *encoding.token_byte_values(),
            *map(str.encode, encoding.special_tokens_set),
        ]:
            token_lengths[encoding.encode_single_token(token)] = len(token)
        return token_lengths

    def _ranked_ids(self, text: str) -> np.ndarray | None:
        # tiktoken's regex engine fails on a run of a million spaces.
        with suppress(ValueError):
            return self._ranked and self._ranked.encode_to_numpy(
                text, allowed_special="all"
            )
        return None

    def _usual(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.uint32), np.array(encoding.offsets).reshape(
            -1, 2
        )


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert plain byte-level BPE with ids in merge order to ``tiktoken``; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    added_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(map(model.get, unsupported_options))
        and not any(
            token[name]
            for token in definition["added_tokens"]
            for name in unsupported_token_flags
        )
        and not any(
            next_token.startswith(token)
            for token, next_token in pairwise(sorted(added_tokens))
        )
    )
    if not is_plain_bpe:
        return None
    remapped_bytes = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
    codepoint_to_byte = {byte: byte for byte in VISIBLE_BYTES} | dict(
        enumerate(remapped_bytes, 0x100)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in zip(tokens, ids)
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )
