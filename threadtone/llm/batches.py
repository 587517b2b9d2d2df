"""Words and hashes of many texts at once, for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are several times the size of their text, so batches are taken in slices.
SLICE_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\v\f\r"


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts, of about :data:`SLICE_BYTES` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        is_run_start((np.cumsum(sizes) - sizes) // SLICE_BYTES)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8; a null text is empty."""
    for rows in iter_batch_slices(texts):
        yield from texts[rows].cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Each text as a string; a null text is empty, and invalid bytes become U+FFFD."""
    return (text.decode(errors="replace") for text in iter_text_bytes(texts))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.append(np.ones(min(len(values), 1), bool), values[1:] != values[:-1])


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """``range(count)`` for each of ``counts``, laid end to end."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` places lies in one of the half-open ranges."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, with the constants of SplitMix64's finaliser."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def word_spans(
    text: bytes, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """The byte offsets at which the words of a text start and end."""
    in_word = bytearray(b"\1" * 256)
    for separator in separators:
        in_word[separator] = 0
    inside = np.frombuffer(b"\0%b\0" % text.translate(in_word), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


@dataclass(frozen=True)
class HashedWords:
    """A 64-bit hash of every word. Those of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def of_row(self, row: int) -> np.ndarray:
        """The hashes of one text's words."""
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> HashedWords:
    """Split ``texts`` at ``separators``, which include the space, and hash every word."""
    pieces = list(iter_text_bytes(texts))
    joined = b" ".join([*pieces, b" " * 8])
    starts, ends = word_spans(joined, separators)
    bounds = np.searchsorted(
        starts, np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
    )
    eight_bytes_at = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        past_the_word = (np.maximum(8 - bytes_left, 0) << 3).view(np.uint64)
        return mix64(
            mix64(eight_bytes_at[offsets] << past_the_word) + bytes_left.view(np.uint64)
        )

    # A word's hash is the sum over its eight-byte chunks; most words have only one.
    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) >> 3
    word = np.repeat(long, more)
    skipped = (concat_ranges(more) + 1) << 3
    later = hash_chunks(starts[word] + skipped, lengths[word] - skipped)
    hashes[long] += np.add.reduceat(later, np.cumsum(more) - more)
    return HashedWords(hashes, bounds)
