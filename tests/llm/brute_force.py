"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + shingle_words]).encode(), 42).intdigest()
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_hamming_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    values = sorted(set(fingerprints))
    return [
        (left, right)
        for i, left in enumerate(values)
        for right in values[i + 1 :]
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def propagate_min_labels(
    labels: dict[int, int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = dict(labels)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def simhash_groups(
    docs: dict[int, str | None], max_distance: int = 2
) -> list[tuple[int, int, int]]:
    fingerprints = {doc_id: simhash(text) for doc_id, text in docs.items()}
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    group_ids = propagate_min_labels(
        min_doc_ids, find_hamming_pairs(min_doc_ids, max_distance)
    )
    return [(doc_id, value, group_ids[value]) for doc_id, value in fingerprints.items()]


def quality_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def deduplicate_words(
    docs: dict[int, str | None], window_size: int = 20
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(docs):
        words, duplicate_positions = split_words(docs[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            window = " ".join(words[start : start + window_size])
            if window in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def longest_common_subsequence(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for value in left:
        prev_row, row = row, [0]
        for i, candidate in enumerate(right):
            row.append(
                prev_row[i] + 1 if value == candidate else max(prev_row[i + 1], row[i])
            )
    return row[-1]


def find_unambiguous_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(char) for char in candidate if char.isdigit()]

    def is_luhn_valid(candidate: str) -> bool:
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda x: max(map(int, x.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda x: 12 <= len(extract_digits(x)) <= 19 and is_luhn_valid(x),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda x: 9 <= len(extract_digits(x)) <= 15,
        ),
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
