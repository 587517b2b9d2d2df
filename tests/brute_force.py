"""Brute-force reference implementations of text processing and scoring."""

import math
import re
from itertools import groupby

PUNCTUATION = "?.,!:;"


def strip_markup(text: str) -> str:
    text = re.sub(r"[\n\t]", " ", text)
    segments, offset = [], 0
    for match in re.finditer(r"__|[*#\[\]]|\((https?:|www\.)", text):
        end = text.find(")", match.end()) + 1 if match[1] else match.end()
        if end and match.start() >= offset:
            segments.append(text[offset : match.start()])
            offset = end
    text = "".join(segments) + text[offset:]
    last_dot = text.rfind(".")
    for url in re.finditer(r"https?://|www\.", text):
        if url.end() <= last_dot:
            return text[: url.start()] + re.sub(r"^[a-z]*", "", text[last_dot + 1 :])
    return text


def tokens(text: str) -> list[str]:
    result = []
    for raw_token in strip_markup(text).split():
        word = raw_token.strip(PUNCTUATION)
        prefix, word, suffix = (
            raw_token.partition(word) if word else (raw_token, "", "")
        )
        result += filter(None, [*prefix, word.lower(), *suffix])
    return result


def phrases(text: str) -> list[list[str]]:
    runs = groupby(tokens(text), key=lambda token: token in set(PUNCTUATION))
    return [list(run) for is_punctuation, run in runs if not is_punctuation]


def ngrams(text: str, n: int) -> list[str]:
    return [
        "_".join(phrase[start : start + n])
        for phrase in phrases(text)
        for start in range(len(phrase) - n + 1)
    ]


def feature_terms(text: str) -> list[str]:
    ngram_lists = [ngrams(text, n) for n in (1, 2, 3)]
    return [
        *map(" ".join, ngram_lists),
        *(term for terms in ngram_lists for term in terms or [""]),
    ]


def probability(text: str, intercept: float, weights: dict[str, float]) -> float:
    margin = intercept + sum(weights.get(term, 0.0) for term in feature_terms(text))
    return (1 + math.tanh(margin / 2)) / 2


def auc(labeled_scores: list[tuple[int, float]]) -> float | None:
    positives = [score for label, score in labeled_scores if label == 1]
    negatives = [score for label, score in labeled_scores if label == 0]
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    return sum(pair_scores) / len(pair_scores) if pair_scores else None
