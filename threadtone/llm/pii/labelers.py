"""Noisy labeling functions that vote on PII spans using regexes, gazetteers and context."""

import ipaddress
import re
import zlib
from collections.abc import Callable
from typing import NamedTuple

from threadtone.llm.pii.gazetteers import (
    CARD_PREFIXES,
    CUES,
    TOP_LEVEL_DOMAINS,
    FAMILY_NAMES,
    GIVEN_NAMES,
    NON_PII_CUES,
    NON_PERSON_NAME_WORDS,
    KEY_PREFIXES,
    MONTHS,
    STREET_TYPES,
)
from threadtone.llm.pii.patterns import (
    HIGH_CONFIDENCE_KINDS,
    Span,
    extract_digits,
    is_card,
    is_phone,
)

YES, NO, ABSTAIN = 1, -1, 0
CONTEXT_CHARS = 48
CONTEXT_WORDS = 3
N_FEATURES = 1 << 18

LETTERS = re.compile(r"[^\W\d_]+")
# Formats that strongly indicate PII.
LIKELY_PII_PATTERNS = {
    "mailbox": re.compile(r".+"),
    "telephone": re.compile(r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"),
    "ssn": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "secret": re.compile(r"AKIA[0-9A-Z]{16}|[a-z]{2,4}_(?:live_)?[A-Za-z0-9]{24,}"),
}
# Common false positives of the candidate patterns.
NON_PII_PATTERNS = {
    "secret": re.compile(r"[A-Za-z][a-z]*(?:[-._][a-z]+)*(?:[(\[].*)?"),
    "name": re.compile(r"(\w+) \1"),
    "account": re.compile(r"([0-9])\1*|[0-9]{1,3}0{5,}"),
}


class Candidate(NamedTuple):
    """A span's kind and text, with the lowercase words in, before and after it."""

    kind: str
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def build_candidate(text: str, span: Span) -> Candidate:
    """Extract a span's text and context words for the labelers and the classifier."""
    kind, start, end = span
    value = text[start:end]
    before = LETTERS.findall(text[max(start - CONTEXT_CHARS, 0) : start].lower())
    after = LETTERS.findall(text[end : end + CONTEXT_CHARS].lower())
    words = LETTERS.findall(value.lower())
    return Candidate(kind, value, words, before[-CONTEXT_WORDS:], after[:CONTEXT_WORDS])


def telling_form(span: Candidate) -> int:
    """Regex: vote YES for high-confidence kinds and formats that strongly indicate PII."""
    pattern = LIKELY_PII_PATTERNS.get(span.kind)
    return (
        YES
        if span.kind in HIGH_CONFIDENCE_KINDS
        or pattern
        and pattern.fullmatch(span.value)
        else ABSTAIN
    )


def plain_form(span: Candidate) -> int:
    """Regex: vote NO for ordinary words, source code and numbers such as 1000000."""
    pattern = NON_PII_PATTERNS.get(span.kind)
    return NO if pattern and pattern.fullmatch(span.value) else ABSTAIN


def well_formed(span: Candidate) -> int:
    """Regex: vote based on checksum or format validation for the span's kind."""
    if span.kind in ("card", "account") and len(extract_digits(span.value)) >= 12:
        return YES if is_card(span.value) else NO
    if span.kind == "iban":
        iban = span.value.replace(" ", "")
        digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
        return YES if int(digits) % 97 == 1 else NO
    if span.kind == "secret":
        return NO if span.value.isalpha() else ABSTAIN
    if span.kind == "host":
        try:
            return NO if ipaddress.IPv6Address(span.value).is_reserved else YES
        except ValueError:
            return NO
    return NO if span.kind == "telephone" and not is_phone(span.value) else ABSTAIN


def given_name(span: Candidate) -> int:
    """Gazetteer: vote on whether a full name is a person's and starts with a known given name."""
    if span.kind != "name" or len(span.words) < 2:
        return ABSTAIN
    return (
        YES if span.words[0] in GIVEN_NAMES and impersonal_name(span) == ABSTAIN else NO
    )


def family_name(span: Candidate) -> int:
    """Gazetteer: vote YES for a person's name that ends with a known family name."""
    is_person_candidate = span.kind == "name" and impersonal_name(span) == ABSTAIN
    return YES if is_person_candidate and span.words[-1] in FAMILY_NAMES else ABSTAIN


def impersonal_name(span: Candidate) -> int:
    """Gazetteer: vote NO for names of locations, organisations and days of the week."""
    words = [*span.words, *(word for word in span.after[:1] if word != "the")]
    return (
        NO
        if span.kind == "name" and not NON_PERSON_NAME_WORDS.isdisjoint(words)
        else ABSTAIN
    )


def known_part(span: Candidate) -> int:
    """Gazetteer: vote based on street types, months, top-level domains and card or key prefixes."""
    if span.kind == "address":
        return NO if STREET_TYPES.isdisjoint(span.words[1:]) else YES
    if span.kind == "birthdate":
        return NO if span.words and MONTHS.isdisjoint(span.words) else ABSTAIN
    if span.kind in ("email", "mailbox"):
        return ABSTAIN if TOP_LEVEL_DOMAINS.isdisjoint(span.words[-1:]) else YES
    prefixes = {"card": CARD_PREFIXES, "secret": KEY_PREFIXES}.get(span.kind, ())
    return YES if span.value.startswith(prefixes) else ABSTAIN


def personal_cue(span: Candidate) -> int:
    """Context: vote YES if the span follows a context keyword for its kind."""
    preceding_words = (
        span.before[-2:] if span.kind in ("name", "secret") else span.before
    )
    return ABSTAIN if CUES[span.kind].isdisjoint(preceding_words) else YES


def impersonal_cue(span: Candidate) -> int:
    """Context: vote NO for a number or code after a keyword such as "version" or "invoice"."""
    is_number_or_code = span.kind not in ("name", "address", "email", "mailbox")
    return (
        NO
        if is_number_or_code and not NON_PII_CUES.isdisjoint(span.before[-2:])
        else ABSTAIN
    )


LABELERS: tuple[Callable[[Candidate], int], ...] = (
    telling_form,
    plain_form,
    well_formed,
    given_name,
    family_name,
    impersonal_name,
    known_part,
    personal_cue,
    impersonal_cue,
)


def apply_labelers(span: Candidate) -> list[int]:
    """Return one vote per labeler in :data:`LABELERS`."""
    return [labeler(span) for labeler in LABELERS]


def extract_features(span: Candidate) -> list[int]:
    """Return hashed shape and context features that supplement the labeler votes."""
    shape = re.sub(r"(.)\1+", r"\1", LETTERS.sub("a", re.sub("[0-9]", "9", span.value)))
    feature_names = [
        f"{span.kind} shaped {shape}",
        f"{span.kind} sized {len(span.value).bit_length()}",
        *(f"{span.kind} from {word}" for word in span.words[:1]),
        *(f"{span.kind} to {word}" for word in span.words[1:][-1:]),
        *(f"{span.kind} after {word}" for word in span.before),
        *(f"{span.kind} before {word}" for word in span.after),
    ]
    return [zlib.crc32(name.encode()) % N_FEATURES for name in feature_names]
