"""Find high-confidence PII spans and candidate spans with regular expressions.

Every pattern runs in linear time in the text length: none retries a match within a run of
characters on which it has already failed.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points, end exclusive."""

    kind: str
    start: int
    end: int


HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = (
    "mailbox",
    "host",
    "telephone",
    "ssn",
    "iban",
    "account",
    "secret",
    "birthdate",
    "address",
    "name",
)
KINDS = (*HIGH_CONFIDENCE_KINDS, *LEARNED_KINDS)

LOCAL_PART = r"[A-Za-z0-9._%+-]"
EMAIL = re.compile(rf"{LOCAL_PART}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_AT_RUN_START = re.compile(rf"(?<!{LOCAL_PART}){EMAIL.pattern}")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"
OBFUSCATED_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"

# Per kind: a line prefilter regex, and a pattern whose first capture group is the candidate span.
CANDIDATE_PATTERNS = {
    "mailbox": (
        r"[\[(]at[\])]",
        rf"(?<![\w.+-])([\w.+-]+ ?[\[(]at[\])] ?[\w-]+(?:{OBFUSCATED_DOT}[\w-]+)+)",
    ),
    "host": (
        r":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})\b",
    ),
    "telephone": (
        r"[ .-][0-9]{2}",
        r"(?<![\w.+-])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[0-9]{1,4}(?:[ /-][0-9]{2,8}){1,4})(?![\w-]|\.[0-9])",
    ),
    "ssn": (r"-[0-9]{2}-", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
    "iban": (
        r"[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
    ),
    "account": (r"[0-9]{6}", r"(?<![\w.+-])([A-Z]{0,2}[0-9]{6,19})(?![\w-]|\.[0-9])"),
    "secret": (
        r"[=:_]|AKIA",
        r"""(?:\w["']? ?[=:] ?["']?(?!//)|\b(?=AKIA|gh[pos]_|[sr]k_))([^\s"',;]{7,}[^\s"',;.])""",
    ),
    "birthdate": (
        r"(?:19|20)[0-9]{2}",
        r"\b([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
        rf"|(?:[0-9]{{1,2}} {CAPITALISED}|{CAPITALISED} [0-9]{{1,2}},) [0-9]{{4}})\b",
    ),
    "address": (
        r"[0-9] [A-ZÀ-Þ]",
        rf"(?<![\w.,-])([0-9]{{1,5}}(?: {CAPITALISED}){{2,4}})\b",
    ),
}
COMPILED_CANDIDATE_PATTERNS = {
    kind: tuple(map(re.compile, pair)) for kind, pair in CANDIDATE_PATTERNS.items()
}
# Except for names, spans only occur on lines with one of these characters. None crosses a newline.
CANDIDATE_LINE = re.compile(r"[0-9@=:\[(_][^\n]*")

FULL_NAME = re.compile(
    rf"{CAPITALISED}(?=((?: [A-Z]\.)? {CAPITALISED}(?:-{CAPITALISED})?)\b)"
)
TITLED_NAME = re.compile(
    rf"(?:Mrs?|Ms|Mme|Dr|Prof|Herr|Frau|Sra?)\.? ({CAPITALISED})\b"
)


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends with a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def is_ip(text: str) -> bool:
    """Return whether every dot-separated octet is at most 255."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card(text: str) -> bool:
    """Return whether ``text`` contains 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(text: str) -> bool:
    """Return whether ``text`` contains 9 to 15 digits."""
    return 9 <= len(extract_digits(text)) <= 15


NUMERIC_DETECTORS = (
    ("ip", IP, is_ip),
    ("card", CARD, is_card),
    ("phone", PHONE, is_phone),
)


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return spans of :data:`HIGH_CONFIDENCE_KINDS` and the candidates that do not overlap them.

    High-confidence spans are the leftmost non-overlapping matches for each kind. A match that
    fails validation is dropped, and its substrings are not retried.
    """
    high_confidence, candidates = [], list(_find_names(text))
    for line_match in CANDIDATE_LINE.finditer(text):
        line_bounds = text.rfind("\n", 0, line_match.start()) + 1, line_match.end()
        high_confidence += _find_emails(text, *line_bounds)
        for kind, pattern, is_valid in NUMERIC_DETECTORS:
            matches = pattern.finditer(text, *line_bounds)
            high_confidence += (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
        for kind, (prefilter, pattern) in COMPILED_CANDIDATE_PATTERNS.items():
            if prefilter.search(text, *line_bounds):
                matches = pattern.finditer(text, *line_bounds)
                candidates += (Span(kind, *match.span(1)) for match in matches)
    if high_confidence and candidates:
        covered_mask = bytearray(len(text))
        for _, start, end in high_confidence:
            covered_mask[start:end] = b"\1" * (end - start)
        candidates = [
            span
            for span in candidates
            if covered_mask.find(1, span.start, span.end) < 0
        ]
    return high_confidence, candidates


def _find_emails(text: str, start: int, end: int) -> Iterator[Span]:
    # An address can start inside a run of local-part characters only where the previous one ended.
    while text.find("@", start, end) >= 0:
        match = EMAIL.match(text, start, end) or EMAIL_AT_RUN_START.search(
            text, start, end
        )
        if not match:
            return
        yield Span("email", *match.span())
        start = match.end()


def _find_names(text: str) -> Iterator[Span]:
    def starts_at_word_boundary(match: re.Match) -> bool:
        return not text[match.start() - 1 : match.start()].isalnum()

    for match in filter(starts_at_word_boundary, FULL_NAME.finditer(text)):
        yield Span("name", match.start(), match.end(1))
    for match in filter(starts_at_word_boundary, TITLED_NAME.finditer(text)):
        yield Span("name", *match.span(1))
