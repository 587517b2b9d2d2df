"""Clean comment text and split it into tokens, phrases, n-grams and feature terms.

Every function transforms a string column using built-in expressions, runs in time linear in the
text length, and returns null for null input. ``url`` is the regex for the bare URLs to remove;
anything it captures in a group named ``kept`` is preserved.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    collate,
    concat,
    flatten,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

# The punctuation marks that end a phrase.
PUNCTUATION = "?.,!:;"
# Unicode whitespace and the four ASCII separator controls, for use inside a character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
NGRAM_ORDERS = (1, 2, 3)
NGRAM_SEPARATOR = "_"

# Each pattern starts with a single-character check so the regex engine can skip plain text quickly.

# Markdown emphasis, headings and brackets.
EMPHASIS = r"(?=[_*#\[\]])(?:__|[*#\[\]])"
# EMPHASIS plus link targets. The link text is preserved.
MARKUP = r"(?=[_*#\[\](])(?:__|[*#\[\]]|\((?:https?:|www\.)[^)]*+\))"
# Matches from the first URL through the last dot, including prose. Saved models depend on this.
# If no dot follows a URL, one match preserves the remaining text to avoid rescanning it per URL.
GREEDY_URL = r"(?s)(?=[hw])(?:(?:https?://|www\.).*\.[a-z]*|(?<kept>https?://.*))"
# Matches each URL up to the next whitespace.
NARROW_URL = rf"(?=[hw])(?:https?://|www\.)[^{WHITE_SPACE}]*"
# Whitespace other than the plain space.
NON_SPACE_WHITESPACE = rf"[^ -~](?<=[{WHITE_SPACE}])"
# Punctuation at a word boundary: it follows a previous match or a space, or it starts a run of
# punctuation that extends to the end of the word.
BOUNDARY_PUNCTUATION = rf"(?=[{PUNCTUATION}])(?:\G|(?<= )|(?<![{PUNCTUATION}])(?=[{PUNCTUATION}]++(?![^ ])))."


def strip_markup(text: Column, url: str = GREEDY_URL) -> Column:
    """Remove markdown and URLs, and replace newlines and tabs with spaces."""
    return regexp_replace(_remove_markup_and_urls(text, url), r"[\n\t]", " ")


def plain_text(text: Column, url: str = GREEDY_URL) -> Column:
    """Remove markdown and URLs, and lowercase the text for tokenization."""
    # The root collation makes lowercasing independent of the JVM's locale.
    return collate(
        lower(collate(_remove_markup_and_urls(text, url), "UNICODE")), "UTF8_BINARY"
    )


def tokens(text: Column, url: str = GREEDY_URL) -> Column:
    """Split text into word and punctuation tokens, leaving words such as ``1,000`` intact."""
    return array_remove(split(_tokenize_to_string(text, url), " "), "")


def is_mark(token: Column) -> Column:
    """Return whether a token is punctuation rather than a word."""
    # No word consists only of punctuation, and inside a lambda this is far cheaper than isin.
    return lit(PUNCTUATION).contains(token)


def words(text: Column, url: str = GREEDY_URL) -> Column:
    """Return the tokens, excluding punctuation."""
    return F.filter(tokens(text, url), lambda token: ~is_mark(token))


def phrases(text: Column, url: str = GREEDY_URL) -> Column:
    """Return the words of each punctuation-delimited phrase, as ``array<array<string>>``."""
    segments = split(_tokenize_to_string(text, url), f" [{PUNCTUATION}] ")
    phrase_words = transform(
        segments, lambda segment: array_remove(split(segment, " "), "")
    )
    return F.filter(phrase_words, lambda phrase: size(phrase) > 0)


def ngram_slots(text: Column, url: str = GREEDY_URL) -> Column:
    """Return three arrays holding the unigram, bigram and trigram that start at each token.

    An element is null if the n-gram would include punctuation or extend past the end of the text.
    """
    return _ngram_slots(tokens(text, url))


def sanitize(text: Column, url: str = GREEDY_URL) -> Column:
    """Return ``struct<parsed_text, unigrams, bigrams, trigrams>`` of space-separated strings."""

    def build_struct(token_array: Column) -> Column:
        return _let(
            _ngram_strings(token_array),
            lambda ngram_strings: struct(
                array_join(token_array, " ").alias("parsed_text"),
                ngram_strings[0].alias("unigrams"),
                ngram_strings[1].alias("bigrams"),
                ngram_strings[2].alias("trigrams"),
            ),
        )

    return when(text.isNotNull(), _let(tokens(text, url), build_struct))


def feature_terms(text: Column, url: str = GREEDY_URL) -> Column:
    """Return the bag of terms used as classifier input, including duplicates.

    It contains the full unigram, bigram and trigram strings, followed by the individual n-grams.
    An order with no n-grams therefore adds the empty term twice, which signals to the model that
    the text is very short.
    """

    def append_ngrams(ngram_strings: Column) -> Column:
        return concat(ngram_strings, split(array_join(ngram_strings, " "), " "))

    return when(
        text.isNotNull(), _let(_ngram_strings(tokens(text, url)), append_ngrams)
    )


def ngram_terms(text: Column, max_order: int, url: str = GREEDY_URL) -> Column:
    """Return the n-grams up to ``max_order``, a simpler alternative to :func:`feature_terms`."""
    ngrams = flatten(F.slice(ngram_slots(text, url), 1, max_order))
    return F.filter(ngrams, lambda ngram: ngram.isNotNull())


def _remove_markup_and_urls(text: Column, url: str) -> Column:
    # Skip link matching after the last ")", where each unclosed link would scan to the end.
    tail = substring_index(text, ")", -1)
    head = left(text, length(text) - length(tail))
    stripped = concat(
        regexp_replace(head, MARKUP, ""), regexp_replace(tail, EMPHASIS, "")
    )
    return regexp_replace(stripped, url, "${kept}" if "(?<kept>" in url else "")


def _tokenize_to_string(text: Column, url: str) -> Column:
    """Return the tokens as one string, padding each punctuation token with a space on each side."""
    normalized = regexp_replace(plain_text(text, url), NON_SPACE_WHITESPACE, " ")
    return regexp_replace(normalized, BOUNDARY_PUNCTUATION, " $0 ")


def _ngram_slots(token_array: Column) -> Column:
    def extend_ngrams(ngrams: Column, unigrams: Column, order: int) -> Column:
        next_words = F.slice(unigrams, order, size(unigrams))
        return zip_with(
            ngrams, next_words, lambda a, b: concat(a, lit(NGRAM_SEPARATOR), b)
        )

    return _let(
        transform(token_array, lambda token: when(~is_mark(token), token)),
        lambda unigrams: _let(
            extend_ngrams(unigrams, unigrams, 2),
            lambda bigrams: array(
                unigrams, bigrams, extend_ngrams(bigrams, unigrams, 3)
            ),
        ),
    )


def _ngram_strings(token_array: Column) -> Column:
    return transform(_ngram_slots(token_array), lambda ngrams: array_join(ngrams, " "))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluated once; Spark lambdas lack subexpression elimination."""
    return transform(array(value), lambda bound: body(bound))[0]
