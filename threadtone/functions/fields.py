"""Column expressions for story keys, flairs, manual labels, body filters and probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import exp, get, isnull, lit, substr, when, xxhash64

NOT_STATE = "not_state"

# The 50 US states and the District of Columbia.
STATES = (
    "Alabama",
    "Alaska",
    "Arizona",
    "Arkansas",
    "California",
    "Colorado",
    "Connecticut",
    "Delaware",
    "District of Columbia",
    "Florida",
    "Georgia",
    "Hawaii",
    "Idaho",
    "Illinois",
    "Indiana",
    "Iowa",
    "Kansas",
    "Kentucky",
    "Louisiana",
    "Maine",
    "Maryland",
    "Massachusetts",
    "Michigan",
    "Minnesota",
    "Mississippi",
    "Missouri",
    "Montana",
    "Nebraska",
    "Nevada",
    "New Hampshire",
    "New Jersey",
    "New Mexico",
    "New York",
    "North Carolina",
    "North Dakota",
    "Ohio",
    "Oklahoma",
    "Oregon",
    "Pennsylvania",
    "Rhode Island",
    "South Carolina",
    "South Dakota",
    "Tennessee",
    "Texas",
    "Utah",
    "Vermont",
    "Virginia",
    "Washington",
    "West Virginia",
    "Wisconsin",
    "Wyoming",
)

# Link ids and parent ids consist of a type prefix followed by a key.
STORY_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"
PREFIX_LENGTH = 3

# Markers for quoted replies and sarcasm in raw comment bodies.
QUOTE_MARKER = "&gt;"
SARCASM_MARKER = "/s"


def strip_prefix(link: Column) -> Column:
    """Extract the join key by dropping the three-character prefix, without validating it."""
    return substr(link, lit(PREFIX_LENGTH + 1))


def state_of(flair: Column, states: Sequence[str] = STATES) -> Column:
    """Return the flair if it exactly matches a state name, otherwise ``not_state``."""
    return when(flair.isin(*states), flair).otherwise(NOT_STATE)


def label_class(label: Column) -> Column:
    """Parse a label string as 1 or -1, returning 0 for null or any other value.

    A regex is used because a cast would also accept ``1d`` or ``1.00000000000000001``.
    """
    one_pattern = r"0*1(?:\.0*)?\s*\z"
    return (
        when(label.rlike(rf"^\s*\+?{one_pattern}"), 1)
        .when(label.rlike(rf"^\s*-{one_pattern}"), -1)
        .otherwise(0)
    )


def is_valid_label(label: Column) -> Column:
    """Return whether a label parses as 1, -1 or 0, rather than being missing or malformed."""
    return (label_class(label) != 0) | label.rlike(r"^\s*[+-]?0+(?:\.0*)?\s*\z")


def is_quote(body: Column) -> Column:
    """Return whether a raw body starts with the quote marker."""
    return body.startswith(QUOTE_MARKER)


def is_sarcasm(body: Column) -> Column:
    """Return whether a raw body contains the sarcasm marker anywhere, even inside a path."""
    return body.contains(SARCASM_MARKER)


def is_eligible(body: Column) -> Column:
    """Return whether a raw body counts as the author's opinion: not null, quoted or sarcastic."""
    return body.isNotNull() & ~is_quote(body) & ~is_sarcasm(body)


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability. Extreme values saturate to 0 or 1, never NaN."""
    return 1 / (1 + exp(-margin))


def binarize(probability: Column, threshold: Column | float) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return (probability > threshold).cast("int")


def classify_sentiment(is_positive: Column, is_negative: Column) -> Column:
    """Return ``positive``, ``negative``, ``both`` or ``neither``; null if either flag is null."""
    class_names = lit(["neither", "positive", "negative", "both"])
    return get(class_names, is_positive + 2 * is_negative)


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the column values and their null indicators."""
    return xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))
