"""Spark SQL equivalents of the text and field functions.

These are SQL UDFs, so Spark inlines them and they run entirely in the JVM.
"""

from pyspark.sql import SparkSession

from threadtone.functions.fields import NOT_STATE, PREFIX_LENGTH, STATES
from threadtone.functions.text import (
    BOUNDARY_PUNCTUATION,
    EMPHASIS,
    GREEDY_URL,
    PUNCTUATION,
    MARKUP,
    NGRAM_SEPARATOR,
    NON_SPACE_WHITESPACE,
)

# Maps each function signature to its body, in dependency order.
DEFINITIONS = {
    "strip_prefix(link STRING) RETURNS STRING": f"substr(link, {PREFIX_LENGTH + 1})",
    "state_of(flair STRING) RETURNS STRING": f"if(flair IN {STATES}, flair, '{NOT_STATE}')",
    "without_markup(text STRING) RETURNS STRING": f"""
        regexp_replace(concat(
            regexp_replace(
                left(text, length(text) - length(substring_index(text, ')', -1))), r'{MARKUP}', ''),
            regexp_replace(substring_index(text, ')', -1), r'{EMPHASIS}', '')
        ), r'{GREEDY_URL}', '$1')""",
    "tokens(text STRING) RETURNS ARRAY<STRING>": f"""
        array_remove(split(regexp_replace(regexp_replace(
            lower(without_markup(text) COLLATE UNICODE) COLLATE UTF8_BINARY,
            r'{NON_SPACE_WHITESPACE}', ' '), r'{BOUNDARY_PUNCTUATION}', ' $0 '), ' '), '')""",
    "word_slots(found ARRAY<STRING>) RETURNS ARRAY<STRING>": f"""
        transform(found, token -> if(contains('{PUNCTUATION}', token), NULL, token))""",
    "ngram_strings(slots ARRAY<STRING>) RETURNS ARRAY<STRING>": f"""
        array(
            array_join(slots, ' '),
            array_join(transform(slots, (word, i) -> concat(
                word, '{NGRAM_SEPARATOR}', get(slots, i + 1))), ' '),
            array_join(transform(slots, (word, i) -> concat(
                word, '{NGRAM_SEPARATOR}', get(slots, i + 1), '{NGRAM_SEPARATOR}', get(slots, i + 2)
            )), ' '))""",
    "with_pieces(strings ARRAY<STRING>) RETURNS ARRAY<STRING>": """
        concat(strings, flatten(transform(strings, whole -> split(whole, ' '))))""",
    "feature_terms(text STRING) RETURNS ARRAY<STRING>": """
        with_pieces(ngram_strings(word_slots(tokens(text))))""",
    # Aliases for backward compatibility with existing queries.
    "parser(text STRING) RETURNS ARRAY<STRING>": "feature_terms(text)",
    "strip_t3(link STRING) RETURNS STRING": "strip_prefix(link)",
}


def register_functions(spark: SparkSession) -> None:
    """Register ``tokens``, ``feature_terms``, ``strip_prefix`` and ``state_of`` in the session."""
    for signature, body in DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
