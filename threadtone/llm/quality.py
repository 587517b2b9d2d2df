"""Remove low-quality lines from documents, then reject documents that lose too much text.

All logic uses row-level built-in Spark expressions, so no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from threadtone.llm.documents import (
    WORD_PATTERN,
    bind,
    expand_struct,
    restore_columns_with_results,
    split_words,
    make_working_copy,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
RESULT_COLUMNS = (
    "base_failed",
    "kept",
    "lost_share",
    *(f"n_{rule}_lines" for rule in LINE_RULES),
)

SYMBOL = r"[#*$%&|<>]"
# Noise characters: symbols, braces, and each mark in a run of exclamation or question marks.
NOISE = r"[#*$%&|<>{}~^=]|[!?](?:(?=[!?])|(?<=[!?]{2}))"
ANY_NOISE = r"[#*$%&|<>{}~^=!?]"
# Latin, Arabic or Devanagari terminators before whitespace or end of line, or CJK ones anywhere.
SENTENCE_END = r"""[.!?…؟۔।]["'’”»)\]]{0,3}(?:\s|$)|[。！？]|[:：]\s?$"""
MENU_SEPARATOR = r"[|›·•]| [>»/] "
ANY_MENU_SEPARATOR = r"[|›·•>»/]"

# Lines that contain only one of these labels are treated as navigation.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "share",
    "print",
    "log in",
    "log out",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "site map",
)
# Phrases found in legal footers, consent banners and calls to action.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "terms and conditions",
    "use cookies",
    "uses cookies",
    "use of cookies",
    "accept cookies",
    "enable javascript",
    "javascript is disabled",
    "javascript is required",
    "lorem ipsum",
    "subscribe to our",
    "sign up for our",
    "follow us on",
    "click here",
    "share this",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "tous droits réservés",
    "politique de confidentialité",
    "todos los derechos reservados",
    "política de privacidad",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks."""

    # Navigation: a line is a menu if its delimited items average at most this many characters.
    max_menu_item_chars: int = 25
    # Boilerplate: the line has one of these phrases. Long lines are exempt as likely real content.
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    # Punctuation: the line has no sentence terminator, or more than this fraction of it is noise.
    max_noise_share: float = 0.1
    # Minimum words per document, and maximum percentage of words in repeated trigrams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # Reject a document if removed lines account for more than this fraction of its characters.
    max_lost_share: float = 0.4


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first failed rule in :data:`LINE_RULES`, or null for a valid or blank line."""

    def count_matches(pattern: str, prefilter: str) -> Column:
        return when(line.rlike(prefilter), regexp_count(line, lit(pattern))).otherwise(
            0
        )

    def apply_rules(line_length: Column) -> Column:
        n_items = count_matches(MENU_SEPARATOR, ANY_MENU_SEPARATOR) + 1
        is_menu = bind(
            n_items, lambda n: (n > 1) & (line_length <= n * rules.max_menu_item_chars)
        )
        is_label = line.rlike(rf"(?iU)^\W*+{_build_phrase_pattern(MENU_LABELS)}\W*+$")
        has_phrase = line.rlike(
            rf"(?iu)\b{_build_phrase_pattern(rules.boilerplate_phrases)}"
        )
        is_noisy = count_matches(NOISE, ANY_NOISE) > line_length * rules.max_noise_share
        has_sentence_end = line.endswith(".") | line.rlike(SENTENCE_END)
        return (
            when(is_menu | is_label, "navigation")
            .when(
                (line_length <= rules.max_boilerplate_chars) & has_phrase, "boilerplate"
            )
            .when(is_noisy | ~has_sentence_end, "punctuation")
        )

    return when(line.rlike(WORD_PATTERN), bind(length(line), apply_rules))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove failing lines from ``text`` and add quality statistics and pass/fail flags.

    Statistics are computed on the original text:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once.

    ``base_failed`` flags text that is too short or too repetitive. ``kept`` is true if the text is
    neither and ``lost_share`` is within the limit. ``n_<rule>_lines`` counts each rule's removals.

    Null text stays null; like empty text, it has no words and is rejected. Texts are not truncated.
    Rows are evaluated independently, so IDs, ties and duplicates have no effect. Other columns pass
    through unless a result column has the same name. Empty input produces an empty result.
    """
    text = coalesce("text", lit(""))
    working_df = expand_struct(
        make_working_copy(docs), bind(split_words(text), _word_statistics)
    )
    working_df = expand_struct(
        working_df, bind(split(text, "\n"), lambda lines: _clean_lines(lines, rules))
    )
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    working_df = working_df.withColumns(
        {
            "n_symbols": regexp_count(text, lit(SYMBOL)).cast("bigint"),
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= rules.max_lost_share),
            "text": when(isnotnull("text"), col("cleaned")),
        }
    )
    return restore_columns_with_results(
        docs, working_df, [*STATISTIC_COLUMNS, *RESULT_COLUMNS]
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass :func:`evaluate_quality`, with cleaned text and the input columns."""
    working_df = make_working_copy(docs)
    return (
        evaluate_quality(working_df, rules)
        .where("kept")
        .select(*working_df.columns)
        .toDF(*docs.columns)
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "(?:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    def build_summary(evaluated_lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            failures = F.filter(
                evaluated_lines["rule"], lambda failed_rule: failed_rule == rule
            )
            return size(failures).cast("bigint").alias(f"n_{rule}_lines")

        passed = F.filter(evaluated_lines, lambda line: line["rule"].isNull())["text"]
        failed = F.filter(evaluated_lines, lambda line: line["rule"].isNotNull())[
            "text"
        ]
        removed_chars, total_chars = (
            length(array_join(arr, "")) for arr in (failed, lines)
        )
        non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        n_duplicates = bind(
            non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
        )
        return struct(
            array_join(passed, "\n").alias("cleaned"),
            (removed_chars / greatest(total_chars, lit(1))).alias("lost_share"),
            n_duplicates.cast("bigint").alias("n_dup_lines"),
            *map(count_failures, LINE_RULES),
        )

    def evaluate_line(line: Column) -> Column:
        return struct(line.alias("text"), first_failed_rule(line, rules).alias("rule"))

    return bind(transform(lines, evaluate_line), build_summary)


def _word_statistics(words: Column) -> Column:
    n_repeats = when(size(words) > 3, _count_repeat_words(words)).otherwise(0)
    return struct(
        size(words).cast("bigint").alias("n_words"),
        length(array_join(words, "")).cast("bigint").alias("word_chars"),
        n_repeats.cast("bigint").alias("n_repeat_words"),
    )


def _count_repeat_words(words: Column) -> Column:
    """Count words in repeated trigrams, sorting by hash for candidates, then by text to verify."""
    position_mask = (1 << 32) - 1

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def to_hash_entry(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32).bitwiseOR(
            start.cast("bigint")
        )

    def to_text_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    hash_entries = transform(sequence(lit(0), size(words) - 3), to_hash_entry)
    candidates = _filter_duplicate_prefixes(
        hash_entries, lambda entry: shiftright(entry, 32)
    )
    starts = transform(
        candidates, lambda entry: entry.bitwiseAND(position_mask).cast("int")
    )
    repeated_starts = _filter_duplicate_prefixes(
        transform(starts, to_text_entry), lambda entry: entry["text"]
    )["start"]
    positions = flatten(
        transform(repeated_starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(positions))


def _filter_duplicate_prefixes(
    entries: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the entries that share their ``get_prefix`` value with another entry."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def get_prefix_at(index: Column) -> Column:
            return get_prefix(get(sorted_entries, index))

        return F.filter(
            sorted_entries,
            lambda entry, i: get_prefix(entry).isin(
                get_prefix_at(i - 1), get_prefix_at(i + 1)
            ),
        )

    return bind(sort_array(entries), keep_adjacent_duplicates)
