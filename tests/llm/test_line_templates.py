"""Tests for line template mining. All texts and names are synthetic."""

import random
import re
from collections import Counter, defaultdict

from tests.comparison import assert_rows_equal
from tests.llm.brute_force import split_words
from tests.llm.builders import (
    documents,
    prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from threadtone.llm import line_templates
from threadtone.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
)
from threadtone.plans.skew import lookup_join

NAMES = "Ada Ben Cleo Dan Eve Finn".split()


def drop_by_brute_force(texts: list[str], min_documents: int) -> list[str]:
    def mask_line(line: str) -> tuple:
        tokens = split_words(line)
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        return tuple(masked if 2 * masked.count("<*>") <= len(tokens) else tokens)

    def get_fields(tokens: tuple) -> list[tuple]:
        return [
            (len(tokens), tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    def infer_template(tokens: tuple) -> tuple | None:
        counts = [support[field] for field in get_fields(tokens)]
        threshold = sorted(counts)[::-1][
            min(max(-(-3 * len(tokens) // 5), 4), len(tokens)) - 1
        ]
        template = (
            token if 2 * n > threshold and n >= min_documents else "<*>"
            for token, n in zip(tokens, counts)
        )
        return tuple(template) if threshold >= min_documents else None

    text_patterns = {
        (text, mask_line(line))
        for text in texts
        for line in text.split("\n")
        if split_words(line)
    }
    support = Counter(
        field for _, tokens in text_patterns for field in get_fields(tokens)
    )
    texts_by_template = defaultdict(set)
    for text, tokens in text_patterns:
        texts_by_template[infer_template(tokens)].add(text)
    patterns_to_drop = {
        t
        for _, t in text_patterns
        if infer_template(t)
        and len(texts_by_template[infer_template(t)]) >= min_documents
    }
    return [
        "\n".join(
            line for line in text.split("\n") if mask_line(line) not in patterns_to_drop
        )
        for text in texts
    ]


def test_masks_variable_fields_and_drops_template_lines(spark):
    def make_page(n: int) -> str:
        byline = f"Posted by {NAMES[n % 6]} in the garden forum"
        return f"Page {n} of 99\n{prose(n)}\n\n{n} {n + 1} 7\n{byline}\n  Thanks\tfor  reading\r"

    docs = documents(spark, {n: make_page(n) for n in range(60)})
    templates = [
        "Page <*> of <*>",
        "Posted by <*> in the garden forum",
        "Thanks for reading",
    ]
    assert_rows_equal(
        find_recurring_templates(docs), [(template, 60) for template in templates]
    )
    expected = [(n, f"{prose(n)}\n\n{n} {n + 1} 7", 3) for n in range(60)]
    assert_rows_equal(drop_template_lines(docs), expected)


def test_random_lines_match_brute_force(spark, no_broadcast):
    rng = random.Random(0)

    def generate_line() -> str:
        tokens = rng.choices([*"abcd7", "x@y"], [20, 4, 2, 1, 1, 1], k=rng.randrange(9))
        return rng.choice([" ", "\t "]).join(tokens)

    texts = ["\n".join(generate_line() for _ in range(4)) for _ in range(150)]
    expected = drop_by_brute_force(texts, 4)
    assert 0.2 < sum(map(len, expected)) / sum(map(len, texts)) < 0.9
    docs = documents(spark, enumerate(texts))
    cleaned_df = drop_template_lines(docs, TemplateRules(min_documents=4))
    assert_rows_equal(cleaned_df.select("doc_id", "text"), enumerate(expected))


def test_keeps_shared_line_in_first_text_and_counts_duplicates_once(spark):
    shared_line = prose(0, 20_000)
    pages = {n: f"{shared_line}\n{prose(n)}" for n in range(1, 7)}
    unchanged_rows = [
        (1, pages[1]),
        (9, pages[1]),
        (7, None),
        (8, ""),
        *[(None, prose(99))] * 30,
    ]
    pages_to_clean = [(2, 2), (2, 2), (2, 3), (4, 4), (5, 5), (None, 6)]
    rows = [
        *unchanged_rows,
        *((doc_id, pages[n]) for doc_id, n in pages_to_clean),
        (6, shared_line),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "n_removed_lines")
    actual = [
        row.values()
        for row in check_and_drop_conflicting_columns(
            drop_template_lines(docs, keep_first=True)
        )
    ]
    cleaned_rows = [(doc_id, prose(n), 1) for doc_id, n in pages_to_clean]
    assert_rows_equal(
        actual, [*((*row, 0) for row in unchanged_rows), *cleaned_rows, (6, "", 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_template_lines(documents(spark, {})), [])


def test_lines_sharing_only_a_prefix_are_pruned_before_token_join(spark, monkeypatch):
    row_counts_by_key = {}

    def spy_lookup_join(df, lookup_df, key):
        row_counts_by_key[key] = df.count()
        return lookup_join(df, lookup_df, key)

    monkeypatch.setattr(line_templates, "lookup_join", spy_lookup_join)
    docs = documents(
        spark, {n: f"It was {prose(n, 20)}\nThanks for reading" for n in range(50)}
    )
    assert_rows_equal(find_recurring_templates(docs), [("Thanks for reading", 50)])
    assert row_counts_by_key["field"] == 3
