"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.builders import (
    documents,
    prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from threadtone.llm.pii import find_personal_data, fit_classifier, redact_personal_data
from threadtone.llm.pii.label_model import estimate_reliabilities, compute_posteriors
from threadtone.llm.pii.patterns import find_spans

FRAGMENTS = [
    *"a.@+-( )\n0é😀",
    "1",
    "25",
    "256",
    "1.2.3",
    "a@b.c",
    "4111 1111 1111 1111",
    "+1 555",
]

# (sentence template, PII kind or None, training value, held-out value)
SENTENCES = [
    ("a letter from {} came", "name", "Maria Schmidt", "Pierre J. Dubois"),
    ("we thank Dr. {} for this", "name", "Okonkwo", "Lindqvist"),
    ("please call {} today", "telephone", "(202) 555-0142", "415-555-0199"),
    ("write to {} soon", "mailbox", "jo [at] example [dot] com", "a.b(at)example.org"),
    ("the client {} logged in", "host", "2001:db8::17", "2001:db8:0:1:2:3:4:5"),
    ("filed under {} last year", "ssn", "219-09-9999", "078-05-1120"),
    ("pay to {} now", "iban", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"),
    ("their passport {} expired", "account", "X1234567", "987654321"),
    (
        'with token = "{}" set',
        "secret",
        "9f8e7d6c5b4a39281706f5e4",
        "a1b2c3d4e5f6a7b8c9d0e1f2a3",
    ),
    ("the password: {} leaked", "secret", "hunter2!x", "Tr0ub4dor&3"),
    ("they were born on {} there", "birthdate", "12/03/1984", "March 3, 1975"),
    ("it lies at {} nearby", "address", "12 Maple Street", "221 Old Mill Road"),
    ("it was released on {} at last", None, "2019-05-04", "01/02/2003"),
    ("the battle of {} ended", None, "12 May 1940", "June 6, 1944"),
    ("see invoice {} please", None, "20231187", "55512345"),
    ("it counted {} grains", None, "1234567812345678", "9999888877776665"),
    ("we flew to {} by night", None, "Kennedy Airport", "Buenos Aires"),
    ("we met at {} yesterday", None, "John Adams University", "Thomas Moore Park"),
    (
        "commit sha: {} fixed it",
        None,
        "0a1b2c3d4e5f60718293a4b5",
        "ffeeddccbbaa99887766554433",
    ),
    ("the secret: {} matters", None, "patience", "kindness"),
    ("it began at {} sharp", None, "12:30:45", "08:15:00"),
]


@settings(database=None, deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_unambiguous_spans_match_brute_force(text):
    assert sorted(find_spans(text)[0]) == sorted(
        brute_force.find_unambiguous_pii_spans(text)
    )


@pytest.mark.parametrize(
    "run", ["a", "1", "1.", "1 ", "+1", "a@", "a=", "a:", "Aa", "(at)a", "0-"]
)
def test_scans_repetitive_input_in_linear_time(run):
    start_time = time.perf_counter()
    unambiguous_spans, _ = find_spans(run * 100_000 + " (at) @ x 0.0.0." + "0" * 5000)
    assert time.perf_counter() - start_time < 10
    assert unambiguous_spans[-1].kind == "ip"


def test_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.7, 0.6, 0.6])
    labels = np.where(rng.random((30_000, 1)) < 0.5, 1, -1)
    votes = np.where(rng.random((30_000, 5)) < true_reliabilities, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    estimates = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(true_reliabilities, abs=0.02)
    weighted_vote = compute_posteriors(votes, estimates) > 0.5
    majority_vote = votes.sum(axis=1) > 0
    assert (
        np.mean(weighted_vote == (labels[:, 0] > 0))
        > np.mean(majority_vote == (labels[:, 0] > 0)) + 0.03
    )


def test_classifier_generalizes_to_held_out_values(spark):
    def make_text(seed: int, template: str, value: str) -> str:
        return f"{prose(seed, 10)}\n😀 {template.format(value)} {prose(seed + 1, 5).lower()}"

    train_texts = [
        make_text(n, template, train_value)
        for n in range(10)
        for template, _, train_value, _ in SENTENCES
    ]
    classifier = fit_classifier(documents(spark, enumerate(train_texts)))
    assert all(0.5 < value < 1 for value in classifier.reliabilities)
    test_texts = [
        make_text(99, template, test_value) for template, *_, test_value in SENTENCES
    ]
    rows = find_personal_data(
        documents(spark, enumerate(test_texts)), classifier
    ).collect()
    actual = {
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
    }
    assert actual == {
        (kind, test_value) for _, kind, _, test_value in SENTENCES if kind
    }


def test_redacts_edge_case_rows(spark):
    long_text = prose(0, 100_000)
    rows = [
        (1, "😀 jo@example.com, 10.0.0.1.", "😀 [EMAIL], [IP]."),
        (1, "😀 jo@example.com, 10.0.0.1.", "😀 [EMAIL], [IP]."),
        (1, "x 1.2.3.4@example.com 4111-1111-1111-1111", "x [EMAIL] [CARD]"),
        (None, f"{long_text} +1 (202) 555-0142", f"{long_text} [PHONE]"),
        (2, None, None),
        (3, "", ""),
    ]
    spans_df = find_personal_data(
        add_conflicting_columns(documents(spark, [row[:2] for row in rows]), "spans")
    )
    redacted = check_and_drop_conflicting_columns(redact_personal_data(spans_df))
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for row in redacted], [row[::2] for row in rows]
    )


def test_empty_input_returns_no_spans(spark):
    assert_rows_equal(find_personal_data(documents(spark, {})), [])
