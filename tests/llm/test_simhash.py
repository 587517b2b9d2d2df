"""Tests for SimHash grouping against an all-pairs comparison. All texts are synthetic."""

import random

import pytest

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.builders import (
    documents,
    prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from threadtone.llm.byte_index import close_pairs
from threadtone.llm.components import connected_components
from threadtone.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from threadtone.plans.literals import create_literal_table


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one  TWO",
        "a\x0bb\tc d",
        "É é\xa0x y",
        "a b c " * 9,
        prose(0, 70_000),
    ],
    ids=range(8),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize(("distance", "n_random"), [(0, 50), (2, 2500), (4, 50)])
def test_index_finds_each_pair_within_hamming_distance_once(
    spark, configure, distance, n_random
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(n_random)]
    for _ in range(700):
        # About half cluster around one fingerprint; the rest are near a randomly chosen one.
        base = fingerprints[0] if rng.random() < 0.5 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    signed_fingerprints = {fingerprint - 2**63 for fingerprint in fingerprints}
    pairs_df = close_pairs(
        create_literal_table(spark, zip(signed_fingerprints), "fingerprint bigint"),
        distance,
        20,
    )
    assert_rows_equal(
        map(sorted, pairs_df.collect()),
        brute_force.find_hamming_pairs(signed_fingerprints, distance),
    )


def test_connected_components_on_long_paths_and_large_star_graphs(spark, no_broadcast):
    path = random.Random(0).sample(range(-150, 150), 300)
    edges = [
        *zip(path, path[1:]),
        *((1500, n) for n in range(1000, 2000)),
        (7000, 7001),
    ] * 2
    initial_labels = {node: node for edge in edges for node in edge}
    expected = brute_force.propagate_min_labels(initial_labels, edges)
    components_df = connected_components(
        create_literal_table(spark, edges, "one bigint, other bigint")
    )
    assert_rows_equal(
        components_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_groups_match_brute_force(spark):
    base_words = prose(1, 1500).split()
    near_duplicates = {
        n: " ".join([*base_words[: 9 * n], "edit", *base_words[9 * n + n % 4 :]])
        for n in range(10, 60)
    }
    exact_duplicates = dict.fromkeys(range(100, 140), prose(2))
    docs = {
        -5: None,
        1: "",
        2: prose(3),
        3: prose(2).upper(),
        **near_duplicates,
        **exact_duplicates,
    }
    expected = brute_force.simhash_groups(docs)
    assert (
        len({group for *_, group in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 10
    )
    actual = near_duplicate_groups(
        add_conflicting_columns(documents(spark, docs), "fingerprint")
    ).collect()
    assert_rows_equal(
        [(doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual],
        expected,
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d = map(prose, range(4))
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (None, a),
        (1, b),
        (None, c),
        (None, c),
        (3, None),
        (4, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, [*rows, (2, d)]))
    )
    actual = [
        tuple(row.values())
        for row in check_and_drop_conflicting_columns(deduplicated_df)
    ]
    assert_rows_equal(actual, [(1, a), (1, b), (None, c), (3, None), (2, d)])


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(near_duplicate_groups(documents(spark, {})), [])
