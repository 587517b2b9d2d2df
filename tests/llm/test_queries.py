"""Tests for the built-in queries on 1,000 generated documents."""

import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from threadtone.llm import queries, queries_sql


@pytest.fixture(scope="module")
def docs(sample_forum) -> dict[int, str]:
    table = pq.read_table(f"{sample_forum}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def test_repeated_passages_match_sql(spark, sample_forum):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_forum}/documents.parquet'"
        )
        expected = connection.execute(queries_sql.REPEATED_PASSAGE_REMOVALS).fetchall()
    assert_rows_equal(queries.repeated_passage_removals(spark, sample_forum), expected)


def test_simhash_groups_match_brute_force(spark, sample_forum, docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in brute_force.simhash_groups(docs)
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_forum), expected)


def test_quality_verdicts_match_labels(spark, sample_forum):
    labels_df = queries.read_table(spark, sample_forum, "labels")
    verdicts_df = queries.quality_verdicts(spark, sample_forum).where("n_words >= 50")
    rows = verdicts_df.join(labels_df, "doc_id").collect()
    for quality in (0, 1):
        is_correct = [row.kept == quality for row in rows if row.quality == quality]
        assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_contamination_flags_match_substring_search(spark, sample_forum, docs):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalpha, text.lower()))

    items = pq.read_table(f"{sample_forum}/benchmark.parquet").to_pylist()
    items = {item["item_id"]: normalize(item["text"]) for item in items}
    texts = {doc_id: normalize(text) for doc_id, text in docs.items()}
    matches_by_doc = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in texts.items()
    }
    actual_df = queries.benchmark_contamination(spark, sample_forum).drop(
        "leak_overlap"
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, bool(item_ids), item_ids)
            for doc_id, item_ids in matches_by_doc.items()
        ],
    )


def test_unambiguous_pii_spans_are_counted_and_hashed(spark, sample_forum, docs):
    rows = queries.personal_data_spans(spark, sample_forum).collect()
    assert len(rows) == len(docs)
    for row in rows:
        spans = brute_force.find_unambiguous_pii_spans(docs[row.doc_id])
        kinds = [span[0] for span in spans]
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert row[1:5] == tuple(map(kinds.count, ["email", "ip", "card", "phone"]))
        assert row.base_sha256 == brute_force.sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or any(map(str.isdigit, docs[row.doc_id]))


def test_shard_manifest_covers_all_documents(spark, sample_forum, docs):
    rows = queries.shard_manifest(spark, sample_forum).collect()
    encoded_texts = {doc_id: text.encode() for doc_id, text in docs.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in encoded_texts.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


def test_detects_all_license_notices(spark, sample_forum, docs):
    licensed_df = queries.document_licenses(spark, sample_forum).where(
        "size(licenses) > 0"
    )
    expected_ids = [
        doc_id
        for doc_id, text in docs.items()
        if "License" in text or "rights reserved" in text
    ]
    assert_rows_equal(licensed_df.select("doc_id"), zip(expected_ids))
