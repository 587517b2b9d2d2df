"""Tests that term counts stay exact with bounded partition sizes. All comments are synthetic."""

import random
import re

import pytest

from tests.comparison import assert_matches_sql, get_executed_plan, get_shuffle_stats
from tests.odd_forum import make_model_catalog, write_tables
from threadtone.plans import sizing
from threadtone.queries import scoring, scoring_sql, text, text_sql


@pytest.fixture(scope="module")
def wordy_forum(tmp_path_factory) -> str:
    """Write a dataset of 300 distinct 30-word comments, 10% of them linked to story ``hot``."""
    rng, comments = random.Random(0), []
    words = ["good", "plan", "a_b", "é", *(f"w{n}" for n in range(200))]
    for n in range(300):
        body = " ".join(rng.choices(words, k=30))
        link_id = f"t3_{n % 100 if n % 10 else 'hot'}"
        comments.append(
            (f"c{n}", body, link_id, n * 20_000 or None, "Ohio", 1, "ann", link_id, 0)
        )
    stories = [
        (str(story_id), "A story", 1, 0, 0) for story_id in ["hot", "hot", *range(90)]
    ]
    data_dir = tmp_path_factory.mktemp("wordy_forum")
    return write_tables(
        data_dir,
        forum_comments=comments + comments[:20],
        submissions=stories,
        **make_model_catalog(),
    )


def max_shuffle_rows(df) -> int:
    return max(count for count, _ in get_shuffle_stats(df))


def test_partition_count_scales_with_input_size(spark):
    small_df = spark.range(1 << 24)
    large_df = spark.range(1 << 30)
    assert sizing.estimate_term_partitions(
        large_df
    ) == 64 * sizing.estimate_term_partitions(small_df)
    assert sizing.estimate_term_partitions(
        large_df.join(large_df, "id")
    ) == 2 * sizing.estimate_term_partitions(large_df)


def test_terms_are_shuffled_only_for_split_stories(spark, wordy_forum, monkeypatch):
    monkeypatch.setattr(text, "SLICE_BYTES", 1000)
    actual_df = text.sql_views_and_functions(spark, wordy_forum)
    assert_matches_sql(actual_df, wordy_forum, text_sql.SQL_VIEWS_AND_FUNCTIONS)
    assert 1000 < max_shuffle_rows(actual_df) < 3000


def max_shuffle_partitions(df) -> int:
    return max(
        map(int, re.findall(r"Exchange .*, (\d+)\), [A-Z]", get_executed_plan(df)))
    )


def test_ngram_counts_scale_shuffle_partitions_with_corpus_size(
    spark, wordy_forum, monkeypatch
):
    monkeypatch.setattr(sizing, "TERM_TASK_BYTES", 2000)
    counts_df = text.ngram_counts(spark, wordy_forum)
    assert max_shuffle_partitions(counts_df) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_matches_sql(counts_df, wordy_forum, text_sql.NGRAM_COUNTS)


def test_vocabulary_coverage_aggregates_across_arrow_batches_and_partitions(
    spark, wordy_forum, monkeypatch, configure
):
    monkeypatch.setattr(sizing, "TERM_TASK_BYTES", 2000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    coverage_df = scoring.vocabulary_coverage_by_month(spark, wordy_forum)
    assert max_shuffle_partitions(coverage_df) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_matches_sql(
        coverage_df, wordy_forum, scoring_sql.VOCABULARY_COVERAGE_BY_MONTH
    )
