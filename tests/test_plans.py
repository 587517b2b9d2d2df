"""Plan helpers match the equivalent Spark operations, and queries have scalable physical plans."""

import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, udf, when

from tests.builders import (
    NEW_YEAR_EPOCH,
    comment,
    make_comments_df,
    with_read_counter,
    make_keyword_model,
)
from tests.comparison import (
    assert_rows_equal,
    get_executed_plan,
    count_shuffled_text_rows,
)
from tests.odd_forum import make_model_catalog, write_tables
from threadtone.folders import StoragePath
from threadtone.operators import diagnostics, merge, ngrams
from threadtone.plans.key_filter import split_by_keys, anti_join_keys
from threadtone.plans.literals import create_literal_table
from threadtone.plans.running_totals import with_running_totals
from threadtone.plans.scratch import materialize, get_scratch_root
from threadtone.plans.sizing import repartition_if_small
from threadtone.plans.skew import (
    balanced_join,
    repartition_for_write,
    lookup_join,
    repeat_rows,
)
from threadtone.queries import jobs, reports, scoring, text, training
from threadtone.schemas import COMMENTS_SCHEMA
from threadtone.sources.json_dumps import parse_dump


def make_skewed_df(spark, value_col: str, n_rows: int = 6000) -> DataFrame:
    """Build a DataFrame where 1/3 of the rows are duplicates with key 0 and 1/6 have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id)
    return spark.range(0, n_rows, numPartitions=16).select(
        key.alias("key"), (key % 7).alias(value_col)
    )


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [
        size for _, size in sorted(df.groupBy(spark_partition_id()).count().collect())
    ]


@pytest.mark.parametrize("join", [balanced_join, lookup_join])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, join, how):
    left = make_skewed_df(spark, "a", 600)
    right = make_skewed_df(spark, "b", 90)
    salted_df = join(left, right, "key", how, rows_per_slice=10)
    assert salted_df.columns == ["key", "a", "b"]
    assert_rows_equal(salted_df, left.join(right, "key", how))


@pytest.mark.parametrize("value", ["0", "id"], ids=["exact copies", "different rows"])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_hot_key_in_single_file_is_spread_across_partitions(
    spark, tmp_path, configure, broadcast_limit, value
):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = spark.range(0, 1_000_000, numPartitions=1).selectExpr(
        "'hot' key", f"{value} a"
    )
    left = StoragePath(spark, str(tmp_path / "left")).store(df)
    sizes = get_partition_sizes(
        balanced_join(
            left, create_literal_table(spark, [("hot",)] * 5, "key string"), "key"
        )
    )
    assert sum(sizes) == 5_000_000 and max(sizes) <= 5_000_000 / 8


@pytest.mark.parametrize("join", [balanced_join, lookup_join])
def test_salts_are_independent_of_row_order_within_partition(spark, no_broadcast, join):
    def get_partition_assignments(*range_args: int) -> DataFrame:
        left = spark.range(*range_args, numPartitions=1).withColumn(
            "key", col("id") % 2
        )
        joined_df = join(left, spark.range(2).toDF("key"), "key", rows_per_slice=10)
        return joined_df.select("id", spark_partition_id())

    assert_rows_equal(
        get_partition_assignments(0, 500), get_partition_assignments(499, -1, -1)
    )
    assert (
        len(
            {
                partition_id
                for _, partition_id in get_partition_assignments(0, 500).collect()
            }
        )
        > 4
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_key_is_spread_across_partitions(spark, configure, no_broadcast, hot_side):
    configure("spark.sql.shuffle.partitions", "32")
    sides = [make_skewed_df(spark, "a"), spark.range(6000).toDF("key")]
    joined_df = balanced_join(
        *sides[:: 1 if hot_side == "left" else -1], "key", rows_per_slice=100
    )
    sizes = get_partition_sizes(joined_df)
    assert max(sizes) < sum(sizes) / 8


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_does_not_recompute_rows(spark, no_broadcast, how):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_calls(value):
        udf_calls.add(1)
        return value

    left = materialize(make_skewed_df(spark, "a", 600), "test")
    right = make_skewed_df(spark, "b", 90)
    joined_df = balanced_join(
        left.withColumn("a", count_calls("a")), right, "key", how, rows_per_slice=10
    )
    assert_rows_equal(joined_df, left.join(right, "key", how))
    assert 0 < udf_calls.value <= 600


def test_join_side_is_broadcast_only_below_threshold(spark, configure):
    left = make_skewed_df(spark, "a")
    right = spark.range(1000).toDF("key")
    assert "SortMergeJoin" not in get_executed_plan(balanced_join(left, right, "key"))
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "SortMergeJoin" in get_executed_plan(balanced_join(left, right, "key"))


@pytest.mark.parametrize(
    ("words", "most_passed"), [(1, 20_000), (256, 1300), (1 << 21, 1000)]
)
def test_key_filter_preserves_rows_and_has_no_false_negatives(
    spark, words, most_passed
):
    df, keys = (spark.range(n).select(F.hex("id").alias("key")) for n in (20_000, 1000))
    candidate_rows, unmatched_rows = (
        part.collect() for part in split_by_keys(df, keys, "key", words)
    )
    assert_rows_equal(df, candidate_rows + unmatched_rows)
    assert (
        set(keys.collect()) <= set(candidate_rows)
        and len(candidate_rows) <= most_passed
    )


def test_repartition_for_write_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 6400, numPartitions=64).select(lit("busy day").alias("date"))
    partition_counts = (
        repartition_for_write(df, "date").groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 6400 and max(sizes) <= 3200


def test_repeat_rows_spreads_large_repeat_counts_across_partitions(spark):
    df = repeat_rows(
        create_literal_table(spark, [(1,), (20_000,), (400_001,)], "copies bigint"),
        "copies",
    )
    assert_rows_equal(
        df.groupBy("copies").count(), [(1, 1), (20_000, 20_000), (400_001, 400_001)]
    )
    assert (
        max(size for _, size in df.groupBy(spark_partition_id()).count().collect())
        < 140_000
    )


def test_running_totals_span_range_partitions(spark, no_broadcast):
    amounts_by_group = {"big": [value % 5 for value in range(500)], "small": [3]}
    rows = [
        (group, -i, n)
        for group, amounts in amounts_by_group.items()
        for i, n in enumerate(amounts)
    ]
    df = create_literal_table(spark, rows, "name string, place int, n bigint")
    totals = with_running_totals(df, ["name"], desc("place"), ["n"])
    expected = [
        (group, -i, running_total - amounts[i], sum(amounts))
        for group, amounts in amounts_by_group.items()
        for i, running_total in enumerate(accumulate(amounts))
    ]
    assert_rows_equal(totals.select("name", "place", "n_before", "n_total"), expected)


def test_only_small_inputs_are_repartitioned(spark):
    large_df = spark.range(10**12)
    assert repartition_if_small(large_df) is large_df
    assert "Exchange" in get_executed_plan(
        repartition_if_small(spark.range(0, 100_000, numPartitions=1))
    )


def test_materialize_writes_under_scratch_root(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_root_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def plans_of(spark, odd_forum, no_broadcast, configure, monkeypatch):
    """Return a function that concatenates the plans of a query's result and materialized steps."""
    configure("spark.sql.debug.maxToStringFields", "1000")
    recorded_plans = []
    original_store = StoragePath.store

    def record_plan_and_store(self, df):
        recorded_plans.append(get_executed_plan(df))
        return original_store(self, df)

    monkeypatch.setattr(StoragePath, "store", record_plan_and_store)
    return lambda query: "\n".join(
        [get_executed_plan(query(spark, odd_forum)), *recorded_plans]
    )


@pytest.mark.parametrize(
    "query",
    [
        jobs.score_and_report_job,
        reports.sentiment_spike_days,
        reports.score_sentiment_correlation,
        reports.state_sentiment_per_author,
        reports.top_stories_by_sentiment,
        scoring.approx_probability_quantiles,
        scoring.compare_saved_models,
        scoring.explain_flagged_comments,
        scoring.roc_auc,
        scoring.score_comments,
        scoring.threshold_sweep,
        scoring.vocabulary_coverage_by_month,
        text.approx_distinct_ngrams,
        text.ngram_counts,
        text.sql_views_and_functions,
        text.text_feature_terms,
        text.text_phrases,
        text.text_sanitize,
        text.text_tokens,
    ],
)
def test_each_text_is_tokenised_once(plans_of, query):
    plans = plans_of(query)
    assert plans.count("lower(") == 1
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoopJoin", plans)


def test_weekly_terms_tokenise_once_per_disjoint_scan(plans_of):
    plans = plans_of(scoring.top_driver_terms_by_week)
    assert plans.count("lower(") == 2
    assert "LeftSemi" in plans and "LeftAnti" in plans


@pytest.fixture
def mostly_regular(spark, no_broadcast) -> tuple[DataFrame, DataFrame]:
    """Return 1,000 comments and their stories; 10 link to a missing story, 10 to a duplicated one."""
    comments = spark.range(1000).selectExpr(
        "string(id) id",
        "concat('good plan ', id) body",
        "concat('t3_', id % 100) link_id",
        "id created_utc",
        "'Ohio' author_flair_text",
        "id retrieved_on",
    )
    stories = create_literal_table(
        spark, [(str(n),) for n in [1, *range(1, 100)]], "id string"
    )
    return materialize(comments, "test"), stories


def test_weekly_terms_shuffle_text_only_for_missing_or_duplicate_stories(
    spark, mostly_regular
):
    top_terms = diagnostics.top_terms_by_week(
        *mostly_regular, make_keyword_model(spark)
    )
    assert count_shuffled_text_rows(top_terms) == 20
    assert_rows_equal(top_terms.select("term", "n_occurrences"), [("good", 1000)])


def test_frequent_phrases_shuffle_text_only_for_missing_or_duplicate_stories(
    spark, mostly_regular, monkeypatch
):
    shuffled_row_counts = []

    def record_shuffle_and_materialize(df: DataFrame, purpose: str) -> DataFrame:
        shuffled_row_counts.append(count_shuffled_text_rows(df))
        return materialize(df, purpose)

    monkeypatch.setattr(ngrams, "materialize", record_shuffle_and_materialize)
    phrases = ngrams.frequent_phrases(
        *mostly_regular, make_keyword_model(spark), min_share=0.1
    )
    assert shuffled_row_counts == [20]
    assert_rows_equal(phrases, [("positive", 2, "good_plan", 1000, 2000)])


def test_merge_shuffles_text_only_for_conflicting_keys(mostly_regular):
    existing_df, _ = mostly_regular
    refetched_df = existing_df.where("created_utc < 5").withColumn(
        "retrieved_on", lit(9)
    )
    incoming_df = materialize(refetched_df, "test")
    assert count_shuffled_text_rows(merge.find_changes(existing_df, incoming_df)) == 5
    assert count_shuffled_text_rows(anti_join_keys(existing_df, incoming_df, "id")) == 5
    assert (
        count_shuffled_text_rows(
            merge.get_latest_fetches(existing_df.union(incoming_df))
        )
        == 10
    )


def test_merge_fetches_finds_duplicates_once_and_does_not_shuffle_new_text(
    spark, no_broadcast
):
    existing_rows = (comment(f"c{n}") for n in range(100))
    incoming_rows = (
        comment(f"c{n}", retrieved_on=NEW_YEAR_EPOCH + 1) for n in range(99, 149)
    )
    existing_df, existing_reads = with_read_counter(
        make_comments_df(spark, *existing_rows)
    )
    incoming_df, incoming_reads = with_read_counter(
        make_comments_df(spark, *incoming_rows)
    )
    assert count_shuffled_text_rows(merge.merge_fetches(existing_df, incoming_df)) == 3
    assert (existing_reads.value, incoming_reads.value) == (3 * 100, 4 * 50)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_fetches_handles_ties_nulls_and_duplicates(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)

    def merge_tables(*tables: list[tuple]) -> DataFrame:
        schema = "id string, body string, retrieved_on bigint"
        return merge.merge_fetches(
            *(create_literal_table(spark, rows, schema) for rows in tables)
        )

    unchanged = [
        ("alone", None, None),
        ("tied", "a", 1),
        ("untimed", "a", None),
        ("twice", "a", 3),
    ]
    superseded = [
        ("twice", "a", 3),
        ("twice", "z", 1),
        ("", "z", 1),
        ("timed", "z", None),
    ]
    upserted = [
        ("", None, 2),
        ("timed", "", 0),
        ("new", "a", None),
        ("new twice", "b", None),
    ]
    stale = [
        ("tied", "z", 1),
        ("untimed", "z", None),
        ("twice", "z", 2),
        ("new twice", "a", None),
    ]
    null_key_rows = [(None, "a", 1)]
    assert_rows_equal(
        merge_tables(
            unchanged + superseded + null_key_rows, upserted + stale + null_key_rows
        ),
        unchanged + upserted,
    )
    assert_rows_equal(merge_tables(unchanged + null_key_rows, []), unchanged)
    assert_rows_equal(merge_tables([], upserted + null_key_rows), upserted)


def test_each_dump_line_is_parsed_once(spark, tmp_path, configure):
    configure("spark.sql.debug.maxToStringFields", "1000")
    plan = get_executed_plan(parse_dump(spark, str(tmp_path), COMMENTS_SCHEMA))
    assert plan.count("decode_json(") == 1
    assert "Exchange" not in plan


def test_reports_score_and_partially_aggregate_before_shuffle(plans_of):
    plan = plans_of(reports.sentiment_by_day)
    scan_stage_plan = plan[
        plan.index("partial_sum(is_positive") : plan.index("FileScan")
    ]
    assert "ArrowEvalPython" in scan_stage_plan
    assert "Exchange" not in scan_stage_plan
    assert "ReadSchema: struct<body:string,link_id:string,created_utc:bigint>" in plan
    assert "ReadSchema: struct<id:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        jobs.score_and_report_job,
        scoring.approx_probability_quantiles,
        scoring.roc_auc,
        training.compare_score_features,
    ],
)
def test_many_to_many_joins_count_duplicates_without_row_explosion(
    spark, tmp_path, query
):
    n_copies = 30_000
    data_dir = write_tables(
        tmp_path,
        forum_comments=[("c1", "good", "t3_s1", 0, "Ohio", 1, "ann", "t3_s1", 0)]
        * n_copies,
        submissions=[("s1", "A story", 1, 0, 0)] * n_copies,
        labeled_data=[("c1", "0", "0", "1")] * n_copies,
        **make_model_catalog(),
    )
    for row in query(spark, data_dir).collect():
        assert {n_copies**2, n_copies**3} & set(row)


def test_top_n_limit_is_applied_per_partition(plans_of):
    assert re.search(
        r"WindowGroupLimit.*Partial", plans_of(reports.top_stories_by_sentiment)
    )
