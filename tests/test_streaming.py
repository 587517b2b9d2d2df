"""Tests for streaming jobs, covering late data, duplicate rows and idempotent batch replay."""

import os
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    NEW_YEAR_EPOCH,
    comment,
    make_comments_df,
    with_read_counter,
    make_keyword_model,
    make_join_key_edge_cases,
    make_stories_df,
    story,
    write_dump,
)
from tests.comparison import assert_rows_equal, get_executed_plan, fetch_sql_rows
from threadtone.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR
from threadtone.operators import lookup
from threadtone.operators.scoring import score_corpus
from threadtone.plans.literals import create_literal_table
from threadtone.queries import streams
from threadtone.queries.shared_sql import LABELED_EXAMPLES, SCORED_COMMENTS
from threadtone.schemas import COMMENTS_SCHEMA, STORIES_SCHEMA
from threadtone.sources.models import save_model
from threadtone.streaming import live_tables
from threadtone.streaming.appenders import (
    CommentIngestor,
    CommentScorer,
    FirstDaySentiment,
)
from threadtone.streaming.replay import ReplaySource
from threadtone.streaming.reports import (
    DailySentiment,
    LatestStorySentiment,
    SlidingSentiment,
    StoryBursts,
)
from threadtone.streaming.retraining import LatestModelScorer
from threadtone.streaming.runner import await_termination, read_parquet_stream


@pytest.fixture(autouse=True)
def little_state(configure):
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture(params=["broadcast", "joined"])
def either_vocabulary(request, monkeypatch) -> None:
    """Run the test with a broadcast vocabulary, then as if it were too large to broadcast."""
    if request.param == "joined":
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)


def uncommit_last_batch(job_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(job_dir).rglob("progress/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def follow(spark, tmp_path) -> Callable:
    """Return a helper that runs a job on each batch of comments, then replays the last batch."""

    def run_job(job_type: type, *batches: list[dict]):
        job = job_type(spark, str(tmp_path / "job"))
        input_dir = str(tmp_path / "inbox")
        stories_df = make_stories_df(spark, story("s1"), story("s2"), story("s2"))
        model = make_keyword_model(spark)
        for batch in [*batches, None]:
            if batch is None:
                uncommit_last_batch(job.job_dir)
            else:
                make_comments_df(spark, *batch).write.mode("append").parquet(input_dir)
            await_termination(
                job.start(
                    read_parquet_stream(spark, input_dir, COMMENTS_SCHEMA),
                    stories_df,
                    model,
                )
            )
        return job

    return run_job


def make_comment_at(offset_seconds: int, body: str = "good", delay: int = 0) -> dict:
    event_time = NEW_YEAR_EPOCH + offset_seconds
    return comment("c", body, created_utc=event_time, retrieved_on=event_time + delay)


def test_scorer_preserves_input_duplicates_and_adds_none_on_replay(
    follow, either_vocabulary
):
    job = follow(
        CommentScorer, [comment("c1")], [comment("c1"), comment("c2", link_id="t3_s2")]
    )
    assert_rows_equal(
        job.read().select("comment_id"), [("c1",), ("c1",), ("c2",), ("c2",)]
    )


def test_scorer_reads_batch_once_to_count_and_once_to_score(
    spark, tmp_path, no_broadcast
):
    job = CommentScorer(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    make_comments_df(spark, comment("c1"), comment("c2"), comment("c3")).write.parquet(
        input_dir
    )
    stories_df, story_reads = with_read_counter(make_stories_df(spark, story("s1")))
    query = job.start(
        read_parquet_stream(spark, input_dir, COMMENTS_SCHEMA),
        stories_df,
        make_keyword_model(spark),
    )
    await_termination(query)
    assert job.read().count() == 3
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 3
    assert story_reads.value == 2


def test_scorer_matches_batch_scoring_on_edge_case_and_skewed_join_keys(
    spark, tmp_path, no_broadcast
):
    job = CommentScorer(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    edge_case_comments, stories = make_join_key_edge_cases()
    hot_key_comments = [comment(f"c{n % 50}", link_id="t3_hot") for n in range(260)]
    static_inputs = make_stories_df(
        spark, *stories, *[story("hot")] * 200
    ), make_keyword_model(spark)
    for batch in ([comment("c", None)], edge_case_comments + hot_key_comments):
        make_comments_df(spark, *batch).write.mode("append").parquet(input_dir)
        await_termination(
            job.start(
                read_parquet_stream(spark, input_dir, COMMENTS_SCHEMA), *static_inputs
            )
        )
    assert job.read().count() == 10 + 260 * 200
    assert_rows_equal(
        job.read(), score_corpus(spark.read.parquet(input_dir), *static_inputs).rows()
    )


def test_late_comment_updates_aggregate_for_its_event_date(follow):
    undated = comment("c", created_utc=None)
    job = follow(
        DailySentiment,
        [make_comment_at(0), make_comment_at(400 * SECONDS_PER_DAY), undated],
        [make_comment_at(5, "bad"), undated],
    )
    expected = [
        (date(2019, 1, 1), 2, 0.5, 0.5),
        (date(2020, 2, 5), 1, 1.0, 0.0),
        (None, 2, 1.0, 0.0),
    ]
    assert_rows_equal(job.read(), expected)


def test_comment_exactly_one_day_late_is_counted_in_all_its_windows(
    follow, either_vocabulary
):
    at_delay_limit = make_comment_at(SECONDS_PER_HOUR - 1, "bad", delay=SECONDS_PER_DAY)
    over_delay_limit = make_comment_at(SECONDS_PER_HOUR - 1, delay=SECONDS_PER_DAY + 1)
    null_retrieval_time = comment("c", retrieved_on=None)
    future_dated = make_comment_at(900 * SECONDS_PER_DAY, delay=-899 * SECONDS_PER_DAY)
    first_batch = [
        null_retrieval_time,
        future_dated,
        make_comment_at(SECONDS_PER_DAY + SECONDS_PER_HOUR - 1),
    ]
    job = follow(SlidingSentiment, first_batch, [at_delay_limit, over_delay_limit])
    window_starts = [NEW_YEAR_EPOCH - hours * SECONDS_PER_HOUR for hours in range(6)]
    expected = [(start, 1, 0.0, 1.0) for start in window_starts] + [
        (start + SECONDS_PER_DAY, 1, 1.0, 0.0) for start in window_starts
    ]
    assert_rows_equal(job.read(), expected)
    assert_rows_equal(
        job.read_set_aside(),
        make_comments_df(
            job.spark, null_retrieval_time, future_dated, over_delay_limit
        ),
    )


@pytest.mark.parametrize("max_bytes", [1, None])
def test_sliding_window_counts_are_independent_of_file_order_and_batch_size(
    spark, tmp_path, max_bytes
):
    input_dir = tmp_path / "inbox"
    for arrival_index, day in enumerate([30, 20, 0, 10]):
        make_comments_df(spark, make_comment_at(day * SECONDS_PER_DAY)).write.parquet(
            str(input_dir / str(day))
        )
        for path in (input_dir / str(day)).iterdir():
            os.utime(path, (NEW_YEAR_EPOCH + arrival_index,) * 2)
    job = SlidingSentiment(spark, str(tmp_path / "job"))
    stories_df = make_stories_df(spark, story("s1"))
    stream_df = read_parquet_stream(spark, str(input_dir), COMMENTS_SCHEMA, max_bytes)
    await_termination(job.start(stream_df, stories_df, make_keyword_model(spark)))
    assert_rows_equal(job.read().select("n_comments"), [(1,)] * 24)
    assert len(job.report.log.commits()) == (4 if max_bytes else 1)


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_score_comments,
        streams.stream_sliding_sentiment,
        streams.stream_first_day_reaction,
    ],
)
def test_micro_batch_joins_do_not_replicate_unskewed_stories(
    spark, odd_forum, no_broadcast, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    query(spark, odd_forum)
    join_plans = [plan for plan in plans if "SortMergeJoin" in plan]
    assert join_plans and all(
        "LeftSemi" in plan and "explode" not in plan for plan in join_plans
    )


@pytest.mark.parametrize("times", [[None] * 12, [7] * 12, [None, *range(11)]])
def test_replay_source_fills_batches_in_order_with_null_or_tied_timestamps(
    spark, tmp_path, monkeypatch, times
):
    comments_df = make_comments_df(
        spark, *(comment("c", retrieved_on=timestamp) for timestamp in times)
    ).coalesce(1)
    source = ReplaySource(comments_df, str(tmp_path / "inbox"), lots=3)
    monkeypatch.setattr(DataFrameWriter, "save", pytest.fail)
    for batch_index in range(3):
        source.deliver(batch_index)
        batch_df = spark.read.parquet(f"{source.inbox.path}/lot-{batch_index}").select(
            "retrieved_on"
        )
        assert_rows_equal(batch_df, zip(times[4 * batch_index : 4 * batch_index + 4]))


def test_session_spans_midnight(follow):
    job = follow(
        StoryBursts,
        [
            make_comment_at(-1800),
            make_comment_at(SECONDS_PER_DAY + 1799),
            make_comment_at(SECONDS_PER_DAY - 1),
        ],
        [make_comment_at(0), make_comment_at(SECONDS_PER_DAY + 3600)],
    )
    sessions = [
        (-1800, 0, 2),
        (SECONDS_PER_DAY - 1, SECONDS_PER_DAY + 1799, 2),
        (SECONDS_PER_DAY + 3600, SECONDS_PER_DAY + 3600, 1),
    ]
    assert_rows_equal(
        job.read(),
        [
            ("s1", NEW_YEAR_EPOCH + start, NEW_YEAR_EPOCH + end, count, 1.0, 0.0)
            for start, end, count in sessions
        ],
    )


def test_late_comment_merges_two_sessions(follow):
    first_batch = [
        make_comment_at(0),
        make_comment_at(0),
        make_comment_at(3600),
        make_comment_at(5401),
        make_comment_at(20_000),
        make_comment_at(21_000),
        make_comment_at(22_500),
    ]
    job = follow(
        StoryBursts,
        first_batch,
        [make_comment_at(1800, "bad"), make_comment_at(20_001, "bad")],
    )
    sessions = [
        (0, 3600, 4, 0.75, 0.25),
        (5401, 5401, 1, 1.0, 0.0),
        (20_000, 22_500, 4, 0.75, 0.25),
    ]
    assert_rows_equal(
        job.read(),
        [
            ("s1", NEW_YEAR_EPOCH + start, NEW_YEAR_EPOCH + end, *metrics)
            for start, end, *metrics in sessions
        ],
    )


@pytest.mark.parametrize(
    ("snapshot_every", "broadcast_bytes"),
    [(1, lookup.MAX_BROADCAST_BYTES), (live_tables.SNAPSHOT_EVERY, 0)],
)
def test_only_newer_comment_version_retracts_previous_version(
    follow, monkeypatch, snapshot_every, broadcast_bytes
):
    monkeypatch.setattr(live_tables, "SNAPSHOT_EVERY", snapshot_every)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    newer = {"retrieved_on": NEW_YEAR_EPOCH + 1}
    stale = {"retrieved_on": NEW_YEAR_EPOCH - 1}
    first_batch = [
        comment("moved"),
        comment("mocked"),
        comment("kept", link_id="t3_s2"),
        comment(None),
    ]
    second_batch = [
        comment("moved", "bad", link_id="t3_s2", **newer),
        comment("mocked", "good /s", **newer),
        comment("kept", "bad", **stale),
        comment("orphan", link_id="t3_missing"),
    ]
    assert_rows_equal(
        follow(LatestStorySentiment, first_batch, second_batch).read(),
        [("s2", 2, 0.5, 0.5)],
    )


def test_timestamp_ties_resolve_to_greater_body_regardless_of_batch_order(follow):
    max_timestamp = {"retrieved_on": 2**63 - 1}
    first_batch = [
        comment("c1", "bad"),
        comment("c2"),
        comment("c3", "bad", retrieved_on=2**63 - 2),
    ]
    second_batch = [
        comment("c1"),
        comment("c2", "bad"),
        comment("c3", "a good", **max_timestamp),
    ]
    job = follow(
        LatestStorySentiment,
        first_batch,
        [*second_batch, comment("c3", "zz", retrieved_on=None)],
    )
    assert_rows_equal(job.read(), [("s1", 3, 1.0, 0.0)])
    assert (
        job.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_comments_join_late_arriving_story(spark, tmp_path, either_vocabulary):
    job = FirstDaySentiment(spark, str(tmp_path / "job"))
    model = make_keyword_model(spark)
    schemas_by_dir = {
        str(tmp_path / "comments"): COMMENTS_SCHEMA,
        str(tmp_path / "stories"): STORIES_SCHEMA,
    }

    def append_and_process(*input_dfs) -> None:
        for input_dir, df in zip(schemas_by_dir, input_dfs):
            df.write.mode("append").parquet(input_dir)
        await_termination(
            job.start(
                *(
                    read_parquet_stream(spark, *source)
                    for source in schemas_by_dir.items()
                ),
                model,
            )
        )

    far_future_story = story("s9", created_utc=NEW_YEAR_EPOCH + 900 * SECONDS_PER_DAY)
    append_and_process(
        make_comments_df(
            spark,
            make_comment_at(-1),
            make_comment_at(0),
            make_comment_at(SECONDS_PER_DAY),
        ),
        make_stories_df(spark, far_future_story),
    )
    append_and_process(
        make_comments_df(spark, make_comment_at(SECONDS_PER_DAY - 1, "bad")),
        make_stories_df(spark, story("s1"), story("s1")),
    )
    uncommit_last_batch(job.job_dir)
    append_and_process()
    assert_rows_equal(job.read(), [("s1", 4, 0.5, 0.5)])


def test_ingestor_partitions_by_date_and_quarantines_malformed_lines(spark, tmp_path):
    job = CommentIngestor(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    # The malformed line is synthetic.
    for name, lines in {
        "a.json": [make_comment_at(0), "{"],
        "b.json": [make_comment_at(0), make_comment_at(-SECONDS_PER_DAY)],
    }.items():
        write_dump(input_dir / name, *lines)
        await_termination(job.start(str(input_dir)))
    uncommit_last_batch(job.job_dir)
    await_termination(job.start(str(input_dir)))
    assert_rows_equal(
        job.read().select("date"), [(date(2019, 1, 1),)] * 2 + [(date(2018, 12, 31),)]
    )
    assert_rows_equal(job.read_quarantine().drop("source_file"), [("{", "malformed")])
    assert Path(job.table_dir, "part=rows", "date=2018-12-31").is_dir()


def test_upsert_table_reads_are_consistent_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_tables, "SNAPSHOT_EVERY", 3)
    schema = "key string, value int"
    table = live_tables.UpsertTable(spark, str(tmp_path), schema, "key")
    expected = {}
    batches = [{"a": 0, None: 0, "c": 0}, {"a": 1}, {}, {None: 3, "b": 3}, {"b": 4}]
    for batch_id, changes in enumerate(batches):
        table.upsert(create_literal_table(spark, changes.items(), schema), batch_id)
        table.upsert(create_literal_table(spark, [("replayed", -1)], schema), batch_id)
        assert_rows_equal(table.read(before=batch_id), expected.items())
        expected |= changes
    assert_rows_equal(table.read(), expected.items())
    assert not any("commit=000000000" in path for path in table.read().inputFiles())


def test_scorer_switches_models_without_rescoring_completed_batch(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    input_dir = str(tmp_path / "inbox")
    job = LatestModelScorer(spark, str(tmp_path / "job"), model_dir)
    for name in ("first", "second"):
        save_model(make_keyword_model(spark, name), model_dir, overwrite=True)
        make_comments_df(spark, comment(name)).write.mode("append").parquet(input_dir)
        await_termination(
            job.start(
                read_parquet_stream(spark, input_dir, COMMENTS_SCHEMA),
                make_stories_df(spark, story("s1")),
            )
        )
        uncommit_last_batch(job.job_dir)
    assert_rows_equal(
        job.read().select("comment_id", "model_name"), [("first",) * 2, ("second",) * 2]
    )


def test_retraining_uses_cumulative_labels_and_scores_each_comment_once(
    spark, sample_forum
):
    models = sorted(
        streams.stream_retrain_and_switch(spark, sample_forum, n_models=3).collect()
    )
    first, second, last = models
    totals_sql = f"SELECT (SELECT count(*) FROM {LABELED_EXAMPLES}), (SELECT count(*) FROM {SCORED_COMMENTS})"
    actual_totals = (last.n_examples, sum(model.n_comments for model in models))
    assert [actual_totals] == fetch_sql_rows(sample_forum, totals_sql)
    assert 0 < first.n_examples < second.n_examples < last.n_examples
    assert all(model.n_comments > 0 for model in models)
    assert last.pos_auc > 0.65 and last.neg_auc > 0.65
