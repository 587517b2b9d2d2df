"""Jobs produce the same tables on a first run, on a rerun, and when resumed after a crash."""

import csv
import json
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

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
from tests.comparison import assert_rows_equal, snapshot_files, fetch_sql_rows
from threadtone.folders import StoragePath
from threadtone.forum import Forum
from threadtone.functions.dates import (
    SECONDS_PER_DAY,
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
)
from threadtone.jobs import sentiment
from threadtone.jobs.backfill import MonthlyScores
from threadtone.jobs.cleaning import CLEANED_SCHEMA, clean_corpus
from threadtone.jobs.crawls import StoryReportStore, merge_dump
from threadtone.jobs.promotion import promote_if_better
from threadtone.operators.merge import with_changes
from threadtone.operators.reports import (
    REPORT_KEYS,
    shares_by_submission,
    build_standard_reports,
)
from threadtone.operators.scoring import SCORED_COLUMNS, score_corpus
from threadtone.operators.training import TrainingSettings, materialize_examples
from threadtone.plans.literals import create_literal_table
from threadtone.queries import corpus, jobs, jobs_sql
from threadtone.queries.shared_sql import COMMENT_FIELDS, STORY_FIELDS, accepted
from threadtone.schemas import COMMENTS_SCHEMA, LABELS_SCHEMA, WEIGHTS_SCHEMA
from threadtone.sources.latest_tables import LatestTable
from threadtone.sources.models import load_model, save_model
from threadtone.sources.report_files import read_report
from threadtone.sources.tables import StoredTable


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedCrash


def test_sentiment_job_resumes_without_reconverting_or_retraining(
    spark, tmp_path, monkeypatch
):
    bodies = {"1": "good plan", "-1": "bad plan", "0": "the plan"}
    ratings = list(bodies) * 30
    comments = (comment(f"c{n}", bodies[label]) for n, label in enumerate(ratings))
    write_dump(
        tmp_path / "in/comment_dump/a.json", *comments, "a line made up to be broken"
    )
    write_dump(tmp_path / "in/submission_dump/a.json", story("s1"))
    labels = (f"{label},c{n}" for n, label in enumerate(ratings))
    write_dump(tmp_path / "in/label_files/a.csv", "labeldjt,Input_id", *labels)
    job_dirs = [str(tmp_path / name) for name in ("in", "model", "reports")]

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(sentiment, "write_reports", stop)
        sentiment.run_sentiment_job(
            spark, *job_dirs, settings=TrainingSettings((0.01,), folds=2)
        )
    files_after_crash = snapshot_files(tmp_path)
    monkeypatch.setattr(sentiment, "train_models", stop)
    reports = sentiment.run_sentiment_job(spark, *job_dirs)

    assert (
        snapshot_files(tmp_path / "in") | snapshot_files(tmp_path / "model")
        == files_after_crash
    )
    group_keys = {
        "submission": "s1",
        "day": "2019-01-01",
        "comment_score": "1",
        "submission_score": "5",
    }
    assert_rows_equal(
        reports, [(*group, 90, 1 / 3, 1 / 3, 1.0, 1.0) for group in group_keys.items()]
    )
    (cv_result,) = load_model(spark, job_dirs[1]).metrics["positive"][
        "cross_validation"
    ]
    assert cv_result["fold_aucs"] == [1.0, 1.0]


def test_sentiment_job_counts_all_comments_and_exceeds_min_auc(spark, sample_forum):
    rows = jobs.sentiment_job(spark, sample_forum).collect()
    expected = fetch_sql_rows(sample_forum, jobs_sql.SCORE_AND_REPORT_JOB)
    assert_rows_equal([row[:3] for row in rows], [row[:3] for row in expected])
    positive_counts = Counter()
    for row in rows:
        positive_counts[row.report] += row.pos_prob * row.n_comments
        assert row.pos_auc > 0.65 and row.neg_auc > 0.65
    del positive_counts["state"]
    assert list(positive_counts.values()) == pytest.approx([positive_counts["day"]] * 4)


def test_sentiment_job_from_dumps_reports_only_valid_lines(spark, odd_forum):
    valid_rows_cte = f"""WITH forum_comments AS {accepted("comment_lines", COMMENT_FIELDS)},
        submissions AS {accepted("submission_lines", STORY_FIELDS)}"""
    expected = fetch_sql_rows(odd_forum, valid_rows_cte + jobs_sql.SCORE_AND_REPORT_JOB)
    rows = jobs.sentiment_job_from_dumps(spark, odd_forum).collect()
    assert_rows_equal([row[:3] for row in rows], [row[:3] for row in expected])


def test_rerun_overwrites_report_files(spark, odd_forum, tmp_path):
    model_dir = str(tmp_path / "model")
    report_dir = str(tmp_path / "reports")
    save_model(Forum(spark, odd_forum).model(), model_dir)
    full_rows = sentiment.score_and_report(
        spark, odd_forum, model_dir, report_dir
    ).collect()
    sampled_rows = sentiment.score_and_report(
        spark, odd_forum, model_dir, report_dir, 0.1
    ).collect()
    assert 0 < len(sampled_rows) < len(full_rows)
    for report, key in REPORT_KEYS.items():
        stored_rows = read_report(spark, report_dir, report).collect()
        assert_rows_equal(
            [
                (None if row[0] is None else str(row[0]), *row[1:])
                for row in stored_rows
            ],
            [
                (r.group_key, r.pos_prob, r.neg_prob)
                for r in sampled_rows
                if r.report == report
            ],
        )
        n_rows = 0
        for path in Path(report_dir, report).rglob("*.csv"):
            with path.open(newline="") as file:
                header, *rows = csv.reader(file)
            assert header == [key.name, "pos_prob", "neg_prob"]
            n_rows += len(rows)
        assert n_rows == len(stored_rows)


def test_sampled_reports_job_matches_reports_built_from_sample(spark, odd_forum):
    forum = Forum(spark, odd_forum)
    sample_df = corpus.sample_comments(spark, odd_forum, fraction=0.3, seed=4)
    expected = build_standard_reports(
        score_corpus(sample_df, forum.stories, forum.model())
    )
    assert_rows_equal(
        jobs.sampled_reports_job(spark, odd_forum, fraction=0.3, seed=4), expected
    )


def test_cleaning_quarantines_lines_without_a_body(spark, tmp_path):
    # The invalid lines are synthetic test data.
    lines = ['{"id": 7, "body": "Hi, you", "score": "x"}', '{"id": "c2"}', "{", ""]
    output_dir = str(tmp_path / "cleaned")
    cleaned_df = clean_corpus(
        spark, write_dump(tmp_path / "dump.json", *lines), output_dir
    )
    assert_rows_equal(cleaned_df, [(None, "hi , you", "hi you", "", "")])
    quarantine_df = (
        StoredTable(spark, output_dir, CLEANED_SCHEMA)
        .read_quarantine()
        .drop("source_file")
    )
    assert_rows_equal(quarantine_df, [(lines[1], "no_body"), ("{", "malformed")])


def test_merge_dump_is_idempotent(spark, tmp_path):
    table = LatestTable(spark, str(tmp_path / "table"), COMMENTS_SCHEMA)
    table.create(
        make_comments_df(
            spark, *map(comment, ["edited", "tied", "tied", "stale", None])
        )
    )
    dump = write_dump(
        tmp_path / "dump.json",
        comment("edited", None, retrieved_on=NEW_YEAR_EPOCH + 1),
        comment("tied", "zzz"),
        comment("stale", "zzz", retrieved_on=None),
        comment("new", "a"),
        comment("new", "b"),
    )
    changes = merge_dump(table, dump, str(tmp_path / "crawl"))
    unchanged_rows = [("tied", "good", "kept"), ("stale", "good", "kept")]
    upserted_rows = [("edited", None, "updated"), ("new", "b", "inserted")]
    assert_rows_equal(
        with_changes(table.read(), changes).select("id", "body", "change"),
        unchanged_rows + upserted_rows,
    )
    files_after_merge = snapshot_files(tmp_path / "table")
    assert_rows_equal(merge_dump(table, dump, str(tmp_path / "crawl")), [])
    assert snapshot_files(tmp_path / "table") == files_after_merge


def test_merge_rewrites_only_changed_month_partitions(spark, tmp_path, monkeypatch):
    def make_comment_on_day(comment_id: str, day_offset: int, **fields) -> dict:
        return comment(
            comment_id,
            created_utc=NEW_YEAR_EPOCH + day_offset * SECONDS_PER_DAY,
            **fields,
        )

    table = LatestTable(spark, str(tmp_path / "table"), COMMENTS_SCHEMA)
    table.create(
        make_comments_df(
            spark,
            make_comment_on_day("quiet", 0),
            make_comment_on_day("moved", 31),
            make_comment_on_day("old", 60),
        )
    )
    moved_comment = make_comment_on_day("moved", 60, retrieved_on=NEW_YEAR_EPOCH + 1)
    files_before_merge = snapshot_files(tmp_path / "table")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoragePath, "write_text", stop)
        table.merge(make_comments_df(spark, moved_comment))
    assert snapshot_files(tmp_path / "table") == files_before_merge

    table.merge(make_comments_df(spark, moved_comment))
    rewritten_partitions = {
        path.parent.name
        for path in snapshot_files(tmp_path / "table").keys()
        ^ files_before_merge.keys()
    }
    assert rewritten_partitions == {"month=2019-02-01", "month=2019-03-01"}
    expected = make_comments_df(
        spark,
        make_comment_on_day("quiet", 0),
        moved_comment,
        make_comment_on_day("old", 60),
    )
    assert_rows_equal(spark.read.parquet(table.folder.path).drop("month"), expected)


def test_model_is_promoted_only_if_both_classifiers_improve(spark, tmp_path):
    labeled_texts = [("good", "1"), ("bad", "-1"), ("so", "0")] * 12
    comments = make_comments_df(
        spark, *(comment(f"c{n}", body) for n, (body, _) in enumerate(labeled_texts))
    )
    labels = [
        (f"c{n}", None, None, label) for n, (_, label) in enumerate(labeled_texts)
    ]
    examples = materialize_examples(
        comments, create_literal_table(spark, labels, LABELS_SCHEMA)
    )
    better_model = make_keyword_model(spark, "better")
    positive_only_weights = create_literal_table(
        spark, [("good", 5.0, 0.0)], WEIGHTS_SCHEMA
    )
    positive_only_model = replace(
        better_model, name="one_sided", weights=positive_only_weights
    )
    serving_dir = str(tmp_path)
    save_model(
        replace(
            better_model,
            name="blind",
            weights=create_literal_table(spark, [], WEIGHTS_SCHEMA),
        ),
        serving_dir,
    )

    assert not promote_if_better(positive_only_model, examples, serving_dir)
    assert not promote_if_better(
        better_model, examples.where("negative = 0"), serving_dir
    )
    assert load_model(spark, serving_dir).name == "blind"
    assert promote_if_better(better_model, examples, serving_dir)
    assert load_model(spark, serving_dir).name == "better"
    first_decision, *_ = (
        json.loads(path.read_text()) for path in sorted(tmp_path.rglob("decision.json"))
    )
    assert first_decision == {
        "incumbent": {"name": "blind", "test_auc": {"positive": 0.5, "negative": 0.5}},
        "candidate": {
            "name": "one_sided",
            "test_auc": {"positive": 1.0, "negative": 0.5},
        },
        "promoted": False,
    }


def test_story_report_refresh_matches_full_recomputation(spark, tmp_path):
    def make_story_comment(story_id: str, body: str = "good", **fields) -> dict:
        return comment(
            f"in_{story_id}", body, **{"link_id": f"t3_{story_id}", **fields}
        )

    model = make_keyword_model(spark)
    store = StoryReportStore(spark, str(tmp_path / "store"))
    store.create(
        make_comments_df(
            spark,
            *map(make_story_comment, ["same", "edited", "mocked", "left", "late"]),
        ),
        make_stories_df(
            spark, *map(story, ["same", "edited", "mocked", "left", "quiet"])
        ),
        model,
    )
    refetch_fields = {"retrieved_on": NEW_YEAR_EPOCH + 1}
    comment_dump = write_dump(
        tmp_path / "comments.json",
        make_story_comment("same", "very good", **refetch_fields),
        make_story_comment("edited", "bad", **refetch_fields),
        make_story_comment("mocked", "good /s", **refetch_fields),
        make_story_comment("left", link_id="t3_quiet", **refetch_fields),
        make_story_comment("unknown"),
    )
    story_dump = write_dump(tmp_path / "stories.json", story("late"))
    expected_changes = [
        ("same", 1, 1.0, 0.0, "unchanged"),
        ("edited", 1, 0.0, 1.0, "updated"),
        ("quiet", 1, 1.0, 0.0, "inserted"),
        ("late", 1, 1.0, 0.0, "inserted"),
        ("mocked", 0, None, None, "deleted"),
        ("left", 0, None, None, "deleted"),
    ]
    assert_rows_equal(store.refresh(comment_dump, story_dump), expected_changes)
    rerun_changes = store.refresh(comment_dump, story_dump)
    assert_rows_equal(
        rerun_changes, [(*row[:4], "unchanged") for row in expected_changes[:4]]
    )
    recomputed_df = shares_by_submission(
        score_corpus(store.comments(), store.stories(), model)
    )
    assert_rows_equal(store.report(), recomputed_df)


def test_interrupted_backfill_resumes_after_last_committed_month(
    spark, tmp_path, monkeypatch
):
    timestamps = [
        MIN_EPOCH_SECONDS,
        NEW_YEAR_EPOCH - 1,
        NEW_YEAR_EPOCH,
        NEW_YEAR_EPOCH + 30 * SECONDS_PER_DAY,
        MAX_EPOCH_SECONDS,
        None,
        2**62,
    ]
    comments = make_comments_df(
        spark, *(comment("c1", created_utc=ts) for ts in timestamps)
    )
    inputs = comments, make_stories_df(spark, story("s1")), make_keyword_model(spark)
    table = MonthlyScores(spark, str(tmp_path / "scores"))
    assert_rows_equal(table.read(), [])

    original_write_text = StoragePath.write_text

    def crash_on_second_month(path: StoragePath, text: str) -> None:
        (stop if "2018-12-01" in text else original_write_text)(path, text)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoragePath, "write_text", crash_on_second_month)
        table.backfill(*inputs)
    assert list(tmp_path.glob("_history/scores/unfinished-*/*.parquet"))
    assert_rows_equal(table.read().select("month"), [(date.min,)])

    remaining_months = [date(2018, 12, 1), date(2019, 1, 1), date(9999, 12, 1), None]
    assert table.backfill(*inputs) == remaining_months
    assert_rows_equal(
        table.read().select(*SCORED_COLUMNS), score_corpus(*inputs).rows()
    )
    runs = table.read().select("month", "written_by_run").distinct()
    assert_rows_equal(
        runs, [(date.min, 1), *((month, 2) for month in remaining_months)]
    )

    files_after_backfill = snapshot_files(tmp_path)
    assert table.backfill(*inputs) == []
    assert snapshot_files(tmp_path) == files_after_backfill


def test_backfill_scans_input_once_for_planning_and_once_per_month(
    spark, tmp_path, no_broadcast
):
    rows = [
        comment("c", created_utc=NEW_YEAR_EPOCH + month * 31 * SECONDS_PER_DAY)
        for month in range(3)
    ]
    comments, comment_reads = with_read_counter(make_comments_df(spark, *rows))
    stories, story_reads = with_read_counter(make_stories_df(spark, story("s1")))
    table = MonthlyScores(spark, str(tmp_path / "scores"))
    expected_scans = 1 + len(
        table.backfill(comments, stories, make_keyword_model(spark))
    )
    assert table.read().count() == len(rows)
    assert (comment_reads.value, story_reads.value) == (
        expected_scans * len(rows),
        expected_scans,
    )


def test_backfill_matches_single_run_on_join_key_edge_cases(
    spark, tmp_path, no_broadcast
):
    rows, stories = make_join_key_edge_cases()
    undated_rows = [row | {"created_utc": None} for row in rows]
    unscorable_rows = [
        comment("c", link_id="t3_gone", created_utc=0),
        comment("c", None, created_utc=0),
    ]
    stories_and_model = make_stories_df(spark, *stories), make_keyword_model(spark)
    table = MonthlyScores(spark, str(tmp_path / "scores"))
    assert table.backfill(make_comments_df(spark), *stories_and_model) == []

    comments = make_comments_df(spark, *rows, *undated_rows, *unscorable_rows)
    pending_months = table.pending_months(comments, stories_and_model[0])
    assert (
        table.backfill(comments, *stories_and_model)
        == pending_months
        == [date(2019, 1, 1), None]
    )
    assert table.read().count() == 20
    assert_rows_equal(
        table.read().select(*SCORED_COLUMNS),
        score_corpus(comments, *stories_and_model).rows(),
    )
