import shutil
from pathlib import Path

import pytest

from tests.builders import comment, story, write_dump
from tests.comparison import assert_matches_sql, snapshot_files
from threadtone.cli import COMMANDS, main
from threadtone.forum import Forum
from threadtone.queries import corpus_sql, reports_sql
from threadtone.sources.models import save_model


@pytest.fixture(scope="module")
def model_dir(spark, odd_forum, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    save_model(Forum(spark, odd_forum).model(), path)
    return path


@pytest.mark.parametrize("command", [handler.__name__ for handler in COMMANDS])
def test_command_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert f"usage: threadtone {command}" in capsys.readouterr().out


def test_query_command_writes_full_result(spark, odd_forum, tmp_path):
    output_dir = str(tmp_path / "out")
    main(["query", "flair_to_state", odd_forum, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), odd_forum, corpus_sql.FLAIR_TO_STATE
    )


def test_sql_command_queries_scored_comments(spark, odd_forum, model_dir, tmp_path):
    statement = """
        SELECT state, count(*) n_comments, avg(is_positive) pos_prob, avg(is_negative) neg_prob
        FROM scored_comments WHERE state != 'not_state' GROUP BY state"""
    output_dir = str(tmp_path / "out")
    main(
        ["sql", statement, odd_forum, "--model-dir", model_dir, "--output", output_dir]
    )
    assert_matches_sql(
        spark.read.parquet(output_dir), odd_forum, reports_sql.SENTIMENT_BY_STATE
    )


def test_job_prints_output_directory(spark, tmp_path, capsys):
    dump_path = write_dump(
        tmp_path / "dump.json", comment("c1", "See www.a.example now.")
    )
    main(["clean", dump_path, str(tmp_path / "out"), "--narrow-urls"])
    output_dir = capsys.readouterr().out.removeprefix("Written to ").strip()
    assert spark.read.parquet(output_dir).first().unigrams == "see now"


def test_merges_crawls_without_modifying_single_file_source_table(
    spark, odd_forum, tmp_path
):
    data_dir = Path(shutil.copytree(odd_forum, tmp_path / "data"))
    initial_snapshot = snapshot_files(data_dir)
    output_dir = str(tmp_path / "merged")
    for story_id in ("first", "second"):
        dump_path = write_dump(tmp_path / f"{story_id}.json", story(story_id))
        main(
            [
                "merge",
                str(data_dir),
                "submissions",
                dump_path,
                str(tmp_path / "crawl"),
                output_dir,
            ]
        )
    existing_ids = {row.id for row in Forum(spark, odd_forum).stories.collect()} - {
        None
    }
    merged_ids = [row.id for row in spark.read.parquet(output_dir).collect()]
    assert sorted(merged_ids) == sorted(existing_ids | {"first", "second"})
    assert snapshot_files(data_dir) == initial_snapshot
