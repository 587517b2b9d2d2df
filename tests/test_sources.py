"""Tests for readers and writers. Malformed lines and corrupt files are synthetic."""

import bz2
import json
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, regexp_extract

from tests.builders import make_keyword_model, make_stories_df, story, write_dump
from tests.comparison import assert_rows_equal, snapshot_files
from threadtone.folders import StoragePath
from threadtone.forum import Forum
from threadtone.operators.audits import profile_fields
from threadtone.plans.literals import create_literal_table
from threadtone.schemas import (
    DOUBLE,
    LABELS_SCHEMA,
    LINES_SCHEMA,
    STORIES_SCHEMA,
    STRING,
    build_schema,
)
from threadtone.sources.csv_files import read_csv, write_csv
from threadtone.sources.json_dumps import ingest_dump, parse_dump
from threadtone.sources.label_files import ingest_label_files
from threadtone.sources.line_archives import restore_csv_parts
from threadtone.sources.models import load_model, load_model_history, save_model
from threadtone.sources.report_files import read_daily_series
from threadtone.sources.tables import StoredTable, load_or_convert

SPARK_ERRORS = (Py4JJavaError, PySparkException)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"), STORIES_SCHEMA)


def test_invalid_lines_are_quarantined_with_source_file_and_reason(table, tmp_path):
    invalid_lines = {
        '{"id":"cut': "malformed",
        '{"score":"x"}': "no_id",
        '{"id":"a","title":1}': "bad_type",
    }
    dump_path = tmp_path / "stories.json.bz2"
    dump_path.write_bytes(
        bz2.compress(
            "\r\n".join([json.dumps(story("s1")), " ", *invalid_lines]).encode()
        )
    )
    assert_rows_equal(ingest_dump(str(dump_path), table).select("id"), [("s1",)])
    quarantined_rows = table.read_quarantine().collect()
    assert {row.line_text: row.reason for row in quarantined_rows} == invalid_lines
    assert all(row.source_file.endswith(dump_path.name) for row in quarantined_rows)


def test_size_and_nesting_depth_do_not_make_json_malformed(spark, tmp_path):
    def make_nested_json(depth: int, inner_suffix: str = "") -> str:
        return '[{"a":' * depth + f'["]"{inner_suffix}]' + "}]" * depth

    expected_reasons = {
        f'"extra": {"9" * 5000}': None,
        f'"extra": {make_nested_json(501)}': None,
        f'"extra": {make_nested_json(50_000)}': None,
        f'"extra": "{"x" * 21_000_000}"': None,
        '"extra": {"x": 1, "x": 2}': None,
        '"title": "half a pair: \\ud83d"': None,
        f'"score": "{"0" * 5000}7"': None,
        f'"score": {"9" * 5000}': "bad_type",
        f'"title": {make_nested_json(50_000)}': "bad_type",
        f'"extra": {make_nested_json(50_000, ",")}': "malformed",
        f'"extra": {make_nested_json(50_000)[:-1]}': "malformed",
        f'"extra": {"9" * 5000}, "x": NaN': "malformed",
    }
    lines = [
        f'{{"id": "{index}", {fields}}}'
        for index, fields in enumerate(expected_reasons)
    ]
    parsed_df = parse_dump(
        spark, write_dump(tmp_path / "dump.json", *lines), STORIES_SCHEMA
    )
    actual_df = parsed_df.select(
        regexp_extract("line_text", "[0-9]+", 0).cast("int"), "reason"
    )
    assert_rows_equal(actual_df, enumerate(expected_reasons.values()))


def test_profile_fields_counts_objects_with_duplicate_keys(spark):
    lines = ['{"a": 1, "a": 2.5, "a": "x", "m": {"x": 1, "x": 2}}', "{}", "[]"]
    lines_df = create_literal_table(
        spark, [("s", line) for line in lines], "source string, line_text string"
    )
    expected_fields = [("a", "number"), ("a", "string"), ("m", "object")]
    assert_rows_equal(
        profile_fields(lines_df), [("s", *field, 1, 0.5) for field in expected_fields]
    )


@pytest.mark.parametrize("keys", [["s2", "s3"], []])
def test_parquet_readers_see_only_current_rows_after_overwrite(
    spark, table, tmp_path, keys
):
    make_stories_df(spark, story("leftover")).write.parquet(table.path)
    ingest_dump(
        write_dump(tmp_path / "first.json", story("s1"), "{"), table, overwrite=True
    )
    ingest_dump(
        write_dump(tmp_path / "next.json", "{", *map(story, keys)),
        table,
        overwrite=True,
    )
    assert_rows_equal(
        spark.read.parquet(table.path), make_stories_df(spark, *map(story, keys))
    )
    assert pq.read_table(table.path).to_pylist() == [story(key) for key in keys]


@pytest.mark.parametrize("renames", [1, 2])
def test_interruption_between_renames_causes_no_data_loss(
    spark, table, monkeypatch, renames
):
    table.write(make_stories_df(spark, story("old")))
    allowed_renames = iter(range(renames))
    original_move_to = StoragePath.move_to

    def move_or_interrupt(source: StoragePath, target: StoragePath) -> None:
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "move_to", move_or_interrupt)
        table.write(make_stories_df(spark, story("new")), overwrite=True)
    assert_rows_equal(table.read().select("id"), [("old" if renames == 1 else "new",)])
    table.write(make_stories_df(spark, story("newest")), overwrite=True)
    assert_rows_equal(table.read().select("id"), [("newest",)])


def test_large_label_file_is_restored_in_parts_with_headers(spark, tmp_path):
    lines = [
        "",
        'bad"header',
        " ",
        " ",
        "labeldjt,input_id",
        *(f"1,c{n}" for n in range(10)),
    ]
    archive_df = create_literal_table(
        spark, [(n, "a.csv", line) for n, line in enumerate(lines)], LINES_SCHEMA
    )
    parts_dir = restore_csv_parts(archive_df, str(tmp_path / "parts"), lines_per_part=3)
    assert len(list(tmp_path.glob("parts/**/*.txt"))) == 5
    labels_df = ingest_label_files(
        parts_dir, StoredTable(spark, str(tmp_path / "table"), LABELS_SCHEMA)
    )
    assert_rows_equal(labels_df, [(f"c{n}", None, None, "1") for n in range(10)])


def test_replacing_table_requires_overwrite(table, tmp_path):
    ingest_dump(write_dump(tmp_path / "first.json", story("s1")), table)
    second_dump_path = write_dump(tmp_path / "second.json", story("s2"))
    with pytest.raises(FileExistsError):
        ingest_dump(second_dump_path, table)
    assert_rows_equal(table.read().select("id"), [("s1",)])
    assert_rows_equal(
        ingest_dump(second_dump_path, table, overwrite=True).select("id"), [("s2",)]
    )


def test_failed_write_leaves_existing_table_readable(spark, table):
    error_col = raise_error("stop").cast("string")
    failing_df = (
        make_stories_df(spark, story("s2"))
        .repartition(2)
        .withColumn("title", error_col)
    )
    with pytest.raises(SPARK_ERRORS):
        table.write(failing_df)
    assert not table.is_complete()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.write(make_stories_df(spark, story("s1")))
    with pytest.raises(SPARK_ERRORS):
        table.write(failing_df, overwrite=True)
    assert_rows_equal(table.read().select("id"), [("s1",)])


def test_load_or_convert_rebuilds_incomplete_table_once(spark, table, tmp_path):
    make_stories_df(spark, story("leftover")).write.parquet(table.path)
    (tmp_path / "table" / "_SUCCESS").unlink()
    dump_path = write_dump(tmp_path / "dump.json", story("s1"))
    for should_convert in (True, False):
        df, converted = load_or_convert(
            table, lambda: parse_dump(spark, dump_path, STORIES_SCHEMA)
        )
        assert converted == should_convert
        assert_rows_equal(df.select("id"), [("s1",)])


def test_load_or_convert_reuses_complete_table_and_raises_on_corruption(
    spark, table, tmp_path
):
    make_stories_df(spark, story("s1")).write.parquet(table.path)
    files_before = snapshot_files(tmp_path)
    assert_rows_equal(load_or_convert(table, pytest.fail).rows.select("id"), [("s1",)])
    assert snapshot_files(tmp_path) == files_before

    for part_file in (tmp_path / "table").glob("part-*"):
        part_file.write_bytes(b"not Parquet at all")
    with pytest.raises(SPARK_ERRORS):
        load_or_convert(table, pytest.fail).rows.collect()


def test_label_files_split_across_partitions_use_their_own_headers(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    write_dump(
        tmp_path / "in" / "a.csv", "input_id,labeldjt", *(f"a{n},1" for n in range(700))
    )
    write_dump(
        tmp_path / "in" / "b.csv", *[""] * 2000, "LABELDJT,Input_id", *["-1,b"] * 700
    )
    table = StoredTable(spark, str(tmp_path / "table"), LABELS_SCHEMA)
    expected = [(f"a{n}", None, None, "1") for n in range(700)] + [
        ("b", None, None, "-1")
    ] * 700
    assert_rows_equal(ingest_label_files(str(tmp_path / "in"), table), expected)


def test_badly_quoted_label_lines_are_quarantined(spark, tmp_path):
    long_line = '"' + 'a""' * 20_000 + '"' + ",x" * 20_000
    lines = ['bad"header', "input_id", '"open', "c1", long_line]
    table = StoredTable(spark, str(tmp_path / "table"), LABELS_SCHEMA)
    labels_df = ingest_label_files(write_dump(tmp_path / "labels.csv", *lines), table)
    assert_rows_equal(labels_df.select("input_id"), [("c1",), ('a"' * 20_000,)])
    expected_quarantine = [('bad"header', "bad_quoting"), ('"open', "bad_quoting")]
    assert_rows_equal(
        table.read_quarantine().select("line_text", "reason"), expected_quarantine
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    keys = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        'a""b',
        "\\",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "é😀",
    ]
    schema = build_schema(key=STRING, share=DOUBLE)
    rows = [(key, share) for key in keys for share in (None, 1 / 3, 5e-324)]
    write_csv(create_literal_table(spark, rows, schema), str(tmp_path / "out"))
    actual_rows = read_csv(spark, str(tmp_path / "out"), schema).collect()
    assert sorted(map(repr, map(tuple, actual_rows))) == sorted(map(repr, rows))


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    write_dump(tmp_path / "a.csv", "x,y", "1,2")
    write_dump(tmp_path / "b.csv", "y,x", "2,1")
    with pytest.raises(SPARK_ERRORS):
        read_csv(spark, str(tmp_path), build_schema(x=STRING)).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_daily_series_drops_excluded_date_but_keeps_null_dates(
    spark, tmp_path, line_end
):
    lines = [
        ",neg_pred,date,pos_pred",
        "0,0.5,1/5/19,0.25",
        "1,1,12/31/18,1",
        "2,0,,0",
        "3,1,x,0",
    ]
    (tmp_path / "daily.csv").write_bytes(line_end.join(lines).encode())
    expected = [(date(2019, 1, 5), 0.25, 0.5), (None, 0.0, 0.0), (None, 0.0, 1.0)]
    assert_rows_equal(read_daily_series(spark, str(tmp_path / "daily.csv")), expected)


def test_model_round_trip_preserves_all_fields(spark, odd_forum, tmp_path):
    model = replace(
        Forum(spark, odd_forum).model(),
        neg_intercept=float("-inf"),
        pos_threshold=1 / 3,
        metrics={"positive": {"test_auc": 0.75}},
    )
    save_model(model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert_rows_equal(loaded.weights, model.weights)
    assert vars(replace(loaded, weights=None)) == vars(replace(model, weights=None))
    assert loaded.test_aucs == (0.75, None)


def test_replacing_model_requires_overwrite(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    save_model(make_keyword_model(spark, "first"), path)
    files_before = snapshot_files(tmp_path)
    with pytest.raises(FileExistsError):
        save_model(make_keyword_model(spark, "second"), path)
    assert snapshot_files(tmp_path) == files_before
    save_model(make_keyword_model(spark, "second"), path, overwrite=True)
    assert load_model(spark, path).name == "second"
    assert [model.name for model in load_model_history(spark, path)] == [
        "first",
        "second",
    ]


def test_unknown_catalog_model_error_includes_model_name(spark, odd_forum):
    with pytest.raises(LookupError, match="nonesuch"):
        Forum(spark, odd_forum).model("nonesuch")
