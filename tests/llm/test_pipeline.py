"""End-to-end tests for the five pipeline stages. Documents and benchmark items are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.builders import (
    documents,
    prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from threadtone.llm.tokenizing import Encoder, read_definition
from threadtone.plans.literals import create_literal_table
from threadtone.plans.scratch import materialize

BENCHMARK_ITEM = prose(-1, 30)
FOOTER = "Thank you for reading this page."


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = create_literal_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    long_text = prose(30, 20_000)
    low_quality = [
        (1, None),
        (2, ""),
        (3, "spam " * 100),
        (4, prose(4).replace(" ", " | ")),
    ]
    pages = [(n, f"{prose(n)}\n{FOOTER}") for n in range(10, 16)]
    duplicates = [
        (30, long_text),
        (30, long_text),
        (31, long_text.replace(" ", "  ")),
        (None, long_text),
    ]
    other_rows = [
        (40, f"{prose(40)} {BENCHMARK_ITEM}"),
        (None, f"Home | Shop | Help\n{prose(41)}"),
    ]
    docs_df = documents(
        spark, low_quality + pages + duplicates + other_rows
    ).withColumn("n_chars", length("text"))
    docs_df = add_conflicting_columns(
        docs_df, "kept", "n_removed_lines", "contaminated"
    )

    other_rows[1] = (None, prose(41))
    trimmed_pages = [pages[0], *((n, prose(n)) for n in range(11, 16))]
    clean_rows = [*trimmed_pages, duplicates[0], other_rows[1]]
    expected_by_stage = [
        pages + duplicates + other_rows,
        trimmed_pages + duplicates + other_rows,
        [*clean_rows, other_rows[0]],
        clean_rows,
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        output_df = materialize(stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        actual = [row.values() for row in check_and_drop_conflicting_columns(output_df)]
        passthrough_values = ("kept", "n_removed_lines", "contaminated")
        assert_rows_equal(
            actual,
            [
                (doc_id, text, len(text), *passthrough_values)
                for doc_id, text in expected
            ],
        )
        docs_df = output_df

    encode = Encoder(read_definition()).ids
    lengths_df = pack(spark, docs_df, data_dir).groupBy("doc_id").sum("length")
    assert_rows_equal(
        lengths_df, [(doc_id, len(encode(text)) + 1) for doc_id, text in clean_rows]
    )


def test_pipeline_handles_empty_corpus(spark, data_dir):
    documents(spark, {}).write.parquet(f"{data_dir}/documents.parquet")
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), [])
