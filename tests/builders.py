"""Test data builders for small, synthetic comments, stories and models."""

import json
from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from threadtone.model import SentimentModel
from threadtone.plans.literals import create_literal_table
from threadtone.schemas import COMMENTS_SCHEMA, STORIES_SCHEMA, WEIGHTS_SCHEMA

NEW_YEAR_EPOCH = 1_546_300_800


def comment(key: str | None, body: str | None = "good", **fields) -> dict:
    timestamps = {"created_utc": NEW_YEAR_EPOCH, "retrieved_on": NEW_YEAR_EPOCH}
    return {
        "id": key,
        "body": body,
        "link_id": "t3_s1",
        "score": 1,
        **timestamps,
        **fields,
    }


def story(key: str | None, **fields) -> dict:
    timestamps = {"created_utc": NEW_YEAR_EPOCH, "retrieved_on": NEW_YEAR_EPOCH}
    return {"id": key, "title": "A story", "score": 5, **timestamps, **fields}


def make_comments_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_literal_table(
        spark,
        [tuple(map(row.get, COMMENTS_SCHEMA.names)) for row in rows],
        COMMENTS_SCHEMA,
    )


def make_stories_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_literal_table(
        spark,
        [tuple(map(row.get, STORIES_SCHEMA.names)) for row in rows],
        STORIES_SCHEMA,
    )


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a ``body`` DataFrame, shuffled so it is evaluated by tasks, not the optimiser."""
    return create_literal_table(
        spark, [(text,) for text in texts], "body string"
    ).repartition(2)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a copy of ``df`` without size statistics and an accumulator counting rows scanned."""
    spark = df.sparkSession
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row: tuple) -> tuple:
        rows_read.add(1)
        return row

    return (
        spark.createDataFrame(df.coalesce(2).rdd.map(count_row), df.schema),
        rows_read,
    )


def make_join_key_edge_cases() -> tuple[list[dict], list[dict]]:
    """Build comments and stories with null, empty, duplicate and unmatched keys (10 join pairs)."""
    link_ids = ["t3_s1", "t3_s1", "t1_s1", "t3_s2", "t3_", "x", "t3_missing", None]
    comments = [comment("c", link_id=link_id) for link_id in link_ids]
    comments += [
        comment(None),
        comment("c", ""),
        comment("c", None),
        comment("c", "good /s"),
    ]
    return comments, [
        *map(story, ["s1", "s2", "s2", "", "quiet", None]),
        story("s2", score=None),
    ]


def make_keyword_model(spark: SparkSession, name: str = "simple") -> SentimentModel:
    """Build a model that flags texts containing "good" as positive and "bad" as negative."""
    weights = create_literal_table(
        spark, [("good", 5.0, 0.0), ("bad", 0.0, 5.0)], WEIGHTS_SCHEMA
    )
    return SentimentModel(name, weights, -3.0, -3.0)


def write_dump(path: Path, *lines: dict | str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(x if isinstance(x, str) else json.dumps(x) for x in lines)
    )
    return str(path)
