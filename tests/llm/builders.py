"""Test data builders for small, synthetic documents."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadtone.plans.literals import create_literal_table

SYLLABLES = "ba do fi gu ka le mi no pra qua ré si tu vo wü xa".split()
STOP_WORDS = "the of and to in a is that for it".split()
# Names that collide with the operators' internal columns or that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "order_id",
    "version",
    "count",
    "positions",
    "cleaned",
    "dropped",
    "overlap",
    "digest",
    "group",
    "said",
    "_input_0",
    "_shard",
    "a.b",
    "Text `x`",
]


def prose(seed: int, n_words: int = 80) -> str:
    """Generate one line of synthetic words, different for each seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(STOP_WORDS) if rng.random() < 0.3 else pseudoword

    return " ".join(generate_word() for _ in range(n_words)).capitalize() + "."


def documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame, shuffled so multiple tasks evaluate it, not the optimiser."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return create_literal_table(spark, rows, "doc_id bigint, text string").repartition(
        3
    )


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each conflicting name and ``extra_names``, with its name as the value."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, *extra_names])
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> list[dict]:
    """Assert that the conflicting columns are unchanged and return the rows without them."""
    assert len(set(df.columns)) == len(df.columns)
    rows = [row.asDict(recursive=True) for row in df.collect()]
    assert all(
        row.pop(name) == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return rows
