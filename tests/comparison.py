"""Compare Spark results with expected rows, ignoring row order and floating-point rounding."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on ``data_dir`` and return its (column, type) pairs and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = conn.execute(query)
        dtypes = [(name, str(dtype)) for name, dtype, *_ in result.description]
        columns = [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype.lower())) for name, dtype in dtypes
        ]
        return columns, result.fetchall()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, query)[1]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert actual.dtypes == columns, f"{actual.dtypes} != {columns}"
    assert_rows_equal(actual, rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_stats(df: DataFrame) -> list[tuple[int, set[str]]]:
    """Execute ``df`` and return the row count and columns of each hash-partitioned shuffle."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += (node.children().apply(i) for i in range(node.children().size()))
        if (
            node_type == "ShuffleExchangeExec"
            and "hashpartitioning" in node.simpleString(1)
        ):
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append(
                (
                    records_written,
                    set(re.findall(r"\w+", node.schema().catalogString())),
                )
            )
    return shuffles


def count_shuffled_text_rows(df: DataFrame) -> int:
    return sum(
        count for count, columns in get_shuffle_stats(df) if columns & {"body", "text"}
    )


def snapshot_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return got == wanted
