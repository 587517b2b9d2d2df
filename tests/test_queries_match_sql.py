"""Every query with a SQL equivalent matches the result of its DuckDB reference statement."""

import importlib
import inspect

import pytest

from tests.comparison import assert_matches_sql
from tests.odd_forum import make_model_catalog, write_tables

MODULES = [
    "text",
    "ingest",
    "corpus",
    "training",
    "scoring",
    "reports",
    "jobs",
    "streams",
]


def collect_query_cases() -> list:
    cases = []
    for module_name in MODULES:
        query_module = importlib.import_module(f"threadtone.queries.{module_name}")
        sql_module = importlib.import_module(f"threadtone.queries.{module_name}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if query.__module__ == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                cases.append(
                    pytest.param(query, getattr(sql_module, name.upper()), id=name)
                )
    return cases


@pytest.mark.parametrize(("query", "statement"), collect_query_cases())
class TestQueryMatchesSql:
    def test_on_edge_cases_without_broadcast(
        self, spark, odd_forum, no_broadcast, query, statement
    ):
        assert_matches_sql(query(spark, odd_forum), odd_forum, statement)

    @pytest.mark.exhaustive
    def test_on_sample_data(self, spark, sample_forum, query, statement):
        assert_matches_sql(query(spark, sample_forum), sample_forum, statement)

    @pytest.mark.exhaustive
    def test_on_empty_tables(self, spark, tmp_path, query, statement):
        empty_forum = write_tables(tmp_path, **make_model_catalog())
        assert_matches_sql(query(spark, empty_forum), empty_forum, statement)
