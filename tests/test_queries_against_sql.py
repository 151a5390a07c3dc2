"""Check that every query with reference SQL returns the same columns, types and rows as that SQL."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tarline.queries
from tests.comparing import assert_matches_sql


def queries_with_sql() -> list:
    cases = []
    for module_info in pkgutil.iter_modules(tarline.queries.__path__):
        module = importlib.import_module(f"tarline.queries.{module_info.name}")
        for name, query in vars(module).items():
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and getattr(query, "__module__", None) == module.__name__:
                cases.append(pytest.param(query, sql, id=name))
    return cases


@pytest.fixture(scope="module")
def results(request, start_query, awkward_tables) -> dict:
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = [item.callspec.params["query"] for item in selected_tests]
    return {query: start_query(query, awkward_tables) for query in queries}


@pytest.mark.parametrize(("query", "sql"), queries_with_sql())
def test_query_matches_sql_on_edge_cases(results, awkward_tables, query, sql):
    assert_matches_sql(results[query].result(), sql, awkward_tables)
