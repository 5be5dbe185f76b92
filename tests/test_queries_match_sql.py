"""Tests that every query with a reference SQL statement returns the same result as that SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmeter import queries
from tests.support import assert_same_rows, connect_duckdb


def _discover_sql_queries():
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        module = importlib.import_module(f"{queries.__name__}.{name}")
        for constant, sql in vars(
            importlib.import_module(f"{module.__name__}_sql")
        ).items():
            if constant[0].isupper() and hasattr(module, constant.lower()):
                yield pytest.param(
                    getattr(module, constant.lower()), sql, id=constant.lower()
                )


@pytest.fixture(scope="module")
def outcomes(spark, any_dir, request):
    """Yield a (columns, rows) future per selected query, running their small jobs concurrently."""

    def run_query(query):
        result_df = query(spark, any_dir)
        return result_df.columns, result_df.collect()

    test_items = (item for item in request.session.items if item.path == request.path)
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in test_items
    )
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(_discover_sql_queries()))
def test_query_matches_reference_sql(any_dir, outcomes, query, sql):
    columns, rows = outcomes[query].result()
    expected = connect_duckdb(any_dir).sql(sql)
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
