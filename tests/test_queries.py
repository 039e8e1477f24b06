"""Tests that each query matches its reference SQL statement, where one is defined."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from barvault import queries
from tests.comparison import assert_same_rows, run_sql

QUERY_MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(queries.__path__, "barvault.queries.")
]

SQL_STATEMENTS = {
    getattr(module, name.removesuffix("_SQL").lower()): statement
    for module in QUERY_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Map each selected query to a future for its result.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, data_dir).toArrow(), query)
        for query in dict.fromkeys(selected_queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, query):
    expected = run_sql(SQL_STATEMENTS[query], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[query].result(), expected)
