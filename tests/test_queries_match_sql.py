"""Check that every query with a DuckDB reference statement returns the same columns and rows as that statement."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from loglantern import queries
from tests.support import assert_matches_sql


def discover_sql_queries():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module.name.endswith("_sql"):
            statements = vars(importlib.import_module(f"{module.name}_sql"))
            for name, query in vars(importlib.import_module(module.name)).items():
                if (
                    getattr(query, "__module__", None) == module.name
                    and name.upper() in statements
                ):
                    yield name, (query, statements[name.upper()])


SQL_QUERIES = dict(discover_sql_queries())


@pytest.fixture(scope="module")
def comparisons(spark, sample_dir, request):
    """Yield futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""

    def compare(name, data_dir):
        query, statement = SQL_QUERIES[name]
        session = spark.newSession()
        if data_dir == sample_dir:
            session.conf.set("spark.sql.codegen.wholeStage", "true")
            session.conf.set("spark.sql.codegen.factoryMode", "FALLBACK")
        return assert_matches_sql(query(session, data_dir), data_dir, statement)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["snapshot"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["snapshot"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(comparisons, name, snapshot):
    row_count = comparisons[name, snapshot].result()
    assert row_count or snapshot != "sample_dir", "two empty results prove nothing"
