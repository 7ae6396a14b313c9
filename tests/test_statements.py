"""Compare each query with its DuckDB reference SQL, if any, on sample, messy and empty datasets."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

import skyledger
from tests.support import assert_matches_statement, get_physical_plan


def _discover_queries_with_sql():
    for path in sorted(Path(skyledger.__file__).parent.glob("*/queries.py")):
        module = import_module(f"skyledger.{path.parent.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (path.parent / "sql" / f"{name}.sql").exists():
                yield name, function


QUERIES = dict(_discover_queries_with_sql())


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)

    def check_query(name):
        result = QUERIES[name](spark, data_dir)
        plan = get_physical_plan(result)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert_matches_statement(result, name, data_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(check_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
