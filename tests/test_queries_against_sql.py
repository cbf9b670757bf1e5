"""Test that every built-in query with an exact result matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from metaferry.queries import (
    governance,
    inventory,
    migration,
    planning,
    streams,
    traffic,
)
from metaferry.queries.statements import load_statements
from metaferry.streaming.runner import Schedule
from tests.support import assert_matches_sql

SQL_STATEMENTS = load_statements()
QUERIES = {
    name: getattr(module, name)
    for module in (governance, inventory, migration, planning, streams, traffic)
    for name in SQL_STATEMENTS
    if hasattr(module, name)
}

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# These queries return no rows at the smallest scale factor, so they are compared at the next one.
QUERIES_NEEDING_MORE_ROWS = {"sweep_orphaned_contents"}


def compare(spark, name: str, folder: Path) -> None:
    if name in QUERIES_NEEDING_MORE_ROWS and folder.name == "sf0.001":
        folder = folder.with_name("sf0.01")
    result = QUERIES[name](spark, str(folder))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert_matches_sql(result, folder, SQL_STATEMENTS[name])


@pytest.fixture(scope="class")
def comparisons(request, spark, folder):
    """Run the class's selected comparisons concurrently, as a single one leaves most cores idle."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, spark, name, folder) for name in query_names}
    pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, test_data):
        return test_data / "sf0.001"

    @pytest.mark.parametrize("name", SQL_STATEMENTS)
    def test_query(self, comparisons, name):
        comparisons[name].result()


class TestOnAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, awkward_dir):
        return awkward_dir

    @pytest.mark.parametrize("name", SQL_STATEMENTS)
    def test_query(self, comparisons, name):
        comparisons[name].result()


class TestWithOneFilePerMicroBatch:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, awkward_dir):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                Schedule, "open", lambda _, source, table: source.read_stream(table, 1)
            )
            yield awkward_dir

    @pytest.mark.parametrize(
        "name", [name for name in SQL_STATEMENTS if hasattr(streams, name)]
    )
    def test_stream(self, comparisons, name):
        comparisons[name].result()
