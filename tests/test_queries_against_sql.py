"""Tests that each query with reference SQL exactly matches that SQL's result in DuckDB."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from typing import NamedTuple

import pyarrow as pa
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    to_multiset,
    get_physical_plan,
    run_sql,
    write_tables,
    written_plans,
)
from watchfloor.catalog import discover_queries

_UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
)


class Run(NamedTuple):
    rows: pa.Table
    expected: pa.Table
    plan: str


def _get_reference_sql(query: Callable) -> str | None:
    module_name = query.__module__.removesuffix("queries") + "sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if _get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(
    request, spark, shuffling_spark, sample_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently on one dataset to reduce test time.

    Broadcast joins are disabled for the edge-case tables to exercise the shuffle joins used at
    scale. The plans of all intermediate tables and outputs are checked during teardown.
    """
    session, data_dir = spark, sample_dir
    if request.param == "awkward":
        session = shuffling_spark
        data_dir = write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        )
    elif request.param == "empty":
        data_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def run_query(name: str) -> Run:
        result_df = QUERIES[name](session, data_dir)
        plan = get_physical_plan(result_df)
        expected = run_sql(data_dir, _get_reference_sql(QUERIES[name]))
        assert (
            expected.num_rows or request.param == "empty"
        ), "the tables don't exercise the query"
        return Run(result_df.toArrow(), expected, plan)

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    query_names = [
        params["name"] for params in test_params if params["runs"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    with written_plans() as plans:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)
    assert not [plan for plan in plans if _UNSCALABLE_OPERATORS.search(plan)]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(runs, name):
    actual, expected, plan = runs[name].result()
    assert actual.column_names == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})
    assert not _UNSCALABLE_OPERATORS.search(plan)
