"""Test that every query expressible in SQL returns exactly the same result as its reference SQL."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallycurve import catalog
from tests.helpers import assert_tables_equal, run_reference_sql

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.get_reference_sql(name)]
EMPTY_INPUT_ROW_COUNTS = {"publish_workbook": 20}


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected queries concurrently, as one query on small tables leaves most cores idle."""

    def run_query(name, data_dir):
        result = QUERIES[name](spark, data_dir)
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    selected_cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["tables"]),
        )
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(runs, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    expected = run_reference_sql(data_dir, name)
    assert len(expected) > 0 or tables == "empty_dir"
    actual, plan = runs[name, data_dir].result()
    assert_tables_equal(actual, expected)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize("name", EMPTY_INPUT_ROW_COUNTS)
def test_manifest_includes_empty_outputs(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == EMPTY_INPUT_ROW_COUNTS[name]
