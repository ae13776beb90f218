"""Check that every query with a reference SQL statement matches its result and has a scalable plan."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from tests.comparing import assert_matches_sql, assert_scalable_plan
from thinfile.cli import QUERIES
from thinfile.sources.schemas import SCHEMAS

SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Run the comparisons for all selected tests concurrently, since a single one leaves most cores idle."""
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
        ),
    }

    def check_query(data: str, name: str) -> None:
        result_df = QUERIES[name](spark, data_dirs[data])
        assert_scalable_plan(result_df)
        assert_matches_sql(result_df, data_dirs[data], SQL_BY_QUERY[name])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["data"], case["name"]): pool.submit(check_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()
