"""Test that corpus queries with a reference SQL statement return the same rows as that statement."""

import pytest

from tests.comparing import assert_matches_sql, assert_scalable_plan
from thinfile.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.exact_neighbours: queries_sql.EXACT_NEIGHBOURS,
    queries.repeated_spans: queries_sql.REPEATED_SPANS,
    queries.site_boilerplate: queries_sql.SITE_BOILERPLATE,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    result_df = query(spark, data_dir)
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, data_dir, SQL_BY_QUERY[query])
