"""Test that corpus queries with a SQL equivalent return the same rows as DuckDB."""

import pytest

from lakecensus.llm import queries, queries_sql
from tests.support import assert_matches_sql

QUERIES = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES_SQL,
    queries.near_copies: queries_sql.NEAR_DUPLICATES_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql(spark, medium_lake, query):
    assert_matches_sql(query(spark, medium_lake), medium_lake, QUERIES[query])
