"""Compare the corpus queries that are expressible in SQL with reference queries in DuckDB."""

import pytest

from clicktide.llm import queries, queries_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES,
    queries.similar_documents: queries_sql.SIMILAR_DOCUMENTS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(spark, medium_data, query):
    assert (
        assert_matches_sql(query(spark, medium_data), REFERENCE_SQL[query], medium_data)
        > 0
    )
