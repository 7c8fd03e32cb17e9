"""Compare queries that have a SQL equivalent with the DuckDB results."""

import duckdb
import pytest

from quayside.llm import duckdb_sql, queries
from tests.helpers import assert_same_rows, pair_queries_with_sql

CASES = pair_queries_with_sql(queries, duckdb_sql)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_duckdb_sql(spark, supplied_dir, name):
    query, sql = CASES[name]
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{supplied_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        actual = query(spark, supplied_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
