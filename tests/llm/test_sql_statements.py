import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from arenamart.llm import queries
from arenamart.sqlspec import load_statement
from tests.llm.support import run_corpus_sql
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.near_copy_groups, queries.exact_copies],
)
def test_query_matches_reference_sql(spark, small_dir, query):
    result = query(spark, small_dir)
    expected = run_corpus_sql(load_statement(query.__name__), small_dir)
    assert (result.columns, to_arrow_schema(result.schema).types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(result, expected)
