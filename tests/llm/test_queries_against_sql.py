"""Compare corpus queries with their reference SQL, where a SQL equivalent exists."""

import pytest

from creaseline.llm import queries, queries_sql
from tests.duck import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["exact_duplicate_groups", "near_duplicate_groups", "contamination"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(sample_dir, getattr(queries_sql, name.upper())))
