"""Check that every query with a DuckDB SQL definition returns the same rows as that definition."""

import pytest

from quadrel.plans import (
    association,
    association_sql,
    branches,
    branches_sql,
    deliveries,
    deliveries_sql,
    exploration,
    exploration_sql,
    feed,
    feed_sql,
    feed_streams,
    feed_streams_sql,
    flights,
    flights_sql,
    quality,
    quality_sql,
)
from tests.helpers import assert_same_rows, run_sql

MODULES = {
    exploration: exploration_sql,
    quality: quality_sql,
    association: association_sql,
    deliveries: deliveries_sql,
    feed: feed_sql,
    feed_streams: feed_streams_sql,
    flights: flights_sql,
    branches: branches_sql,
}

CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))
