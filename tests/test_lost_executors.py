"""Test that query results remain correct when all executor state is lost mid-stage."""

import pytest

from chirplake.plans.index import discover_queries, get_reference_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["silver_upsert_counters", "topic_to_gold_stream", "reply_threads"]
)
def test_query_recovers_from_executor_loss(failing_session, supplied, name):
    query = discover_queries()[name]
    assert_matches_sql(
        query(failing_session, supplied), supplied, get_reference_sql(query)
    )
