"""Compare every named query that has reference SQL against DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from chirplake.plans.index import discover_queries, get_reference_sql
from tests.awkward import make_edge_case_tables
from tests.builders import write_extracts
from tests.compare import assert_matches_sql, physical_plan

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}
ORDERED_QUERY_NAMES = {
    "bronze_count_by_date",
    "volume_by_hour_today",
    "top_hashtags_today",
    "top_users_today",
    "trending_hashtags_24h",
    "language_performance_24h",
    "top_tweets_by_engagement",
    "hashtags_by_engagement",
    "regional_rollup",
    "language_rollup",
    "user_activity_sorted",
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check(spark, data_dir, name):
    result = QUERIES_WITH_SQL[name](spark, data_dir)
    plan = physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(
        result,
        data_dir,
        get_reference_sql(QUERIES_WITH_SQL[name]),
        ordered=name in ORDERED_QUERY_NAMES,
    )


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def data_dir(request, supplied, tmp_path_factory):
    if request.param == "supplied":
        return supplied
    tables = make_edge_case_tables() if request.param == "awkward" else {}
    return write_extracts(tmp_path_factory.mktemp("extracts"), **tables)


@pytest.fixture(scope="module")
def checks(request, spark, data_dir):
    """Run the selected query checks concurrently, since a single small job leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(check, spark.newSession(), data_dir, name)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "reply_threads",
        "share_cascades",
        "silver_rejects",
        "consumer_group_lag",
        "end_to_end_latency",
    ],
)
def test_hot_key_and_large_table_code_paths_match_reference_sql(
    spark, tmp_path, as_if_large, name
):
    check(
        spark,
        write_extracts(tmp_path, **make_edge_case_tables(seed=11, size=480)),
        name,
    )


def test_every_query_is_documented(request):
    documented = re.findall(
        r"^\| `(\w+)` \| [A-Z]",
        (request.config.rootpath / "docs/queries.md").read_text(),
        re.M,
    )
    assert documented == list(discover_queries())
