"""Test graph algorithms against Python reference implementations on small graphs with hubs, chains and cycles."""

import random
from collections import Counter

import pytest

from chirplake.operators import graphs, interactions
from chirplake.plans import networks, sql_parts
from chirplake.schemas import STRING, struct
from chirplake.workspace import shared_root
from tests.builders import (
    from_noon,
    list_data_files,
    make_dataframe,
    make_tweet,
    write_extracts,
)
from tests.compare import assert_rows, fetch_sql_rows

LINK_COLUMNS = f"user_id, {', '.join(interactions.LINKED_USER_COLUMNS)}"


def extract_links(tweets):
    return [
        (source, target)
        for source, *targets in tweets
        for target in targets
        if None not in (source, target) and source != target
    ]


def compute_page_rank(edges):
    users = {user for edge in edges for user in edge}
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    ranks = dict.fromkeys(users, 1 / len(users))
    for _ in range(20):
        contributions = dict.fromkeys(
            users,
            sum(ranks[user] for user in users if not out_degree[user]) / len(users),
        )
        for source, target in edges:
            contributions[target] += ranks[source] / out_degree[source]
        ranks = {user: 0.15 / len(users) + 0.85 * contributions[user] for user in users}
    return [(user, in_degree[user], ranks[user]) for user in users]


def find_connected_components(tweets):
    edges = extract_links(tweets)
    users = {user for user, *_ in tweets if user is not None} | {
        target for _, target in edges
    }
    component_by_user = {user: {user} for user in users}
    for source, target in edges:
        if component_by_user[source] is not component_by_user[target]:
            merged = component_by_user[source] | component_by_user[target]
            component_by_user |= dict.fromkeys(merged, merged)
    return [
        (user, min(component), len(component))
        for user, component in component_by_user.items()
    ]


@pytest.fixture(params=["supplied", "hub and chain"])
def network(request, supplied, tmp_path):
    if request.param == "supplied":
        return supplied
    request.getfixturevalue("as_if_large")
    hub_retweets = [
        make_tweet(
            f"f{n}", user_id=f"fan{n % 20}", original_user_id="hub", quoted_user_id=""
        )
        for n in range(30)
    ]
    hub_replies = [
        make_tweet(f"a{n}", user_id="hub", reply_to_user_id=f"fan{n}")
        for n in range(12)
    ]
    reply_chain = [
        make_tweet(f"c{n}", user_id=f"c{n:02}", reply_to_user_id=f"c{n + 1:02}")
        for n in range(25)
    ]
    edge_cases = [
        make_tweet("self", user_id="loner", reply_to_user_id="loner"),
        make_tweet("anonymous", user_id=None, original_user_id="unreached"),
        make_tweet("wide", user_id="\U0001f600", quoted_user_id="\uff5e"),
        make_tweet(
            "c0",
            user_id="c00",
            reply_to_user_id="only in a repeat",
            processed_at=from_noon(hours=9),
        ),
    ]
    return write_extracts(
        tmp_path, silver_tweets=hub_retweets + hub_replies + reply_chain + edge_cases
    )


def test_influence_matches_page_rank(spark, network):
    expected = compute_page_rank(
        extract_links(
            fetch_sql_rows(
                network, f"SELECT {LINK_COLUMNS} FROM {sql_parts.FIRST_ROWS}"
            )
        )
    )
    assert_rows(networks.user_influence_rank(spark, network), expected)


def test_influence_recovers_from_executor_loss(failing_session, network):
    expected = compute_page_rank(
        extract_links(
            fetch_sql_rows(
                network, f"SELECT {LINK_COLUMNS} FROM {sql_parts.FIRST_ROWS}"
            )
        )
    )
    assert_rows(networks.user_influence_rank(failing_session, network), expected)


def test_interaction_groups_match_connected_components(spark, network):
    expected = find_connected_components(
        fetch_sql_rows(network, f"SELECT {LINK_COLUMNS} FROM silver_tweets")
    )
    assert_rows(networks.interaction_groups(spark, network), expected)


def test_intermediate_iteration_files_are_deleted(spark, workspace):
    files_before = list_data_files(shared_root(spark))
    ranks_df = interactions.user_influence(
        make_dataframe(spark, [make_tweet("t", quoted_user_id="v")]),
        workspace,
        iterations=5,
    )
    assert len(list_data_files(shared_root(spark)) - files_before) == len(
        ranks_df.inputFiles()
    )


def test_isolated_user_is_unranked_and_forms_own_component(spark, tmp_path):
    data_dir = write_extracts(tmp_path, silver_tweets=[make_tweet("t", user_id="u")])
    assert networks.user_influence_rank(spark, data_dir).isEmpty()
    assert_rows(networks.interaction_groups(spark, data_dir), [("u", "u", 1)])


@pytest.mark.parametrize("large", [False, True])
def test_find_roots_handles_any_depth_and_excludes_cycles(
    request, spark, workspace, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(3)
    parents = {f"chain{n + 1}": f"chain{n}" for n in range(70 if large else 700)}
    parents |= {f"fan{n}": "chain5" for n in range(40)} | {
        f"r{n}": f"r{rng.randrange(60)}" for n in range(50)
    }
    parents |= {"self": "self", "x": "y", "y": "z", "z": "x", "into": "x"}

    expected = []
    for node in parents:
        root, depth = node, 0
        while root in parents and depth <= len(parents):
            root, depth = parents[root], depth + 1
        if root not in parents:
            expected.append((node, root, depth))
    edges_df = make_dataframe(
        spark,
        [{"node": n, "parent": p} for n, p in parents.items()],
        struct(node=STRING, parent=STRING),
    )
    assert_rows(graphs.find_roots(workspace.store(edges_df), workspace), expected)
