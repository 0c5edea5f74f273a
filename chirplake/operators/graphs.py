"""Iterative graph algorithms implemented with joins and aggregations.

Every pass is checkpointed to the workspace to truncate lineage, so losing an executor recomputes only part of one pass.
Social graphs have high-degree nodes that touch a large share of all edges; these skewed joins use `salted_join`.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirplake.actions import ObservedRowCount
from chirplake.operators import groups
from chirplake.operators.groups import find_hot_keys, salted_join, repeated_lookup
from chirplake.workspace import Workspace

HOPS_PER_BROADCAST_PASS = 7
CONTRACTION_HOPS = 3
ITERATIONS_PER_PASS = 5
_HUB_NODE_ID = -1


def find_roots(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (node, root, depth) for materialized (node, parent) edges, with one edge per node.

    A root is an id with no parent edge. Nodes in or leading into a cycle are excluded. Pointer jumping
    at least doubles the distance covered per pass. If any unresolved node has a root, the node closest
    to that root resolves in the next pass, so a pass that resolves nothing means only cycles remain.
    """
    pending = edges.selectExpr("node", "parent AS root", "1L AS depth", "false AS done")
    pending_count = edges.count()
    resolved_dfs: list[DataFrame] = []
    while True:
        unresolved = ObservedRowCount(
            _jump_pointers(
                pending, pending_count, reduce(DataFrame.union, resolved_dfs, pending)
            ),
            "NOT done",
        )
        advanced = workspace.store(unresolved.rows)
        resolved_dfs.append(advanced.filter("done"))
        if unresolved.value in (0, pending_count):
            return reduce(DataFrame.union, resolved_dfs).select(
                "node", "root", F.col("depth").cast("int")
            )
        pending = advanced.filter("NOT done")
        pending_count = unresolved.value


def _jump_pointers(
    pending: DataFrame, pending_count: int, pointers: DataFrame
) -> DataFrame:
    """Advance each of the `pending_count` pending pointers to the node its target points to.

    Most threads are shallow and resolve early. Once few nodes are pending, the pointers they need (at most
    one each) are broadcast, so multiple hops run without a shuffle.
    """

    def advance_pointers(joined: DataFrame) -> DataFrame:
        return joined.selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_done, true) AS done",
        )

    pointers = pointers.toDF("root", "next_root", "next_depth", "next_done")
    if pending_count > groups.BROADCAST_ROWS:
        return advance_pointers(
            salted_join(
                pending,
                pointers,
                "root",
                find_hot_keys(pending.groupBy("root").count()),
            )
        )
    required_pointers = F.broadcast(
        pointers.join(F.broadcast(pending.select("root")), "root", "left_semi")
    )
    for _ in range(HOPS_PER_BROADCAST_PASS):
        pending = advance_pointers(pending.join(required_pointers, "root", "left"))
    return pending


def connected_components(
    nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Label each distinct `node` with its connected `component` in the graph of (source, target) edges.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node takes the label of a nearby node
    with a low hash, and edges are relabelled to match. The graph shrinks by a constant factor per pass, so
    even long chains need only a logarithmic number of passes.
    """
    mappings = []
    for seed in count():
        canonical_edges = edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        remaining_edges = ObservedRowCount(
            canonical_edges.filter("source <> target").distinct()
        )
        edges = workspace.store(remaining_edges.rows)
        if remaining_edges.value == 0:
            break
        mapping, hubs = _compute_contraction(
            edges, remaining_edges.value, seed, workspace
        )
        mappings.append(mapping)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "source", mapping, hubs), "target", mapping, hubs
        )

    labelled = nodes.select("node", F.col("node").alias("component"))
    if not mappings:
        return labelled
    # Compose the mappings in reverse, smallest first, so each join is no larger than its own pass.
    composed_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed_mapping = _relabel_nodes(
            mapping,
            "new",
            composed_mapping,
            find_hot_keys(mapping.groupBy("new").count()),
        )
    return workspace.store(
        _relabel_nodes(labelled, "component", composed_mapping, hubs=None)
    )


def _compute_contraction(
    edges: DataFrame, edge_count: int, seed: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame | None]:
    """Return the (old, new) label mapping for one contraction pass, and the nodes that are hot keys.

    A node maps to its min-hash neighbour, then to the min-hash node in that neighbourhood, so a hub and all its followers
    merge at once. If the nodes are few enough to broadcast, extra hops are cheap and shorten chains faster.
    """
    min_neighbours = _find_min_hash_neighbours(edges, seed)
    hubs = None
    if 2 * edge_count <= groups.BROADCAST_ROWS:
        hop_mappings = [
            F.broadcast(min_neighbours.select("node", "least"))
        ] * CONTRACTION_HOPS
    else:
        min_neighbours = workspace.store(min_neighbours)
        hop_mappings = [min_neighbours.select("node", "least")]
        hubs = find_hot_keys(min_neighbours.select("node", "degree"))
    mapping = min_neighbours.selectExpr("node AS old", "neighbour AS new")
    for hop_mapping in hop_mappings:
        mapping = _relabel_nodes(mapping, "new", hop_mapping, hubs)
    return workspace.store(mapping), hubs


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's degree, its min-hash `neighbour`, and whichever of the two nodes hashes lower as `least`."""

    def build_hash_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("name")
        )

    min_neighbour = F.min(build_hash_key("other"))
    bidirectional_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)"
    )
    return bidirectional_edges.groupBy("node").agg(
        min_neighbour["name"].alias("neighbour"),
        F.least(min_neighbour, build_hash_key("node"))["name"].alias("least"),
        F.count("*").alias("degree"),
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, hubs: DataFrame | None
) -> DataFrame:
    """Replace the values of `column` using the (old, new) pairs in `mapping`, keeping unmapped values."""
    joined = salted_join(df, mapping.toDF(column, "_new"), column, hubs)
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def page_rank(
    links: DataFrame, workspace: Workspace, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over (source, target) links, counting duplicates, and return (node, links_in, score).

    The uniform contribution that every node receives from teleportation and dangling nodes is modelled as the
    score of a virtual hub with an edge to each node. An iteration is then a single join and aggregation,
    with no global aggregate to wait for. The edges are partitioned once, so only the scores are shuffled.
    """
    single_row = links.sparkSession.range(1, numPartitions=1)
    link_counts = workspace.store(
        links.groupBy("source", "target").agg(F.count("*").alias("links"))
    )
    nodes = workspace.store(_compute_degrees(link_counts))
    node_count, dangling_count = nodes.agg(
        F.count("*"), F.count_if(F.col("links_out") == 0)
    ).first()
    if node_count == 0:
        return nodes.select("node", "links_in", F.lit(0.0).alias("score"))

    # The hub's score is what each node receives in the next iteration: the teleport term plus the damped
    # score of the dangling nodes at that point. Both are linear in the current scores, which sum to 1.
    hub_edges = [
        nodes.select(F.lit(_HUB_NODE_ID), "id", F.lit(1.0)),
        nodes.select("id", F.lit(_HUB_NODE_ID), F.lit((1 - damping) / node_count)),
        single_row.select(
            F.lit(_HUB_NODE_ID),
            F.lit(_HUB_NODE_ID),
            F.lit(damping * dangling_count / node_count),
        ),
    ]
    edges = workspace.store(
        reduce(
            DataFrame.union,
            hub_edges,
            _build_weighted_edges(link_counts, nodes, node_count, damping),
        )
    )
    hot_sources = find_hot_keys(
        nodes.select("id", "targets").union(
            single_row.select(F.lit(_HUB_NODE_ID), F.lit(node_count))
        )
    )

    initial_hub_score = (
        1 - damping + damping * dangling_count / node_count
    ) / node_count
    scores = nodes.select("id", F.lit(1 / node_count)).union(
        single_row.select(F.lit(_HUB_NODE_ID), F.lit(initial_hub_score))
    )
    with repeated_lookup(edges, "source", hot_sources) as join_edges:
        for iteration in range(1, iterations + 1):
            contributions = join_edges(scores.toDF("source", "score"))
            scores = contributions.groupBy("target").agg(
                F.sum(F.col("score") * F.col("weight")).alias("score")
            )
            if iteration % ITERATIONS_PER_PASS == 0 or iteration == iterations:
                scores = workspace.store(scores)
    return nodes.join(scores.toDF("id", "score"), "id").select(
        "node", "links_in", "score"
    )


def _compute_degrees(link_counts: DataFrame) -> DataFrame:
    """Count each node's in/out links and distinct neighbours, and add a compact id that is stable once materialized."""
    endpoints = link_counts.selectExpr(
        "stack(2, source, 0L, links, target, links, 0L) AS (node, links_in, links_out)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("links_in").alias("links_in"),
        F.sum("links_out").alias("links_out"),
        F.count_if(F.col("links_in") > 0).alias("sources"),
        F.count_if(F.col("links_out") > 0).alias("targets"),
    )
    return degrees.withColumn("id", F.monotonically_increasing_id())


def _build_weighted_edges(
    link_counts: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build (source, target, weight) edges between node ids. A link to a dangling node also adds an edge to the hub."""
    sources = nodes.selectExpr("node AS source", "id AS source_id", "links_out")
    targets = nodes.selectExpr(
        "node AS target", "id AS target_id", "links_out = 0 AS dangling"
    )
    links_with_ids = salted_join(
        link_counts, sources, "source", find_hot_keys(nodes.select("node", "targets"))
    )
    links_with_ids = salted_join(
        links_with_ids,
        targets,
        "target",
        find_hot_keys(nodes.select("node", "sources")),
    )
    weight = damping * F.col("links") / F.col("links_out")
    direct_edge = F.struct(F.col("target_id").alias("target"), weight.alias("weight"))
    hub_edge = F.struct(
        F.lit(_HUB_NODE_ID).alias("target"),
        (weight * damping / node_count).alias("weight"),
    )
    out_edges = F.when(F.col("dangling"), F.array(direct_edge, hub_edge)).otherwise(
        F.array(direct_edge)
    )
    return links_with_ids.select(
        F.col("source_id").alias("source"), F.inline(out_edges)
    )
