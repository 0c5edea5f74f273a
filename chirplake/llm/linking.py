"""Find the connected components of each group's similarity graph without materialising all pairs.

Each task processes a bounded-size block and returns at most one edge per member. Large groups are split into blocks,
and the most central member (the anchor) is replicated to each. Members connected to the anchor are matched in this
pass, so a million near-duplicates cost a million comparisons. Only the remaining unmatched members are compared
against other blocks, one tile at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirplake.llm.frames import join_lookup
from chirplake.llm.similarity import Comparison
from chirplake.llm.tasks import map_rows
from chirplake.workspace import Workspace

BLOCK_ROWS = 128
BLOCK_BYTES = 2**19
# Unmatched members are replicated across tiles, so larger tiles mean fewer copies.
BLOCKS_PER_TILE_SIDE = 8

ComparisonFactory = Callable[[Sequence], Comparison]


def find_spanning_edges(
    members: DataFrame, comparison_factory: ComparisonFactory, workspace: Workspace
) -> DataFrame:
    """Return (source, target) edges that give the same connected components as all similar pairs within the groups.

    `members` has one row per `group` and `node`, with a `payload` for `comparison_factory` and a `centrality` that
    is highest for the group's most representative member. Centrality affects performance, not the components.
    """
    load = F.greatest(F.lit(1 / BLOCK_ROWS), F.octet_length("payload") / BLOCK_BYTES)
    members = workspace.store(members.withColumn("load", load))
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("load")).alias("blocks"),
        F.max_by("node", "centrality").alias("anchor"),
    )
    large_groups = workspace.store(group_stats.filter("blocks > 1"))
    members = join_lookup(members, large_groups, "group", count="size")

    hashed_block = F.array(F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))))
    blocks = F.when(
        F.col("node") == F.col("anchor"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(hashed_block)
    tiled = members.select(
        "*", F.col("node").alias("root"), F.explode(blocks).alias("tile")
    )
    edges = workspace.store(_link_tiles(tiled, comparison_factory))
    if not large_groups.isEmpty():
        with_roots = members.filter("blocks > 1").join(
            edges.toDF("group", "node", "root"), ["group", "node"], "left"
        )
        with_roots = workspace.store(
            with_roots.withColumn("root", F.coalesce("root", "node"))
        )
        edges = edges.union(
            workspace.store(
                _link_tiles(
                    _tile_unmatched_members(with_roots, workspace), comparison_factory
                )
            )
        )
    return edges.select("source", "target")


def _tile_unmatched_members(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Replicate `members` so that each unmatched member shares a tile with every other member of its group.

    Members are hashed into buckets (tile sides): unmatched members into a group's first buckets, matched members
    into the rest. Each tile pairs two buckets, at least one of which holds unmatched members.
    """
    is_unmatched = F.col("root") != F.col("anchor")
    side_counts = [
        F.ceil(F.sum(F.when(cond, F.col("load"))) / BLOCKS_PER_TILE_SIDE)
        for cond in (is_unmatched, ~is_unmatched)
    ]
    grids = (
        members.groupBy("group")
        .agg(F.count("*"), *side_counts)
        .toDF("group", "rows", "stray_sides", "settled_sides")
    )
    members = join_lookup(
        members,
        workspace.store(grids.filter("stray_sides > 0")),
        "group",
        "inner",
        count="rows",
    )

    node_hash = F.xxhash64("node")
    unmatched_sides = F.col("stray_sides")
    total_sides = F.col("stray_sides") + F.col("settled_sides")
    side = F.when(is_unmatched, F.pmod(node_hash, unmatched_sides)).otherwise(
        unmatched_sides + F.pmod(node_hash, "settled_sides")
    )
    opposite = F.explode(
        F.sequence(
            F.lit(0), F.when(is_unmatched, total_sides).otherwise(unmatched_sides) - 1
        )
    )
    paired = members.select("*", side.alias("side"), opposite.alias("opposite")).filter(
        "side <> opposite"
    )
    return paired.withColumn(
        "tile",
        F.least("side", "opposite") * total_sides + F.greatest("side", "opposite"),
    )


def _link_tiles(members: DataFrame, comparison_factory: ComparisonFactory) -> DataFrame:
    """Within each tile, link the roots of each connected component to one representative, preferring the anchor."""

    def link_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for (group, _), tile in groupby(partition, itemgetter(0, 1)):
            _, _, roots, payloads = zip(*tile, strict=True)
            first_index_by_root: dict[int, int] = {}
            components = np.array(
                [
                    first_index_by_root.setdefault(root, index)
                    for index, root in enumerate(roots)
                ]
            )
            _merge_classes(components, comparison_factory(payloads))
            for root, first_index in first_index_by_root.items():
                if components[first_index] != first_index:
                    yield group, root, roots[components[first_index]]

    order_by = [
        "group",
        "tile",
        F.col("root") != F.col("anchor"),
        F.desc("centrality"),
        "node",
    ]
    tiles = members.repartition("group", "tile").sortWithinPartitions(*order_by)
    return map_rows(
        tiles.select("group", "tile", "root", "payload"),
        link_partition,
        "group long, source long, target long",
    )


def _merge_classes(components: np.ndarray, is_similar: Comparison) -> None:
    """Merge components in place until no two have similar members. Each is labelled by its first member's index.

    Each visited member is compared with the unvisited members of other components. After member 0, only members
    outside its component are visited; once they have all been visited, no comparisons remain.
    """
    unvisited = np.ones(len(components), bool)
    current = 0
    while True:
        unvisited[current] = False
        candidates = np.flatnonzero(unvisited & (components != components[current]))
        matched_components = components[candidates[is_similar(current, candidates)]]
        if matched_components.size:
            merge_mask = np.zeros(len(components), bool)
            merge_mask[matched_components] = merge_mask[components[current]] = True
            components[merge_mask[components]] = merge_mask.argmax()
        pending = unvisited & (components != 0)
        if not pending.any():
            return
        current = pending.argmax()
