"""Near-duplicate detection with locality-sensitive hashing (LSH), verified on full shingle sets.

1. Compute a sketch for every text. Documents with identical shingle sets are collapsed into one node.
2. Group nodes that share a sketch band into an LSH bucket.
3. Compare sketches within each bucket. Connected components of the candidate pairs form candidate clusters.
4. Compare full shingle sets within each candidate cluster. Only these texts are shuffled, usually just once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirplake.llm.frames import join_lookup, document_key, with_struct_fields
from chirplake.llm.linking import find_spanning_edges
from chirplake.llm.similarity import Similarity
from chirplake.llm.tasks import sanitise_text
from chirplake.operators.graphs import connected_components
from chirplake.operators.groups import (
    broadcast_if_small,
    first_per_key,
    temp_column_name,
)
from chirplake.workspace import Workspace, temporary_workspace


def group_near_duplicates(
    docs: DataFrame, workspace: Workspace, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning doc_id, n_shingles, component_id and kept.

    component_id is the lowest doc_id reachable through similar pairs, and kept is true for that canonical document.
    A text that is null or has no words matches nothing. Rows with the same doc_id and text count as one document and
    get the same result. A null doc_id sorts last. If different texts in a group share its lowest doc_id, only one is
    kept. Other columns are ignored.
    """
    return _find_canonical_documents(docs, similarity, workspace).selectExpr(
        "document.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "document = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, workspace: Workspace, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per document that `group_near_duplicates` marks as kept, with all columns unchanged."""
    key_col = temp_column_name()
    canonical_keys = (
        _find_canonical_documents(docs, similarity, workspace)
        .filter("document = leader")
        .select(F.col("document").alias(key_col))
    )
    return (
        first_per_key(docs.withColumn(key_col, document_key()), [key_col], [key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _find_canonical_documents(
    docs: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """Return each row's `document` key, n_shingles and `leader`, the key of its group's canonical document."""
    texts = docs.select(document_key().alias("document"), "text")
    doc_id_order = [F.asc_nulls_last("document.doc_id"), "document"]
    with temporary_workspace(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.store(
            with_struct_fields(texts, similarity.describe()).drop("text")
        )
        deduplicated = first_per_key(
            sketches.filter("n_shingles > 0"), ["digest"], doc_id_order
        )
        nodes = scratch.store(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )

        candidates = scratch.store(
            _assign_lsh_buckets(nodes, scratch).join(
                nodes.select("node", "document", "marks"), "node"
            )
        )
        bucket_members = candidates.selectExpr(
            "explode(buckets) AS group", "node", "centrality", "marks AS payload"
        )
        candidate_clusters = _find_components(
            find_spanning_edges(bucket_members, similarity.screen, scratch), scratch
        )

        cluster_members = candidates.join(candidate_clusters, "node").selectExpr(
            "document", "component AS group", "node", "centrality"
        )
        cluster_texts = _with_texts(scratch.store(cluster_members), texts)
        components = _find_components(
            find_spanning_edges(cluster_texts, similarity.verify, scratch), scratch
        )

        labelled = nodes.join(components, "node", "left")
        labelled = scratch.store(
            labelled.selectExpr(
                "digest", "document", "coalesce(component, node) AS component"
            )
        )
        canonical_docs = first_per_key(
            labelled, ["component"], doc_id_order
        ).selectExpr("component", "document AS leader")
        canonical_by_digest = scratch.store(
            join_lookup(labelled, scratch.store(canonical_docs), "component").select(
                "digest", "leader"
            )
        )
        with_canonical = join_lookup(
            sketches.select("document", "n_shingles", "digest"),
            canonical_by_digest,
            "digest",
        )
        return workspace.store(
            with_canonical.selectExpr(
                "document", "n_shingles", "coalesce(leader, document) AS leader"
            )
        )


def _assign_lsh_buckets(nodes: DataFrame, scratch: Workspace) -> DataFrame:
    """Return the `buckets` of each node that shares a band with another, and their total size as `centrality`.

    Near duplicates collide in many bands, so buckets with identical members are deduplicated.
    """
    bands = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_stats = bands.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    shared_buckets = (
        bucket_stats.filter("size > 1")
        .groupBy("members", "size")
        .agg(F.min("bucket").alias("bucket"))
    )
    memberships = join_lookup(
        bands,
        scratch.store(shared_buckets.drop("members")),
        "bucket",
        "inner",
        count="size",
    )
    return memberships.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("size").alias("centrality")
    )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each candidate's text as its payload, deduplicating to one row per document."""
    candidate_texts = first_per_key(
        texts.join(broadcast_if_small(candidates), "document"), ["document"], ["node"]
    )
    return candidate_texts.select(
        "group", "node", "centrality", sanitise_text().alias("payload")
    )


def _find_components(edges: DataFrame, scratch: Workspace) -> DataFrame:
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    return connected_components(nodes, edges, scratch)
