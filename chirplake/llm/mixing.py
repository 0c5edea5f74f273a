"""Weighted mixing of sources by word count.

Each source's documents are ordered by a seeded hash. A source contributes as many full epochs as its word budget
allows, followed by a partial epoch: a prefix of that order, truncated at the exact word that exhausts the budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirplake.llm.frames import join_lookup, with_prefix_sums
from chirplake.operators.groups import (
    broadcast_if_small,
    first_per_key,
    temp_column_name,
)
from chirplake.workspace import Workspace, temporary_workspace

# Matches a word and its leading whitespace. In Java regexes, \s matches the six ASCII whitespace characters.
_SPACED_WORD = r"\G\s*+\S+"


@dataclass(frozen=True)
class Mix:
    """Settings for a mix `ratio` times the size of the corpus, with at most `max_epochs` passes over any source."""

    ratio: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.ratio < 0 or self.max_epochs < 1:
            raise ValueError(
                f"Expected a ratio of at least 0 and at least one epoch: {self}."
            )

    @property
    def draw(self) -> Column:
        """The seeded pseudorandom sort key for a source's documents."""
        return F.xxhash64(F.lit(self.seed), F.col("doc_id").cast("long"), "text")


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], workspace: Workspace
) -> DataFrame:
    """Return (source, weight) rows, assigning `weights` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct().withColumn("one", F.lit(1))
    ranked = with_prefix_sums(
        sources, [F.asc_nulls_last("source")], {"rank": "one"}, workspace
    )
    return ranked.select(
        "source",
        F.lit(list(map(float, weights)))[F.col("rank") % len(weights)].alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, workspace: Workspace, config: Mix = Mix()
) -> DataFrame:
    """Compute how many words each row contributes to the mix.

    Returns doc_id, source, size (word count), source_size, target (the source's word budget) and taken (words
    sampled, including repeats). taken is `epochs` times size plus `extra`, which depends on the sort key `draw`. Each
    source contributes exactly its rounded target. Budget beyond `max_epochs` is redistributed to the other sources.

    `weights` has source and weight columns; a source without a positive weight contributes nothing. A null source is
    treated as a regular source, and a null text has no words. Duplicate rows count as separate documents. The result
    is independent of row order and partitioning, and other columns are ignored.
    """
    doc_sizes = docs.select(
        "doc_id",
        F.struct("source").alias("origin"),
        F.zeroifnull(F.regexp_count("text", F.lit(r"\S+"))).cast("long").alias("size"),
        config.draw.alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    )
    with temporary_workspace(docs.sparkSession, "mix") as scratch:
        doc_sizes = scratch.store(doc_sizes)
        with_offsets = with_prefix_sums(
            doc_sizes, ["draw", "row"], {"before": "size"}, scratch, within="origin"
        )
        with_targets = join_lookup(
            with_offsets,
            scratch.store(_compute_source_targets(doc_sizes, weights, config, scratch)),
            "origin",
            count="documents",
        )
        return workspace.store(
            with_targets.selectExpr(
                "doc_id",
                "origin.source",
                "size",
                "source_size",
                "target",
                "draw",
                "CAST(round(target) AS long) div greatest(source_size, 1) AS epochs",
                "greatest(0, least(size, CAST(round(target) AS long) - epochs * source_size - before)) AS extra",
                "epochs * size + extra AS taken",
            )
        )


def mix_documents(
    docs: DataFrame, weights: DataFrame, workspace: Workspace, config: Mix = Mix()
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row of `docs` once per sampled copy with the same columns.

    In each source, the copy that exhausts the budget is truncated after the last word that fits. Rows without words
    are dropped. A source's epoch count and cutoff `draw` determine its sample, which avoids shuffling the texts.
    """
    plan = plan_mix(docs, weights, workspace, config).withColumn(
        "origin", F.struct("source")
    )
    cutoff_key = F.max(F.when(F.col("extra") > 0, F.col("draw"))).alias("draw")
    cutoffs = workspace.store(
        plan.groupBy("origin").agg(F.max("epochs").alias("epochs"), cutoff_key)
    )
    cutoff_sizes = (
        plan.filter("extra > 0")
        .join(cutoffs, ["origin", "draw"])
        .select("origin", "extra", "size")
    )

    source_col, epochs_col, cutoff_col, copy_col, extra_col, size_col = (
        temp_column_name() for _ in range(6)
    )
    nonblank_docs = docs.filter(F.col("text").rlike(r"\S")).withColumn(
        source_col, F.struct("source")
    )
    nonblank_docs = nonblank_docs.join(
        broadcast_if_small(cutoffs.toDF(source_col, epochs_col, cutoff_col)), source_col
    )
    n_copies = F.col(epochs_col) + F.when(config.draw < F.col(cutoff_col), 1).otherwise(
        0
    )
    full_copies = nonblank_docs.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
    )

    cutoff_docs = first_per_key(
        nonblank_docs.filter(config.draw == F.col(cutoff_col)),
        [source_col],
        [source_col],
    )
    cutoff_docs = cutoff_docs.join(
        cutoff_sizes.toDF(source_col, extra_col, size_col), source_col
    )
    prefix_words = F.slice(
        F.regexp_extract_all("text", F.lit(_SPACED_WORD), 0),
        1,
        F.col(extra_col).cast("int"),
    )
    truncated_text = F.when(
        F.col(extra_col) < F.col(size_col), F.array_join(prefix_words, "")
    ).otherwise(F.col("text"))
    return (
        full_copies.drop(copy_col)
        .union(cutoff_docs.withColumn("text", truncated_text).drop(extra_col, size_col))
        .drop(source_col, epochs_col, cutoff_col)
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: Mix, scratch: Workspace
) -> DataFrame:
    """Compute each source's document count, source_size and target, allocating the budget by water-filling.

    A target is the source's weight times a common scale factor, limited by its cap. Sources reach their caps in order
    of cap / weight. Each possible number of capped sources gives a candidate scale, and the correct one is the maximum.
    """
    source_sizes = doc_sizes.groupBy("origin").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = source_sizes.join(source_weights, "origin", "left").withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "cap": F.col("source_size") * config.max_epochs,
        }
    )
    sources = scratch.store(sources)
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()

    order_by = [F.col("cap") / F.col("weight"), "origin"]
    sum_cols = {"capped_words": "cap", "capped_weight": "weight"}
    cumulative = with_prefix_sums(
        sources.filter("weight > 0"), order_by, sum_cols, scratch
    )
    candidate_scale = F.try_divide(
        config.ratio * total_words - F.col("capped_words"),
        total_weight - F.col("capped_weight"),
    )
    scale = cumulative.agg(F.zeroifnull(F.max(candidate_scale))).first()[0]
    return sources.select(
        "origin",
        "documents",
        "source_size",
        F.least("cap", scale * F.col("weight")).alias("target"),
    )
