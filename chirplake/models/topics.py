"""Unsupervised topic discovery across languages.

Words and hashtags are hashed into a fixed number of buckets (`slot`), so every term is used at any data volume.
Correspondence analysis embeds each bucket by reciprocal averaging: a document's embedding is the mean of its terms,
and a term's is the mean of its documents. Embeddings are mean-centred per language, since they would otherwise just
separate the languages. Each tweet is then the normalised sum of its term embeddings, clustered with k-means.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirplake.functions import text
from chirplake.models.training import HASH_WIDTH, k_means
from chirplake.operators.ordering import top_per_group
from chirplake.workspace import Workspace, temporary_workspace

AVERAGING_PASSES = 5
# Additive smoothing: this pseudocount is added to every term's frequency to down-weight rare terms.
PRIOR_OCCURRENCES = 20
NUM_TOP_TERMS = 10


def discover(
    tweets: DataFrame,
    num_topics: int,
    workspace: Workspace,
    seed: int = 1,
    width: int = HASH_WIDTH,
) -> tuple[DataFrame, DataFrame]:
    """Cluster tweets with unique ids into at most `num_topics` topics; raise ValueError on fewer than two terms.

    Returns (tweet_id, day, topic), where topic is null for a tweet with no terms, and (topic, top_terms).
    """

    def hash_term(term: str | Column) -> Column:
        return F.pmod(F.xxhash64(term), F.lit(width)).alias("slot")

    terms = F.array_distinct(F.concat(text.words(), text.normalised_hashtags())).alias(
        "terms"
    )
    language = text.language_term().alias("language")
    tokenised = tweets.select(
        "tweet_id", F.to_date("created_at").alias("day"), language, terms
    )
    tokenised = workspace.store(
        tokenised.withColumn("slots", F.array_distinct(F.transform("terms", hash_term)))
    )
    # Deduplicate documents so that the retweets of one viral post do not form their own topic.
    documents = tokenised.select(
        "language", F.sort_array("slots").alias("slots")
    ).distinct()
    documents = workspace.store(
        documents.withColumn("text", F.monotonically_increasing_id())
    )

    # Extra dimensions speed up convergence. With one row per bucket, at most `width`, the result can be broadcast.
    embeddings, embedding_cols = _embed_hashed_terms(documents, 2 * num_topics, seed)
    embedding_cols = embedding_cols[: num_topics - 1]
    embeddings = F.broadcast(embeddings.select("slot", *embedding_cols))

    occurrences = tokenised.select(
        "tweet_id", "day", F.explode_outer("slots").alias("slot")
    ).join(embeddings, "slot", "left")
    tweet_embeddings = occurrences.groupBy("tweet_id", "day").agg(
        *_weighted_sums(embedding_cols)
    )
    features = workspace.store(
        _with_unit_vector(tweet_embeddings.fillna(0.0), embedding_cols).drop(
            *embedding_cols
        )
    )
    model = k_means(num_topics, "topic", seed).fit(features.filter("length > 0"))
    assignments = model.transform(features).selectExpr(
        "tweet_id", "day", "IF(length > 0, topic, NULL) AS topic"
    )

    term_counts = (
        tokenised.select("terms")
        .distinct()
        .select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
    )
    term_topics = model.transform(
        _with_unit_vector(
            term_counts.select("*", hash_term("term")).join(embeddings, "slot"),
            embedding_cols,
        )
    )
    weighted_terms = term_topics.withColumn("weight", F.expr("count * length * length"))
    top_terms = top_per_group(
        weighted_terms, "topic", "weight", "term", NUM_TOP_TERMS, "rank"
    )
    terms_by_rank = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    return assignments, top_terms.groupBy("topic").agg(terms_by_rank.alias("top_terms"))


def daily_shares(assignments: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Compute each topic's daily tweet count and share of the daily total from the outputs of `discover`."""
    daily_counts = assignments.groupBy("day", "topic").agg(F.count("*").alias("tweets"))
    shares = daily_counts.withColumn(
        "share", F.col("tweets") / F.sum("tweets").over(Window.partitionBy("day"))
    )
    return shares.join(topic_terms, "topic", "left").select(
        "day", "topic", "top_terms", "tweets", "share"
    )


def _embed_hashed_terms(
    documents: DataFrame, num_dimensions: int, seed: int
) -> tuple[DataFrame, list[str]]:
    """Return the embeddings of all non-empty hash buckets and their column names, most significant first."""
    occurrences = documents.selectExpr(
        "text", "language", "1 / (size(slots) + 1) AS share", "explode(slots) AS slot"
    )
    slots, counts, self_weights = _collect_by_slot(
        occurrences.groupBy("slot").agg(F.count("*"), F.sum("share"))
    ).T
    if len(slots) < 2:
        raise ValueError("There are too few terms to tell topics apart.")

    def to_dataframe(embeddings: np.ndarray) -> tuple[DataFrame, list[str]]:
        columns = {f"axis_{i}": values for i, values in enumerate(embeddings.T)}
        return documents.sparkSession.createDataFrame(
            pa.table({"slot": slots.astype(int), **columns})
        ), list(columns)

    smoothed_counts = (counts + PRIOR_OCCURRENCES)[:, None]
    embeddings = np.random.default_rng(seed).normal(size=(len(slots), num_dimensions))
    for _ in range(AVERAGING_PASSES):
        # Subtract each term's co-occurrence with itself, which carries no topic information.
        context_sums = (
            _sum_text_embeddings(occurrences, *to_dataframe(embeddings))
            - self_weights[:, None] * embeddings
        )
        embeddings = np.linalg.svd(
            context_sums / np.sqrt(smoothed_counts), full_matrices=False
        )[0] / np.sqrt(smoothed_counts)
    return to_dataframe(embeddings)


def _sum_text_embeddings(
    occurrences: DataFrame, embeddings: DataFrame, embedding_cols: list[str]
) -> np.ndarray:
    """Sum the document embeddings for each hash bucket, after mean-centring them per language."""
    by_document = occurrences.join(F.broadcast(embeddings), "slot").groupBy(
        "text", "language"
    )
    with temporary_workspace(occurrences.sparkSession, "topic-pass") as workspace:
        doc_embeddings = workspace.store(
            by_document.agg(
                F.collect_list("slot").alias("slots"),
                *_weighted_sums(embedding_cols, F.col("share")),
            )
        )
        num_terms = F.size("slots")
        language_totals = doc_embeddings.groupBy("language").agg(
            F.struct(
                F.sum(num_terms).alias("size"),
                *_weighted_sums(embedding_cols, num_terms),
            ).alias("all")
        )
        centred = doc_embeddings.join(language_totals, "language").withColumns(
            {
                name: F.expr(f"{name} - `all`.{name} / `all`.size")
                for name in embedding_cols
            }
        )
        return _collect_by_slot(
            centred.withColumn("slot", F.explode("slots"))
            .groupBy("slot")
            .agg(*_weighted_sums(embedding_cols))
        )[:, 1:]


def _weighted_sums(columns: list[str], weight: Column | int = 1) -> list[Column]:
    return [F.sum(F.col(name) * weight).alias(name) for name in columns]


def _collect_by_slot(df: DataFrame) -> np.ndarray:
    return np.column_stack(df.toArrow().sort_by("slot").columns)


def _with_unit_vector(df: DataFrame, columns: list[str]) -> DataFrame:
    l2_norm = F.expr(f"sqrt({' + '.join(f'{name} * {name}' for name in columns)})")
    unit_vector = F.array(
        *(F.zeroifnull(F.try_divide(name, "length")) for name in columns)
    )
    return df.withColumn("length", l2_norm).withColumn(
        "features", array_to_vector(unit_vector)
    )
