"""Queries that run the corpus operators with production settings on the tables in a data directory.

Where a result can be expressed in SQL, the DuckDB reference statement used by the tests is defined next to the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirplake.llm import (
    languages,
    mixing,
    near_duplicates,
    packing,
    repeated_lines,
    repetition,
    toxicity,
    warc,
)
from chirplake.llm.similarity import Similarity
from chirplake.llm.tokens import get_tokenizer_path
from chirplake.sources.extracts import extract_path
from chirplake.workspace import Workspace

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table: documents, labels, pages or conversations."""
    return spark.read.parquet(extract_path(data_dir, table_name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out one of five folds from training."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    is_held_out = _in_fold(0, of=5)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "spans"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM firsts
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back with the fault-tolerant reader, and return per-page metadata."""
    workspace = Workspace(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), workspace.path("crawl"))
    records = warc.read_archives(spark, workspace.path("crawl")).filter(
        "damage IS NULL"
    )
    metadata = F.struct(
        warc.page_id(),
        F.octet_length("payload").alias("size"),
        F.sha2("payload", 256).alias("digest"),
    )
    return warc.resolve_revisits(records, metadata, workspace).selectExpr(
        "page_id",
        "CAST(facts.size AS long) AS payload_bytes",
        "facts.digest AS payload_digest",
        "record_type",
        "IF(record_type = 'revisit', facts.page_id, NULL) AS refers_to",
    )


BASE_REPETITION_SQL = rf"""
WITH split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS triple
    FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS words FROM (
        SELECT * FROM windows WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
    ), range(3) AS shifts(shift) GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM split
)
SELECT doc_id, len(lined.words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition.measure_repetition(
        read_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens: one row per piece, with its ids replaced by a checksum."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir),
        get_tokenizer_path(TOKENIZER_FILENAME),
        END_OF_DOCUMENT_ID,
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag ambiguous results, holding out one of three folds from training."""
    docs = read_table(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    dictionaries = languages.train_dictionaries(docs.filter(~is_held_out))
    predictions = languages.identify_languages(
        docs.select("doc_id", "text"), dictionaries
    )
    return predictions.withColumn("held_out", is_held_out).selectExpr(
        "doc_id",
        "held_out",
        "best_lang AS lang_pred",
        "score",
        "margin",
        "rejected",
        "accepted_lang",
    )


DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines, string_split({_LOWER_SQL}, chr(10)) AS lowered
    FROM documents
), keyed AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place,
           regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM split
), marked AS (
    SELECT *, key IN (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents, returning each document's line counts and cleaned text hash."""
    docs = read_table(spark, data_dir)
    cleaned = repeated_lines.drop_repeated_lines(
        docs, Workspace(spark, "lines"), with_counts=True
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE lowered AS (SELECT doc_id, {_LOWER_SQL} AS text FROM documents),
split AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM lowered
), paired AS (
    SELECT *, [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))] AS pairs FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(if(len(words) = 1, words, pairs)) AS shingle FROM paired
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS found FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON found = one
)
SELECT doc_id, size AS n_shingles, min(found) AS component_id, doc_id = min(found) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using word bigrams and a Jaccard similarity of at least 0.8."""
    workspace = Workspace(spark, "near-duplicates")
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir), workspace, Similarity(words=2)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size, capped at two epochs."""
    docs = read_table(spark, data_dir)
    workspace = Workspace(spark, "mix")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS, workspace), workspace
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether doc_id hashes to `fold`, given `of` folds in total. A null doc_id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
