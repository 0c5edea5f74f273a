"""Removal of boilerplate lines shared by many documents, such as menus, notices and signatures.

Most lines are unique. Two Bloom filters discard those on the map side, so only candidate duplicates are shuffled
and counted exactly.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirplake.llm import bloom
from chirplake.llm.frames import DOCUMENT_KEY_TYPE, join_lookup, document_key
from chirplake.llm.tasks import map_rows
from chirplake.operators.groups import temp_column_name
from chirplake.workspace import Workspace, temporary_workspace

BROADCAST_LINES = 500_000


def drop_repeated_lines(
    docs: DataFrame,
    workspace: Workspace,
    min_documents: int = 10,
    keep_first: bool = False,
    with_counts: bool = False,
    max_filter_bytes: int = 2**26,
) -> DataFrame:
    """Remove from each text the lines whose normalised key occurs in at least `min_documents` rows.

    A line's key is the line trimmed of ASCII whitespace, with A to Z lowercased. Blank lines are preserved.
    `keep_first` also preserves a key's first occurrence in the document with the lowest doc_id. `with_counts` adds
    n_lines (before removal) and n_dropped, overwriting any columns with those names; other columns are unchanged.
    `max_filter_bytes` limits the size of the broadcast Bloom filter. It affects shuffle volume, never the result.

    Every row is returned, even if its text becomes empty. A null text counts as one blank line and stays null.
    Duplicate rows count as separate documents and get the same result. doc_id may be null (sorts first) or non-unique.
    """
    if min_documents < 2:
        raise ValueError("A line is repeated only if at least two documents have it.")
    with temporary_workspace(docs.sparkSession, "lines") as scratch:
        candidates = scratch.store(_find_candidate_lines(docs, max_filter_bytes))
        first_doc_aggs = [F.min("document").alias("first")] if keep_first else []
        doc_frequencies = candidates.groupBy("digest").agg(
            F.count("*").alias("documents"), *first_doc_aggs
        )
        repeated_digests = scratch.store(
            doc_frequencies.filter(F.col("documents") >= min_documents)
        )
        repeated_lines = join_lookup(
            candidates, repeated_digests, "digest", "inner", count="documents"
        )
        lines_to_drop = workspace.store(_find_lines_to_drop(repeated_lines, keep_first))
    return _remove_lines(docs, lines_to_drop, with_counts)


def _find_candidate_lines(docs: DataFrame, max_filter_bytes: int) -> DataFrame:
    """Return, per document, the SHA-256 digest and line numbers of each key that may occur in another document."""
    texts = docs.filter(F.col("text").isNotNull()).select(
        document_key(), F.col("text").cast("binary")
    )
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    total_lines = docs.agg(F.zeroifnull(F.sum(n_newlines + 1))).first()[0]
    duplicate_filter = bloom.build_duplicate_filter(
        texts,
        lambda rows: (
            digest for _, text in rows for digest in _index_lines_by_digest(text)
        ),
        total_lines,
        max_filter_bytes,
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(duplicate_filter)

    def probe_filter(rows: Iterator[tuple]) -> Iterator[tuple]:
        entries = (
            (digest, document, line_numbers)
            for document, text in rows
            for digest, line_numbers in _index_lines_by_digest(text).items()
        )
        for batch in batched(entries, bloom.BATCH_ITEMS):
            yield from compress(
                batch, broadcast_filter.value.holds([digest for digest, _, _ in batch])
            )

    return map_rows(
        texts,
        probe_filter,
        f"digest binary, document {DOCUMENT_KEY_TYPE}, lines array<int>",
    )


def _index_lines_by_digest(text: bytes) -> dict[bytes, list[int]]:
    """Map each key's digest to its line numbers. On bytes, `lower` and `strip` affect only ASCII characters."""
    line_numbers = defaultdict(list)
    for line_number, line in enumerate(text.lower().split(b"\n")):
        if key := line.strip():
            line_numbers[hashlib.sha256(key).digest()].append(line_number)
    return line_numbers


def _find_lines_to_drop(repeated_lines: DataFrame, keep_first: bool) -> DataFrame:
    """Collect the line numbers to drop per affected document. Each set is bounded by the document's line count."""
    occurrences = repeated_lines.select(
        "*", F.posexplode("lines").alias("occurrence", "line")
    )
    if keep_first:
        occurrences = occurrences.filter("occurrence > 0 OR document <> first")
    return occurrences.groupBy("document").agg(F.collect_set("line").alias("lines"))


def _remove_lines(
    docs: DataFrame, lines_to_drop: DataFrame, with_counts: bool
) -> DataFrame:
    """Remove lines using a broadcast join if there are few; otherwise shuffle the texts once, evenly, by document."""
    key_col = temp_column_name()
    dropped_col = temp_column_name()
    lines_col = temp_column_name()
    if (
        lines_to_drop.agg(F.zeroifnull(F.sum(F.size("lines")))).first()[0]
        <= BROADCAST_LINES
    ):
        lines_to_drop = F.broadcast(lines_to_drop)
    joined = docs.withColumn(key_col, document_key()).join(
        lines_to_drop.toDF(key_col, dropped_col), key_col, "left"
    )
    joined = joined.withColumn(lines_col, F.split(F.coalesce("text", F.lit("")), "\n"))

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col(lines_col)[index]), "\n"
    )
    output_cols: dict[str, Column] = {
        "text": F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        )
    }
    if with_counts:
        output_cols["n_lines"] = F.size(lines_col).cast("long")
        output_cols["n_dropped"] = F.zeroifnull(F.array_size(dropped_col)).cast("long")
    return joined.withColumns(output_cols).drop(key_col, dropped_col, lines_col)
