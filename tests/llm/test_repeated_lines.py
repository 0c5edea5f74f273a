import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chirplake.llm import bloom, repeated_lines
from chirplake.llm.repeated_lines import drop_repeated_lines
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


def brute_force_deduplicate_lines(texts, min_documents, keep_first):
    def normalize(line):
        return "".join(
            char.lower() if char.isascii() else char
            for char in line.strip(" \t\n\x0b\x0c\r")
        )

    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(
        key for lines in lines_by_doc for key in set(map(normalize, lines))
    )
    seen = set()
    for doc_id, lines in enumerate(lines_by_doc):
        retained_lines = []
        for line in lines:
            if (
                not normalize(line)
                or doc_freq[normalize(line)] < min_documents
                or (keep_first and normalize(line) not in seen)
            ):
                retained_lines.append(line)
            seen.add(normalize(line))
        yield doc_id, texts[doc_id] and "\n".join(retained_lines), len(lines), len(
            lines
        ) - len(retained_lines)


def generate_corpus():
    rng = random.Random(5)
    shared = [
        "Menu",
        " menu\r",
        "MENU\x0b",
        "menu\u00a0",
        "É",
        "é",
        "",
        " ",
        *(f"notice {n}" for n in range(150)),
    ]
    line_factories = (
        lambda: "hot line",
        lambda: rng.choice(shared[:8]),
        lambda: rng.choice(shared),
        lambda: str(rng.random()),
    )
    return [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(rng.choice(line_factories)() for _ in range(rng.randrange(20)))
            for _ in range(200)
        ),
    ]


def check(spark, workspace, min_documents, keep_first, **options):
    result = drop_repeated_lines(
        make_documents(spark, generate_corpus(), 5),
        workspace,
        min_documents,
        keep_first,
        True,
        **options,
    )
    expected = list(
        brute_force_deduplicate_lines(generate_corpus(), min_documents, keep_first)
    )
    assert_rows(result.select("doc_id", "text", "n_lines", "n_dropped"), expected)


@pytest.mark.parametrize(("min_documents", "keep_first"), [(2, True), (4, False)])
def test_line_dedup_matches_brute_force(spark, workspace, min_documents, keep_first):
    check(spark, workspace, min_documents, keep_first)


def test_saturated_bloom_filter_and_shuffle_joins_match_brute_force(
    spark, workspace, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeated_lines, "BROADCAST_LINES", 0)
    check(spark, workspace, 3, True, max_filter_bytes=2)


def test_bloom_filter_contains_all_duplicates_with_few_false_positives(spark):
    def hash_rows(rows):
        return [hashlib.sha256(b"%d" % row_id).digest() for (row_id,) in rows]

    df = spark.range(100_000, numPartitions=4).union(spark.range(1_000))
    in_filter = bloom.build_duplicate_filter(df, hash_rows, 101_000, 2**20).holds(
        hash_rows(zip(range(100_000)))
    )
    assert in_filter[:1_000].all() and in_filter[1_000:].mean() < 0.02


def test_handles_duplicate_rows_null_or_duplicate_ids_and_column_name_collisions(
    spark, workspace
):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (1, "c\na"),
        (None, "d\nA\nb"),
        (None, None),
        (2, "a\n" * 50_000 + "end"),
    ]
    docs = make_documents(spark, rows).select(
        "doc_id", "text", F.lit(7).alias("n_lines"), F.lit(8).alias("document")
    )
    expected = [(1, ""), (1, ""), (1, "c"), (None, "d"), (None, None), (2, "end")]
    assert_rows(
        drop_repeated_lines(docs, workspace, 3), [(*row, 7, 8) for row in expected]
    )


def test_empty_input(spark, workspace):
    assert drop_repeated_lines(make_documents(spark, []), workspace).collect() == []
