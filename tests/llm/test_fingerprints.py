from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirplake.llm.fingerprints import OrderMinHash
from chirplake.llm.words import mix64, rolling_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_words,
    prose,
)


def estimate_similarities(spark, pairs, sketch=OrderMinHash(coordinates=512)):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        sketch.fingerprint("one").alias("one"),
        sketch.fingerprint("other").alias("other"),
    )
    return [
        similarity
        for (similarity,) in fingerprints_df.select(
            sketch.likeness("one", "other")
        ).collect()
    ]


def reference_fingerprint(text, sketch):
    def hash64(value):
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    padding = "\uffff" * (sketch.k - 1)
    kmers = rolling_hashes(
        np.array(list(map(ord, padding + text + padding)), np.uint32), sketch.k
    ).tolist()
    kmer_counts = Counter()
    hashes = []
    fingerprint = ""
    for kmer in kmers:
        hashes.append(hash64(kmer >> 32 << 32 | kmer_counts[kmer]) >> 32)
        kmer_counts[kmer] += 1
    for coordinate in range(sketch.coordinates):
        sort_keys = [
            (
                (0, h)
                if h * sketch.coordinates >> 32 == coordinate
                else (1, hash64(h << 32 | coordinate))
            )
            for h in hashes
        ]
        tuple_hash = coordinate
        for index in sorted(
            sorted(range(len(kmers)), key=sort_keys.__getitem__)[: sketch.tuple_size]
        ):
            tuple_hash = hash64(tuple_hash + kmers[index])
        fingerprint += f"{tuple_hash % 2**32:08x}"
    return fingerprint


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(), OrderMinHash(k=4, tuple_size=3, coordinates=10)]
)
def test_fingerprints_match_brute_force_reference(spark, sketch):
    texts = ["", "é", "ab" * 40, prose(1, 10), prose(2, 90)]
    rows_by_id = collect_by_id(
        make_documents(spark, texts).select(
            "doc_id", sketch.fingerprint().alias("digits")
        )
    )
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id].digits == reference_fingerprint(text, sketch)


def test_similarity_decreases_with_edit_count(spark):
    text = prose(1, 600)
    candidates = [
        *(replace_words(text, 1, num_edits) for num_edits in (0, 10, 60, 200)),
        prose(2, 600),
    ]
    similarities = estimate_similarities(
        spark, [(text, candidate) for candidate in candidates]
    )
    assert (
        similarities[0] == 1
        and similarities == sorted(set(similarities), reverse=True)
        and similarities[-1] < 0.02
    )


def test_reordered_or_repeated_passages_reduce_similarity(spark):
    head, tail = prose(1, 300), prose(2, 300)
    reordered_score, repeated_score = estimate_similarities(
        spark, [(head + tail, tail + head), (head, head + head)]
    )
    assert reordered_score == pytest.approx(
        0.5, abs=0.1
    ) and repeated_score == pytest.approx(0.25, abs=0.1)


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    docs = make_documents(spark, list(enumerate(EDGE_CASE_TEXTS)) * 2).withColumn(
        "fingerprint", F.lit(1)
    )
    rows_by_id = collect_by_id(
        docs.withColumn("fingerprint", OrderMinHash().fingerprint()).distinct()
    )
    assert rows_by_id[0].fingerprint == rows_by_id[1].fingerprint
    assert (
        len({row.fingerprint for row in rows_by_id.values()})
        == len(EDGE_CASE_TEXTS) - 1
    )


def test_handles_empty_input_and_invalid_utf8(spark):
    sketch = OrderMinHash()
    assert make_documents(spark, []).select(sketch.fingerprint()).collect() == []
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_df = spark.range(1).selectExpr("CAST(X'61FF' AS string) AS text")
    assert invalid_df.select(
        sketch.fingerprint() == sketch.fingerprint(F.lit("a\ufffd"))
    ).first()[0]
