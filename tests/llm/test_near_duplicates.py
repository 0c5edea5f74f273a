import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirplake.llm import linking
from chirplake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from chirplake.llm.similarity import Similarity
from chirplake.llm.words import mix64
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    prose,
    words,
)


def brute_force_clusters(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        tokens = words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def make_corpus():
    """Build exact duplicates, a near-duplicate cluster with outliers, an edit chain, a shared passage, and threshold pairs."""
    rng = random.Random(1)
    base_text = prose(1, 150)
    passage = prose(2, 100)
    chain = [prose(3, 150)]
    for seed in range(30):
        chain.append(replace_words(chain[-1], seed, 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "A \n B",
        "É",
        "é",
        *[base_text] * 40,
        *chain,
    ]
    texts += [
        replace_words(base_text, seed, rng.choice([1, 1, 2, 3, 4, 7, 8, 9, 10]))
        for seed in range(100, 220)
    ]
    texts += [replace_words(text, 999, 1) for text in texts[-15:]]
    texts += [
        f"{passage} {prose(seed, rng.randrange(8, 60))}" for seed in range(300, 340)
    ]
    for seed, lengths in enumerate(
        [(101, 81), (101, 80), (104, 84), (104, 83)] * 5, 400
    ):
        texts += [prose(seed, length) for length in lengths]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_clustering(spark, workspace):
    assert_rows(
        group_near_duplicates(make_documents(spark, make_corpus()), workspace),
        brute_force_clusters(make_corpus(), 5),
    )


def test_splitting_groups_into_blocks_preserves_connectivity(
    spark, workspace, as_if_large, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 4)
    monkeypatch.setattr(linking, "BLOCKS_PER_TILE_SIDE", 3)
    result = group_near_duplicates(
        make_documents(spark, make_corpus()), workspace, Similarity(words=2)
    )
    assert_rows(result, brute_force_clusters(make_corpus(), 2))


def test_large_near_duplicate_group_needs_one_comparison_per_member(spark, workspace):
    comparisons = spark.sparkContext.accumulator(0)

    def make_counting_matcher(payloads):
        assert len(payloads) < 2 * linking.BLOCK_ROWS

        def match_all(anchor, candidates):
            comparisons.add(len(candidates))
            return np.ones(len(candidates), bool)

        return match_all

    members = spark.range(5_000).selectExpr(
        "1L AS group", "id AS node", "id AS centrality", "'x' AS payload"
    )
    assert_rows(
        linking.find_spanning_edges(members, make_counting_matcher, workspace),
        [(node, 4_999) for node in range(4_999)],
    )
    assert comparisons.value == 4_999


@pytest.mark.parametrize("size", [1, 10, 5_000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    similarity, estimates = Similarity(), []
    for trial in range(30):
        shingles = mix64(np.arange(4 * size, dtype=np.uint64) + trial * 10**6)
        left = similarity.sketch(shingles[: 3 * size])
        right = similarity.sketch(shingles[size:])
        assert (
            similarity.sketch(shingles[:size]) >> 40
        ).max() < 2 * similarity.coordinates
        estimates.append((left == right).mean())
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.02) and np.std(estimates) < 0.04
    )


def test_band_width_and_tolerance_depend_on_threshold():
    lsh_params = [
        (sim.band_width, sim.tolerance)
        for sim in (Similarity(percent=percent) for percent in (50, 80, 100))
    ]
    assert [width for width, _ in lsh_params] == [2, 6, 320] and lsh_params[0][
        1
    ] > lsh_params[1][1] > lsh_params[2][1] == 0


def test_keeps_one_row_per_group_with_null_or_duplicate_ids_and_column_name_collisions(
    spark, workspace
):
    first, second, third = (prose(seed, 200) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (6, replace_words(first, 1, 1)),
        (5, second),
        (None, third),
    ]
    rows += [(7, None), (8, "")]
    docs = make_documents(spark, rows).select(
        "doc_id", "text", F.lit(1).alias("document"), F.lit(2).alias("kept")
    )
    expected = [(5, first), (5, second), (None, third), (7, None), (8, "")]
    assert_rows(
        drop_near_duplicates(docs, workspace), [(*row, 1, 2) for row in expected]
    )


def test_empty_input(spark, workspace):
    assert group_near_duplicates(make_documents(spark, []), workspace).collect() == []
