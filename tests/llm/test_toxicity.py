"""The insults here are nonsense words, made up for the tests."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirplake.llm import crf, toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents, prose

INSULTS = ["grubnik", "snarfel", "zörk"]


def insulting(seed, length):
    rng = random.Random(seed)
    tokens = prose(seed, length).split()
    for position in rng.sample(range(length), 3):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    lengths = random.Random(0).choices([20, 60, 200], k=300)
    texts = [
        (insulting if seed % 5 == 0 else prose)(seed, length)
        for seed, length in enumerate(lengths)
    ]
    labels = [(seed, int(seed % 5 == 0 or seed >= 300)) for seed in range(450)] + [
        (None, 1),
        (1, None),
        (5, 1),
    ]
    return toxicity.train(
        make_documents(spark, texts + [insulting(999, 200)] * 150),
        create_labels_df(spark, labels),
    )


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_crf_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    model = crf.LinearChainCRF(
        rng.normal(0, 2, 20), bias=-0.5, coupling=rng.normal(0, 3)
    )
    features = rng.integers(20, size=(length, 2))
    has_previous = np.arange(length) % 6 > 0
    labels = np.array(list(product([0, 1], repeat=length)))
    pairs = labels * np.roll(labels, 1, axis=1) * has_previous
    weights = np.exp(
        labels @ (model.weights[features].sum(axis=1) + model.bias)
        + model.coupling * pairs.sum(axis=1)
    )
    unary, pairwise = model.marginals(features, has_previous)
    assert unary == pytest.approx(weights @ labels / weights.sum())
    assert pairwise == pytest.approx(weights @ pairs / weights.sum())


def test_crf_is_numerically_stable_on_long_chains_with_extreme_scores():
    model = crf.LinearChainCRF(np.array([-500.0, 500.0]), bias=0, coupling=9)
    features = (np.arange(200_000) // 50_000 % 2)[:, None]
    assert np.allclose(
        model.marginals(features, np.arange(200_000) > 0)[0], features[:, 0], atol=1e-5
    )


def test_classifies_unseen_documents_of_varying_length(spark, model):
    texts = [
        make_text(seed, length)
        for seed, length in enumerate([15, 100, 3_000], 500)
        for make_text in (prose, insulting)
    ]
    scored = collect_by_id(toxicity.score(make_documents(spark, texts), model))
    assert [scored[doc_id].score >= 0.5 for doc_id in range(6)] == [False, True] * 3


def test_does_not_flag_benign_words_from_heavily_duplicated_toxic_text(spark, model):
    row = toxicity.score(make_documents(spark, [prose(999, 200)]), model).first()
    assert row.score < 0.5 and row.spans == []


def test_learns_rare_insult_alongside_common_ones_and_ignores_label_noise(spark):
    texts = [(insulting if seed % 4 == 0 else prose)(seed, 60) for seed in range(200)]
    texts += [
        f"{prose(seed, 30)} quorzle {prose(-seed, 30)} quorzle"
        for seed in (200, 201, 202)
    ]
    texts += [f"{prose(203, 30)} teapot {prose(204, 30)} teapot"]
    labels = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 200)) for doc_id in range(len(texts))
    ]
    model = toxicity.train(
        make_documents(spark, texts), create_labels_df(spark, labels)
    )
    unseen_texts = [f"{word} {prose(700, 40)} {word}" for word in ("quorzle", "teapot")]
    scored = collect_by_id(toxicity.score(make_documents(spark, unseen_texts), model))
    assert [scored[doc_id].score >= 0.5 for doc_id in range(2)] == [True, False]


def test_spans_are_code_point_offsets_into_full_text(spark, model):
    text = f"\U0001f600 İ “ZÖRK”, {prose(600, 20_000)} grubnik"
    (row,) = toxicity.score(make_documents(spark, [text]), model).collect()
    assert [text[span.start : span.end] for span in row.spans] == ["ZÖRK", "grubnik"]


def test_phrases_are_learned_from_labelled_spans(spark):
    rows = []
    for seed in range(400):
        prefix = prose(seed, 8)
        phrase = ["wet noodle", "wet", "noodle", "noodle wet"][seed % 4]
        spans = [(len(prefix) + 1, len(prefix) + 11, True)] if seed % 4 == 0 else None
        rows.append((f"{prefix} {phrase} {prose(-seed, 8)}", spans))
    tagger = toxicity.fit_tagger(
        spark.createDataFrame(
            rows, f"text string, spans {toxicity.LABELLED_SPANS_TYPE}"
        )
    )
    docs = make_documents(spark, ["kalo wet mine wet noodle suta noodle"])
    (span,) = toxicity.score(docs, toxicity.ToxicityModel(tagger)).first().spans
    assert tagger.coupling > 0 and (span.start, span.end) == (14, 24)


def test_handles_edge_case_texts_duplicate_rows_and_column_name_collisions(
    spark, model
):
    docs = make_documents(spark, list(enumerate(EDGE_CASE_TEXTS)) * 2).withColumn(
        "score", F.lit("mine")
    )
    scored = toxicity.score(docs, model).collect()
    assert len(scored) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score < 0.5 and row.spans == [] for row in scored
    )
    assert len({(row.doc_id, row.score) for row in scored}) == len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    ("labels", "toxic"),
    [([], False), ([(0, 0), (1, 0)], False), ([(0, 1), (1, 1)], True)],
)
def test_empty_or_single_class_labels_give_constant_predictions(spark, labels, toxic):
    docs = make_documents(spark, ["some words", None])
    scored = toxicity.score(docs, toxicity.train(docs, create_labels_df(spark, labels)))
    assert [row.score >= 0.5 for row in scored.collect()] == [toxic, toxic]


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        toxicity.score(
            docs, toxicity.train(docs, create_labels_df(spark, []))
        ).collect()
        == []
    )
