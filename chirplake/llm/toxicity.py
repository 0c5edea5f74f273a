"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF trains on word labels. When only document labels are available, weak word labels are derived first: terms
significantly associated with toxic documents are labelled toxic in those documents and non-toxic elsewhere. A
document's score sums the evidence from its word marginals and adjusts for length to avoid bias against long texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirplake.llm import crf
from chirplake.llm.frames import with_struct_fields
from chirplake.llm.tasks import (
    chunks,
    apply_text_udf,
    map_batches,
    struct_array,
    sanitise_text,
)
from chirplake.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    mix64,
    rolling_hashes,
)
from chirplake.operators.groups import first_per_key
from chirplake.workspace import temporary_workspace

FEATURE_BITS = 21
STEM_LETTERS = (5, 7)
PASSAGE_WORDS = 32
MAX_TERMS = 100_000
# Thresholds for a toxic term: the share of its documents that are toxic, and its log-likelihood ratio over chance.
MIN_TOXIC_SHARE = 0.5
MIN_TERM_SIGNIFICANCE = 6.5
# Lower threshold for the top-scoring term of a toxic document that contains no other toxic term.
MIN_FALLBACK_SIGNIFICANCE = 4.0

LABELLED_SPANS_TYPE = "array<struct<start long, end long, toxic boolean>>"
PREDICTED_SPANS_TYPE = "array<struct<start long, end long, probability double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word `tagger` and the logistic coefficients (`scale`) that map evidence and text length to a score."""

    tagger: crf.LinearChainCRF
    scale: tuple[float, float, float] = (-3.0, 6.0, 0.0)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_passages: int = 20_000,
) -> ToxicityModel:
    """Train on a hash-based sample of at most `max_examples` documents whose `toxic` value in `labels` is 0 or 1.

    Null ids and labels are dropped, and conflicting labels resolve to 1. Exact duplicates and most near-duplicates
    are removed. If only one class is present, scores stay close to the share of toxic examples.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sample = F.broadcast(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples))
    examples = docs.select("doc_id", sanitise_text().alias("text")).join(
        sample, "doc_id"
    )
    examples = examples.withColumn(
        "family", apply_text_udf("text", _trigram_minhash, "long", once=True)
    )
    with temporary_workspace(docs.sparkSession, "toxicity") as workspace:
        examples = workspace.store(
            first_per_key(examples, ["family", "toxic"], ["doc_id", "text"])
        )
        tagger = fit_tagger(label_words(examples), max_passages)
        return ToxicityModel(
            tagger, _fit_calibration(score(examples, ToxicityModel(tagger)))
        )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each document's toxicity `score` from 0 to 1, its `spans`, and the score inputs `evidence` and `n_words`.

    A span is a run of words with a toxic probability of at least 0.5, given as start and end offsets in code points
    and the maximum probability. Words are runs of letters. Null or empty text gets no spans and the zero-evidence
    score. Results depend only on the text, so duplicate rows score the same. Existing output columns are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        words = Words.of_letters(texts)
        marginals, _ = broadcast_model.value.tagger.marginals(
            _extract_features(words), _has_previous_word(words)
        )
        # Weight each word's -log(1 - p) by p so that the many low-probability words contribute almost nothing.
        evidence = np.bincount(
            words.owners, -marginals * np.log1p(1e-6 - marginals), len(texts)
        ).clip(0.0)
        scores = _sigmoid(
            _calibration_features(np.log1p(evidence), np.log1p(words.counts))
            @ broadcast_model.value.scale
        )
        return struct_array(
            score=scores,
            spans=_extract_spans(words, marginals),
            evidence=evidence,
            n_words=words.counts,
        )

    return_type = (
        f"score double, spans {PREDICTED_SPANS_TYPE}, evidence double, n_words long"
    )
    return with_struct_fields(
        docs, apply_text_udf("text", score_texts, return_type, once=True)
    )


def label_words(examples: DataFrame) -> DataFrame:
    """Add `spans` for the words that match a toxic term, each labelled with its document's `toxic` value."""
    term_spans = _find_term_spans(_find_toxic_terms(examples))
    return examples.withColumn(
        "spans",
        F.transform(term_spans, lambda span: span.withField("toxic", F.col("toxic"))),
    )


def fit_tagger(annotated: DataFrame, max_passages: int = 20_000) -> crf.LinearChainCRF:
    """Fit the CRF on texts with `spans` of type `LABELLED_SPANS_TYPE`; only words starting in a toxic span are toxic.

    Training uses a hash-based sample of at most `max_passages` passages of up to `PASSAGE_WORDS` words. Passages
    that contain a span are rare, so half of the sample is reserved for them.
    """
    texts = annotated.select(
        sanitise_text().alias("text"), F.col("spans").cast(LABELLED_SPANS_TYPE)
    )
    passages = map_batches(
        texts, _split_into_passages, "has_span boolean, features binary, marks binary"
    )
    sequences = []
    for condition in ("has_span", "NOT has_span"):
        sample = (
            passages.filter(condition)
            .orderBy(F.xxhash64("features", "marks"))
            .limit(max_passages // 2)
            .toArrow()
        )
        for features, labels in zip(
            sample["features"].to_pylist(), sample["marks"].to_pylist(), strict=True
        ):
            sequences.append(
                (
                    np.frombuffer(features, np.int32).reshape(len(labels), -1),
                    np.frombuffer(labels, bool),
                )
            )
    return crf.fit(sequences, 2**FEATURE_BITS)


def _hash_terms(words: Words) -> list[np.ndarray]:
    """Hash each word and its prefix stems. A truncated stem hashes differently from an identical complete word."""
    lengths = words.ends - words.starts
    stems = [
        mix64(words.hashes(stem_length) + (lengths > stem_length) + 2 * stem_length)
        for stem_length in STEM_LETTERS
    ]
    return [hashes.view(np.int64) for hashes in (words.hashes(), *stems)]


def _has_previous_word(words: Words) -> np.ndarray:
    return np.diff(words.owners, prepend=-1) == 0


def _extract_features(words: Words) -> np.ndarray:
    """Return hashed features per word: the unigram (twice, to mitigate collisions), stems, and both bigrams."""
    word, *stems = (terms.view(np.uint64) for terms in _hash_terms(words))
    has_previous = _has_previous_word(words)
    prev_word = np.roll(word, 1) * has_previous
    next_word = np.roll(word * has_previous, -1)
    hashes = [
        word,
        word << FEATURE_BITS,
        *stems,
        (prev_word ^ GOLDEN_RATIO_64) * GOLDEN_RATIO_64 + word,
        (next_word ^ GOLDEN_RATIO_64) * GOLDEN_RATIO_64 - word,
    ]
    return np.column_stack(
        [(values >> 64 - FEATURE_BITS).astype(np.int32) for values in hashes]
    )


def _trigram_minhash(texts: pa.Array) -> pa.Array:
    """Compute one MinHash value per text over word trigrams; near-duplicates usually get the same value."""
    words = Words.of_letters(texts)
    hashes = words.hashes()
    trigrams = rolling_hashes(hashes, 3)
    minhashes = [
        trigrams[a : b - 2].min() if b - a > 2 else hashes[a:b].sum()
        for a, b in pairwise(words.bounds)
    ]
    return pa.array(np.array(minhashes).view(np.int64))


def _find_toxic_terms(examples: DataFrame) -> pa.Array:
    """Return the terms associated with toxic examples, plus fallback terms for toxic examples that match none."""
    toxic_bytes, clean_bytes = _bytes_by_label(examples)
    if not toxic_bytes or not clean_bytes:
        return pa.array([], pa.int64())
    doc_terms = examples.select("toxic", _explode_terms())
    counts = doc_terms.groupBy("term").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    with temporary_workspace(examples.sparkSession, "terms") as workspace:
        scored_terms = workspace.store(_score_terms(counts, toxic_bytes, clean_bytes))
        top_terms = _select_top_terms(
            scored_terms.filter(F.col("surprise") >= MIN_TERM_SIGNIFICANCE)
        )
        unmatched = (
            examples.filter("toxic")
            .filter(F.size(_find_term_spans(top_terms)) == 0)
            .select("text", "toxic")
        )
        return pa.concat_arrays(
            [
                top_terms,
                _find_fallback_terms(
                    workspace.store(unmatched), scored_terms, clean_bytes
                ),
            ]
        )


def _find_fallback_terms(
    unmatched: DataFrame, scored_terms: DataFrame, clean_bytes: int
) -> pa.Array:
    """Return each unmatched example's top-scoring terms that also occur in another and meet the fallback threshold.

    Rare kinds of abuse, such as in an underrepresented language, only become significant once examples of the
    common kinds are excluded.
    """
    toxic_bytes, _ = _bytes_by_label(unmatched)
    if not toxic_bytes:
        return pa.array([], pa.int64())
    doc_terms = unmatched.select(F.xxhash64("text").alias("example"), _explode_terms())
    shared_terms = (
        doc_terms.groupBy("term").agg(F.count("*").alias("toxic")).filter("toxic > 1")
    )
    rescored = _score_terms(
        shared_terms.join(scored_terms.select("term", "clean"), "term"),
        toxic_bytes,
        clean_bytes,
    )
    candidates = doc_terms.join(
        rescored.filter(F.col("surprise") >= MIN_FALLBACK_SIGNIFICANCE), "term"
    )
    ranked = candidates.withColumn(
        "rank", F.rank().over(Window.partitionBy("example").orderBy(F.desc("surprise")))
    )
    return _select_top_terms(
        ranked.filter("rank = 1").select("term", "surprise").distinct()
    )


def _explode_terms() -> Column:
    """Explode each text into one row per distinct `term`."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        words = Words.of_letters(texts)
        terms = np.column_stack(_hash_terms(words))
        distinct = [
            pc.unique(terms[start:end].ravel())
            for start, end in pairwise(words.bounds.tolist())
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, distinct))), pa.concat_arrays(distinct)
        )

    return F.explode(
        apply_text_udf("text", extract_distinct_terms, "array<long>")
    ).alias("term")


def _find_term_spans(toxic_terms: pa.Array) -> Column:
    """Return the spans of the words in each text that match any of `toxic_terms`."""

    def find_spans(texts: pa.Array) -> pa.Array:
        words = Words.of_letters(texts)
        matches = np.flatnonzero(
            np.any(
                [pc.is_in(terms, toxic_terms) for terms in _hash_terms(words)], axis=0
            )
        )
        return _build_span_lists(words, matches, matches)

    return apply_text_udf("text", find_spans, "array<struct<start long, end long>>")


def _bytes_by_label(examples: DataFrame) -> tuple[int, int]:
    """Return the total size in bytes of the toxic texts and of the non-toxic texts."""
    sizes = (
        F.when(label, F.octet_length("text"))
        for label in (F.col("toxic"), ~F.col("toxic"))
    )
    return examples.agg(*(F.zeroifnull(F.sum(size)) for size in sizes)).first()


def _score_terms(counts: DataFrame, toxic_bytes: int, clean_bytes: int) -> DataFrame:
    """Keep the terms overrepresented in toxic examples and add their log-likelihood ratio as `surprise`.

    The null hypothesis is that a term occurs in each class in proportion to that class's total text size.
    """
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = toxic_bytes / (toxic_bytes + clean_bytes)
    share = toxic / (toxic + clean)
    llr = toxic * F.log(share / base_rate) + F.zeroifnull(
        clean * F.log((1 - share) / (1 - base_rate))
    )
    return counts.filter(share >= max(MIN_TOXIC_SHARE, base_rate)).withColumn(
        "surprise", llr
    )


def _select_top_terms(scored_terms: DataFrame) -> pa.Array:
    """Collect up to `MAX_TERMS` of the highest-scoring terms, which is enough to label the sample."""
    return (
        scored_terms.orderBy(F.desc("surprise"), "term")
        .limit(MAX_TERMS)
        .toArrow()["term"]
        .combine_chunks()
    )


def _split_into_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            words = Words.of_letters(batch["text"][chunk])
            spans = batch["spans"][chunk]
            offsets = words.offsets[spans.value_parent_indices()]
            starts, ends, toxic = map(np.asarray, spans.flatten().flatten())
            ranges = np.searchsorted(words.starts, [offsets + starts, offsets + ends])
            features = _extract_features(words)
            in_span = _in_ranges(ranges, words)
            labels = _in_ranges(ranges[:, toxic], words)
            for text_start, text_end in pairwise(words.bounds.tolist()):
                for start in range(text_start, text_end, PASSAGE_WORDS):
                    passage = slice(start, min(start + PASSAGE_WORDS, text_end))
                    yield bool(in_span[passage].any()), features[
                        passage
                    ].tobytes(), labels[passage].tobytes()


def _in_ranges(ranges: np.ndarray, words: Words) -> np.ndarray:
    """Return a mask of the words in any of `ranges`, given as a row of start indices and a row of exclusive ends."""
    start_counts, end_counts = (
        np.bincount(indices, minlength=len(words.starts) + 1) for indices in ranges
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _extract_spans(words: Words, marginals: np.ndarray) -> pa.Array:
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    is_start = (np.diff(toxic_indices, prepend=-2) > 1) | ~_has_previous_word(words)[
        toxic_indices
    ]
    max_probs = np.maximum.reduceat(marginals[toxic_indices], np.flatnonzero(is_start))
    return _build_span_lists(
        words,
        toxic_indices[is_start],
        toxic_indices[np.roll(is_start, -1)],
        probability=max_probs,
    )


def _build_span_lists(
    words: Words,
    first_words: np.ndarray,
    last_words: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.Array:
    """Build each text's list of spans, in code points, from the indices of each span's first and last word."""
    offsets = words.offsets[words.owners[first_words]]
    spans = struct_array(
        start=words.starts[first_words] - offsets,
        end=words.ends[last_words] - offsets,
        **extra_fields,
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_words, words.bounds), spans)


def _fit_calibration(
    scored: DataFrame, l2_penalty: float = 0.1
) -> tuple[float, float, float]:
    """Fit a logistic regression by Newton's method, binning log evidence and log length to keep the data small."""
    bins = scored.groupBy(
        F.round(F.log1p("evidence"), 1), F.round(F.log1p("n_words"), 1)
    )
    histogram = np.array(
        sorted(bins.agg(F.count_if("toxic"), F.count("*")).collect()), float
    ).reshape(-1, 4)
    features = _calibration_features(histogram[:, 0], histogram[:, 1])
    toxic = histogram[:, 2]
    total = histogram[:, 3]
    weights = prior = np.array([-math.log(2), 0.0, 0.0])
    for _ in range(50):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * total * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(3)
        step = np.linalg.solve(
            hessian,
            features.T @ (toxic - total * predicted) - l2_penalty * (weights - prior),
        )
        weights = weights + step / max(1.0, np.abs(step).max())
    return tuple(weights.tolist())


def _calibration_features(
    log_evidence: np.ndarray, log_word_counts: np.ndarray
) -> np.ndarray:
    return np.column_stack([np.ones(len(log_evidence)), log_evidence, log_word_counts])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
