"""Quality rules based on repetition within a document."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from chirplake.llm.frames import with_struct_fields
from chirplake.llm.tasks import apply_text_udf, struct_array
from chirplake.llm.words import GOLDEN_RATIO_64, Words, mix64, segment_sums

# Maximum fraction of characters in repeated n-grams, keyed by n. Thresholds are from Rae et al. (2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
WINDOW_WORDS = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class RepetitionRules:
    """Quality thresholds. The first two are the base rules; the others cap fractions of repeated word characters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags for each full text. Words are delimited by ASCII whitespace.

    - n_words, word_chars: the number of words, and their total length in code points.
    - n_symbols: occurrences of the characters `#*$%&|<>`.
    - n_dup_lines: non-blank lines that duplicate an earlier line.
    - n_repeat_words: words covered by trigrams that occur more than once, including the first occurrence.
    - line_coverage, ngram_coverage_<n>: the fraction of word_chars in lines or n-grams that duplicate an earlier one.
    - base_failed: the text has too few words, or too many in repeated trigrams.
    - kept: the text passes the base rules and is within every coverage limit.

    Rows are evaluated independently, so duplicate rows get the same result and doc_id may be null. A null or empty
    text scores 0 on every metric and is not kept. Existing columns with these names are overwritten.
    """
    return with_struct_fields(docs, _evaluate_rules(rules))


def keep_unrepetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to the rows that `measure_repetition` marks as kept. No column changes, even if named like a metric."""
    return docs.filter(_evaluate_rules(rules)["kept"])


def _evaluate_rules(rules: RepetitionRules) -> Column:
    limits = {"line_coverage": rules.max_line_coverage}
    limits |= {
        f"ngram_coverage_{n}": limit
        for n, limit in sorted(rules.max_ngram_coverage.items())
    }

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        counts = _compute_text_stats(
            texts, max([WINDOW_WORDS, *rules.max_ngram_coverage])
        )
        coverage = {
            name: counts[name] / np.maximum(counts["word_chars"], 1) for name in limits
        }
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        base_failed = is_repetitive | (counts["n_words"] < rules.min_words)
        passes_rules = ~base_failed & np.all(
            [coverage[name] <= limit for name, limit in limits.items()], axis=0
        )
        return struct_array(
            **{name: counts[name] for name in COUNT_COLUMNS},
            **coverage,
            base_failed=base_failed,
            kept=passes_rules,
        )

    fields = [
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in limits),
    ]
    return apply_text_udf(
        "text",
        evaluate_batch,
        f"{', '.join(fields)}, base_failed boolean, kept boolean",
        once=True,
    )


def _compute_text_stats(texts: pa.Array, max_n: int) -> dict[str, np.ndarray]:
    """Compute each text's `COUNT_COLUMNS` and the character counts used as coverage numerators."""
    words = Words.between_spaces(texts)
    word_lengths = pc.utf8_length(words.strings()).to_numpy()
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts, words, word_lengths)
    counts = {
        "n_words": words.counts,
        "word_chars": segment_sums(word_lengths, words.bounds),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(words.units)), words.offsets)
        ),
        "n_dup_lines": n_dup_lines,
        "line_coverage": dup_line_chars,
    }
    for n, all_starts, dup_starts in _find_repeated_ngrams(words, max_n):
        covered_indices = _coverage_mask(dup_starts, n, len(word_lengths))
        counts[f"ngram_coverage_{n}"] = segment_sums(
            word_lengths[covered_indices],
            np.searchsorted(covered_indices, words.bounds),
        )
        if n == WINDOW_WORDS:
            counts["n_repeat_words"] = np.diff(
                np.searchsorted(
                    _coverage_mask(all_starts, n, len(word_lengths)), words.bounds
                )
            )
    return counts


def _find_repeated_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n and the start positions of n-grams repeated within a text, with and without first occurrences.

    A rolling hash is extended one word at a time. A repeated n-gram must have a repeated prefix, so most positions
    are pruned early.
    """
    word_hashes = words.hashes()
    text_ends = words.bounds[words.owners + 1]
    starts = np.arange(len(word_hashes))
    ngram_hashes = mix64(words.owners.view(np.uint64))
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * GOLDEN_RATIO_64 + word_hashes[starts + n - 1]
        )
        # Dictionary ids are assigned in first-seen order, so one that does not raise the running maximum is a repeat.
        ngram_ids = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
        seen_before = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) == 0
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        yield n, starts[is_repeated], starts[seen_before]
        starts = starts[is_repeated]
        ngram_hashes = ngram_hashes[is_repeated]


def _coverage_mask(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Return the indices of the words covered by the n-grams beginning at `starts`."""
    is_covered = np.zeros(n_words, bool)
    for offset in range(n):
        is_covered[starts + offset] = True
    return np.flatnonzero(is_covered)


def _count_duplicate_lines(
    texts: pa.Array, words: Words, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that duplicate an earlier line and the word characters in them."""
    lines = pc.split_pattern(texts, "\n")
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()
    first_occurrences = np.unique(
        lines.value_parent_indices().to_numpy() * len(line_ids) + line_ids,
        return_index=True,
    )[1]
    line_starts = np.cumulative_sum(
        pc.binary_length(lines.flatten()).to_numpy() + 1, include_initial=True
    )
    dup_chars = segment_sums(word_lengths, np.searchsorted(words.starts, line_starts))
    dup_chars[first_occurrences] = 0
    return segment_sums(dup_chars > 0, lines.offsets.to_numpy()), segment_sums(
        dup_chars, lines.offsets.to_numpy()
    )
