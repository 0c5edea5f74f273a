import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chirplake.llm.repetition import (
    NGRAM_LIMITS,
    RepetitionRules,
    keep_unrepetitive,
    measure_repetition,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    words,
)


def brute_force_repetition_metrics(text):
    tokens = words(text)
    word_chars = sum(map(len, tokens))
    lines = [line for line in (text or "").split("\n") if words(line)]
    duplicate_lines = [
        line for line, count in Counter(lines).items() for _ in range(count - 1)
    ]

    def find_repeated_positions(n, include_first):
        ngrams = list(zip(*(tokens[offset:] for offset in range(n))))
        counts = Counter(ngrams)
        first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1 and (include_first or i > first_index[ngram])
        ]
        return {start + offset for start in starts for offset in range(n)}

    return {
        "n_words": len(tokens),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_positions(3, True)),
        "line_coverage": sum(map(len, words(" ".join(duplicate_lines))))
        / max(word_chars, 1),
        **{
            f"ngram_coverage_{n}": sum(
                len(tokens[i]) for i in find_repeated_positions(n, False)
            )
            / max(word_chars, 1)
            for n in NGRAM_LIMITS
        },
    }


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "é€ ",
        "A\n",
        "\n",
        " \t",
        "<b>\r\n",
        "longerthan8 ",
        "longerthan9 ",
        "a b c d e f\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)),
    ]
    for row in measure_repetition(make_documents(spark, texts)).collect():
        expected = brute_force_repetition_metrics(row.text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_rules_reject_short_and_repetitive_documents(spark):
    clean, line = prose(1, 200), prose(2, 4)
    texts = [
        clean,
        prose(3, 49),
        prose(3, 50),
        f"{clean} {clean}",
        f"{clean} {clean[:300]}",
        clean + f"\n{line}" * 20,
    ]
    result = collect_by_id(measure_repetition(make_documents(spark, texts)))
    assert [result[doc_id].base_failed for doc_id in range(6)] == [
        False,
        True,
        False,
        True,
        False,
        False,
    ]
    assert [result[doc_id].kept for doc_id in range(6)] == [
        True,
        False,
        True,
        False,
        False,
        False,
    ]
    lenient_rules = RepetitionRules(min_words=1, max_ngram_coverage={})
    assert set(
        collect_by_id(keep_unrepetitive(make_documents(spark, texts), lenient_rules))
    ) == {0, 1, 2, 4}


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    docs = make_documents(spark, [(None, prose(1, 60))] * 2 + [(1, None)]).withColumn(
        "kept", F.lit("mine")
    )
    assert sorted(row.kept for row in measure_repetition(docs).collect()) == [
        False,
        True,
        True,
    ]
    assert [row.kept for row in keep_unrepetitive(docs).collect()] == ["mine", "mine"]


def test_empty_input(spark):
    assert measure_repetition(make_documents(spark, [])).collect() == []
