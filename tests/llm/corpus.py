"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "x",
    "Éa\u00a0É \u0130 \U0001f600\u0301 中文\x00\x1c\x85",
    "12 ### $% <|endoftext|>",
    "w" * 70_000,
    "the same again " * 20_000,
]


def make_documents(spark, rows, partitions=3):
    """Create a repartitioned DataFrame from (doc_id, text[, lang[, source]]) tuples or auto-numbered texts."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def words(text):
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed,
    length,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ve", "du", "ga", "hi"),
):
    """Generate a text of `length` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)
    )


def replace_words(text, seed, num_edits):
    """Return `text` with `num_edits` randomly chosen words replaced by new ones."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{seed}x{index}"
    return " ".join(tokens)


def collect_by_id(df, key="doc_id"):
    """Collect `df` into a dict indexed by the `key` column, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
