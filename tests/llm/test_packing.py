import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chirplake.llm import packing, tokens
from chirplake.llm.packing import PackingConfig, join_sequences, pack_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents, prose

PATH = tokens.get_tokenizer_path("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(PATH)
EDGE_CASE_FRAGMENTS = [
    *" \n\u00a0'sStΣJ\u030c.,!7",
    "<|endoftext|>",
    "<|Endoftext|>",
    " Js",
    "s. ",
]
SMALL_PACKING = PackingConfig(tiers=(32, 64, 256), devices=2, pool_tokens=2**14)


def plain_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return [
        *EDGE_CASE_TEXTS,
        *(prose(seed, int(rng.lognormvariate(2.8, 1.1))) for seed in range(900)),
    ]


@pytest.fixture(scope="module")
def packed(spark, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(packing, "MIN_TASK_BYTES", 2**18)
        return pack_documents(make_documents(spark, texts), PATH, 2, SMALL_PACKING)


def test_chunks_reconstruct_every_document(packed, texts):
    by_document = group_by(packed.collect(), "doc_id")
    for doc_id, text in enumerate(texts):
        ids, expected = [], [*plain_ids(text), 2]
        for chunk in sorted(by_document[doc_id], key=lambda chunk: chunk.start):
            assert (chunk.start, 4 * chunk.length, chunk.doc_tokens) == (
                len(ids),
                len(chunk.ids),
                len(expected),
            )
            ids += np.frombuffer(chunk.ids, "<u4").tolist()
        assert ids == expected


def test_sequences_are_contiguous_with_at_most_one_partial_per_task(packed):
    sequences = collect_by_id(join_sequences(packed), "sequence_id")
    partial_by_task = Counter()
    for sequence_id, chunks in group_by(packed.collect(), "sequence_id").items():
        chunks.sort(key=lambda chunk: chunk.offset)
        ends = np.cumsum([chunk.length for chunk in chunks]).tolist()
        assert [chunk.offset for chunk in chunks] == [0, *ends[:-1]] and ends[
            -1
        ] <= chunks[0].tier
        assert sequences[sequence_id].ids == b"".join(chunk.ids for chunk in chunks)
        partial_by_task[sequence_id >> 32] += ends[-1] < chunks[0].tier
    assert len(partial_by_task) == 2 and max(partial_by_task.values()) <= 1


def test_all_tiers_are_used_and_short_documents_fill_long_sequences(packed):
    chunks = packed.collect()
    assert {chunk.tier for chunk in chunks} == set(SMALL_PACKING.tiers)
    assert any(chunk.tier == 256 and chunk.doc_tokens <= 32 for chunk in chunks)
    within_max_tier = [
        doc_chunks
        for doc_chunks in group_by(chunks, "doc_id").values()
        if doc_chunks[0].doc_tokens <= 256
    ]
    assert np.mean([len(doc_chunks) == 1 for doc_chunks in within_max_tier]) > 0.8


def test_steps_balance_tokens_and_attention_cost_across_devices(packed):
    partial_steps, idle_fractions = 0, []
    for chunks in group_by(packed.collect(), "step_id").values():
        device_batches = group_by(chunks, "device").values()
        costs = [sum(chunk.length**2 for chunk in batch) for batch in device_batches]
        assert len({chunk.tier for chunk in chunks}) == 1
        partial_steps += [
            sum(chunk.length for chunk in batch) for batch in device_batches
        ] != [256, 256]
        idle_fractions.append(1 - min(costs) / max(costs))
    assert partial_steps <= 2 and np.mean(idle_fractions) < 0.05


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert [
        ids.tolist() for ids in tokens.encoder(PATH).encode([pa.array(texts)])
    ] == list(map(plain_ids, texts))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_each_tokenizer_when_cache_is_full(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 500)
    encoder = tokens.Encoder(tokens.get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(name))
    assert encoder.by_word == by_word
    for text in (prose(seed % 3, 50) for seed in range(9)):
        assert next(encoder.encode([pa.array([text])])).tolist() == plain_ids(
            text, tokenizer
        )


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    docs = make_documents(
        spark, [(None, "one"), (3, "two words"), (3, "two words")]
    ).withColumn("length", F.lit("mine"))
    assert Counter(
        pack_documents(docs, PATH, 2).select("doc_id", "length").collect()
    ) == {(None, 2): 1, (3, 3): 2}


def test_empty_input(spark):
    assert pack_documents(make_documents(spark, []), PATH, 2).collect() == []
