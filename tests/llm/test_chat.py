"""All conversations here are made up for the tests."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chirplake.llm.chat import Template, audit_conversations, format_conversations
from chirplake.llm.tokens import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, prose

TEMPLATE = Template(get_tokenizer_path("byte_bpe_50k.tiktoken"))
OVERLAPPING_TEMPLATE = Template(
    TEMPLATE.ranks_path, controls=("###", "#:", "::"), train_on_end=True
)
ADVERSARIAL_TEXT = st.lists(
    st.text(max_size=3) | st.sampled_from([*TEMPLATE.controls, *"\\#:<\n "])
).map("".join)


def make_turn_table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_expected_text_and_loss_mask(spark, workspace):
    turns = make_turn_table(
        spark, [(1, 1, "assistant", "a\\b </turn>"), (1, 0, "user", "hi")]
    )
    (row,) = format_conversations(turns, TEMPLATE, workspace).collect()
    assert (
        TEMPLATE.render(row.ids)
        == r"<turn>user<says>hi</turn><turn>assistant<says>a\\b <\/turn></turn>"
    )
    assert TEMPLATE.render(np.compress(row.loss_mask, row.ids)) == r"a\\b <\/turn>"


@pytest.mark.parametrize("template", [TEMPLATE, OVERLAPPING_TEMPLATE])
@settings(deadline=None)
@given(
    turns=st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), min_size=1
    )
)
def test_turns_round_trip_without_control_token_injection(template, turns):
    ids, mask = template.assemble(
        [template.encode_turn(role, text) for role, text in turns]
    )
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert template.read_turns(ids) == turns and template.plain_text(
        ids[mask]
    ) == "".join(assistant_texts)
    assert (ids[mask] >= 50_256).sum() == len(assistant_texts) * template.train_on_end
    assert not any(
        control in template.escape(text)
        for _, text in turns
        for control in template.controls
    )


def test_handles_nulls_ties_duplicates_and_column_collisions(spark, workspace):
    ordered_turns = [
        (None, "user", "first"),
        (0, None, None),
        (0, "assistant", "a"),
        (0, "assistant", "a"),
        (0, "user", "b"),
    ]
    ordered_turns += [
        (turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, " " * 100_000], 1)
    ]
    turns = make_turn_table(
        spark, [(None, *row) for row in reversed(ordered_turns)]
    ).withColumn("sections", F.lit("mine"))
    (row,) = audit_conversations(
        format_conversations(turns, TEMPLATE, workspace), TEMPLATE
    ).collect()
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    assistant_text = "".join(
        text or "" for _, role, text in ordered_turns if role == "assistant"
    )
    assert row[:5] == (
        None,
        len(ordered_turns),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
    )


@pytest.mark.parametrize("step", [0, 1, 10**15])
def test_splits_long_conversation_into_bounded_rows(
    spark, workspace, as_if_large, step
):
    texts = sorted(prose(seed, 10) for seed in range(300))
    rows = [
        (1, index * step, "assistant", text) for index, text in enumerate(texts)
    ] + [(2, 0, "user", "hi")]
    formatted_df = workspace.store(
        format_conversations(
            make_turn_table(spark, rows), TEMPLATE, workspace, section_bytes=1_000
        )
    )
    chunks = formatted_df.filter("divided").collect()
    assert {chunk.conv_id for chunk in chunks} == {1} and max(
        len(chunk.ids) for chunk in chunks
    ) < 1_100
    assert (len({chunk.section for chunk in chunks}) > 10) == (step > 0)
    audits = collect_by_id(audit_conversations(formatted_df, TEMPLATE), "conv_id")
    assert (audits[1].n_turns, audits[1].loss_sha256, audits[2].loss_chars) == (
        300,
        sha256("".join(texts)),
        0,
    )


def test_handles_empty_input(spark, workspace):
    assert (
        format_conversations(make_turn_table(spark, []), TEMPLATE, workspace).collect()
        == []
    )
