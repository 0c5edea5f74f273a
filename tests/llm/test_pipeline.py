import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    prose,
    words,
)
from tests.llm.test_packing import plain_ids


def write_input(spark, data_dir, rows):
    docs = make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_each_stage_transforms_rows_and_preserves_schema(spark, workspace):
    clean_texts = {seed: prose(seed, 200) for seed in range(12)}
    rows = [
        (seed, f"Accept cookies\n{text}", "xx", "ab"[seed % 2])
        for seed, text in clean_texts.items()
    ]
    rows += [
        rows[0],
        (20, replace_words(clean_texts[1], 1, 2), None, "a"),
        (21, clean_texts[2], None, None),
    ]
    rows += [(None, text, None, None) for text in EDGE_CASE_TEXTS]
    extra_cols = {
        name: F.lit("mine")
        for name in (
            "kept",
            "n_words",
            "n_lines",
            "document",
            "size",
            "_position",
            "a.b",
        )
    }
    docs = (
        make_documents(spark, rows)
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumns(extra_cols)
    )

    stage_outputs, schema = [], docs.schema
    for _, stage in corpus_pipeline.STAGES:
        assert docs.schema.simpleString() == schema.simpleString()
        docs = workspace.store(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
    filtered, line_deduped, near_deduped, mixed, chunks = stage_outputs

    assert sorted(row.doc_id for row in filtered) == [0, *range(12), 20, 21]
    assert len(line_deduped) == len(filtered) and {
        row.doc_id for row in line_deduped if "cookies" in row.text
    } == {0}
    assert sorted((row.doc_id, row.text) for row in near_deduped) == list(
        (clean_texts | {0: rows[0][1]}).items()
    )
    assert [
        sum(len(words(row.text)) for row in mixed if row.source == source)
        for source in "ab"
    ] == [2404, 1199]
    assert all(
        row.n_chars == len(row.text) and set(row[-len(extra_cols) :]) == {"mine"}
        for row in mixed
    )
    packed_ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4")
    assert sorted(packed_ids) == sorted(
        token for row in mixed for token in [*plain_ids(row.text), 2]
    )


def test_line_dedup_keeps_one_copy_of_heavily_duplicated_text(spark):
    text = "\n".join(prose(seed, 20) for seed in range(5))
    deduped = corpus_pipeline.drop_shared_lines(
        spark, make_documents(spark, [text] * 30), ""
    )
    assert sorted((row.doc_id, row.text) for row in deduped.collect()) == list(
        enumerate([text] + [""] * 29)
    )


@pytest.mark.parametrize(
    ("name", "count"), [("line_dedup", 18), ("near_dedup", 9), ("packing", None)]
)
def test_downstream_stages_handle_edge_case_rows(spark, name, count):
    docs = make_documents(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert (
        result.count() == count if count else result.filter("start = 0").count() == 18
    )


@pytest.mark.parametrize("rows", [[], [(1, prose(1, 100), "xx", None)]])
def test_runs_end_to_end_from_input_directory(spark, tmp_path, rows):
    chunks = corpus_pipeline.run(spark, write_input(spark, tmp_path, rows))
    assert chunks.filter("start = 0").count() == 2 * len(rows)
