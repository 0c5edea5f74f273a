"""Test the operators on the supplied corpus using their production settings."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from chirplake.llm import queries
from tests.compare import assert_rows

SQL_BY_QUERY = {
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.repetition_coverage: queries.BASE_REPETITION_SQL,
    queries.deduplicated_lines: queries.DEDUPLICATED_LINES_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
}


def check(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query])
        assert_rows(
            query(spark, data_dir).select(*expected.columns), expected.fetchall()
        )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, supplied, query):
    check(spark, supplied, query)


@pytest.mark.parametrize(
    "query",
    [queries.archived_pages, queries.deduplicated_lines, queries.near_duplicate_groups],
)
def test_query_recovers_from_lost_shuffle_output(failing_session, supplied, query):
    check(failing_session, supplied, query)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    labelled = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02


def test_language_identification_accuracy_on_held_out_documents(spark, supplied):
    predictions = queries.document_languages(spark, supplied).join(
        queries.read_table(spark, supplied), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.95
    )


def test_packing_efficiency_exceeds_99_percent(spark, supplied):
    chunks = queries.packed_sequences(spark, supplied)
    sequences = chunks.groupBy("sequence_id", "tier").agg(F.sum("length").alias("used"))
    assert (
        sequences.selectExpr("sum(used) / sum(IF(used = tier, tier, 4096))").first()[0]
        > 0.99
    )


def test_source_mix_meets_target_ratio_despite_lost_shuffle_output(
    failing_session, supplied
):
    ratio = (
        queries.source_mix(failing_session, supplied)
        .selectExpr("sum(taken) / sum(size)")
        .first()[0]
    )
    assert ratio == pytest.approx(1.5, abs=1e-4)
