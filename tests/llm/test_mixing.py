import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chirplake.llm.frames import with_prefix_sums
from chirplake.llm.mixing import Mix, assign_cyclic_weights, mix_documents, plan_mix
from chirplake.workspace import Workspace
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, words

WEIGHTS = {
    "B": 3.0,
    "a": 1.0,
    "hot": 2.0,
    "wordless": 3.0,
    "\uff5e": 1.0,
    "\U0001f600": 2.0,
    None: 3.0,
}


def make_corpus():
    rng = random.Random(2)
    sources = ["hot"] * 9 + ["a"] * 6 + ["B", "\uff5e", "\U0001f600", None]
    rows = [
        (seed, prose(seed, rng.randrange(900)), None, rng.choice(sources))
        for seed in range(300)
    ]
    rows += [(None, text, None, "a") for text in EDGE_CASE_TEXTS]
    return [*rows, *[(1, prose(1, 400), None, "hot")] * 150, (2, "", None, "wordless")]


def cap_and_redistribute(sizes, weights, mix):
    """Compute per-source word targets, redistributing the excess until no source exceeds its epoch limit."""
    targets, uncapped = {}, set(weights)
    while uncapped:
        scale = (mix.ratio * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        over_limit = {
            source
            for source in uncapped
            if scale * weights[source] > mix.max_epochs * sizes[source]
        }
        if not over_limit:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: mix.max_epochs * sizes[source] for source in over_limit}
        uncapped -= over_limit
    return targets


def count_words_by_source(rows):
    word_counts = Counter()
    for _, text, _, source, *_ in rows:
        word_counts[source] += len(words(text))
    return word_counts


def make_weight_table(spark, weights=WEIGHTS):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_weights_cycle_by_code_point_with_null_last(spark, workspace):
    assert_rows(
        assign_cyclic_weights(
            make_documents(spark, make_corpus()), (3, 1, 2), workspace
        ),
        list(WEIGHTS.items()),
    )


@pytest.mark.parametrize("mix", [Mix(), Mix(ratio=0.3), Mix(ratio=4, max_epochs=3)])
def test_plan_meets_word_target_for_each_source(spark, workspace, mix):
    plan = plan_mix(
        make_documents(spark, make_corpus()), make_weight_table(spark), workspace, mix
    ).collect()
    sizes = count_words_by_source(make_corpus())
    assert len(plan) == len(make_corpus())
    for source, target in cap_and_redistribute(sizes, WEIGHTS, mix).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=0.5001
        )
        assert all(0 <= row.taken <= mix.max_epochs * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_plan_depends_on_seed_but_not_on_row_order_or_partitioning(
    spark, workspace, request
):
    def collect_plan(rows, num_partitions, mix=Mix()):
        plan = plan_mix(
            make_documents(spark, rows, num_partitions),
            make_weight_table(spark),
            workspace,
            mix,
        )
        return Counter(plan.select("doc_id", "size", "taken").collect())

    baseline = collect_plan(make_corpus(), 1)
    assert collect_plan(make_corpus(), 1, Mix(seed=1)) != baseline
    request.getfixturevalue("as_if_large")
    assert collect_plan(make_corpus()[::-1], 7) == baseline


def test_mixed_documents_match_planned_word_counts(spark, workspace):
    docs = make_documents(spark, make_corpus()).withColumns(
        {"epochs": F.lit("mine"), "size": F.lit("mine")}
    )
    mixed = mix_documents(docs, make_weight_table(spark), workspace)
    rows = mixed.collect()
    originals = {text or "" for _, text, _, _ in make_corpus()}
    assert mixed.columns == docs.columns and {
        (row.epochs, row.size) for row in rows
    } == {("mine", "mine")}
    for source, target in cap_and_redistribute(
        count_words_by_source(make_corpus()), WEIGHTS, Mix()
    ).items():
        assert count_words_by_source(rows)[source] == pytest.approx(target, abs=0.5001)
    truncated = [row.text for row in rows if row.text not in originals]
    assert len(truncated) <= len(WEIGHTS) and all(
        any(text.startswith(prefix) for text in originals) for prefix in truncated
    )


def test_truncates_duplicate_rows_exactly_and_excludes_unweighted_sources(
    spark, workspace
):
    docs = make_documents(
        spark, [(1, " a  b\nc d ", None, "s")] * 4 + [(2, "e f g h", None, "other")]
    )
    mixed = mix_documents(
        docs, make_weight_table(spark, {"s": 1.0}), workspace, Mix(ratio=0.55)
    )
    assert sorted(row.text for row in mixed.collect()) == [
        " a  b\nc",
        " a  b\nc d ",
        " a  b\nc d ",
    ]


def test_prefix_sums_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1_000).selectExpr(
        "id", "IF(id < 900, NULL, id div 10) AS kind", "2L AS size"
    )
    result = with_prefix_sums(
        df, ["id"], {"before": "size"}, Workspace(session, "test"), within="kind"
    )
    assert_rows(
        result.select("id", "before"),
        [(n, 2 * (n if n < 900 else n % 10)) for n in range(1_000)],
    )


def test_empty_input(spark, workspace):
    docs = make_documents(spark, [])
    assert (
        mix_documents(
            docs, assign_cyclic_weights(docs, (1,), workspace), workspace
        ).collect()
        == []
    )
