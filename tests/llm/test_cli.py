"""The corpus commands. All documents, pages, chat turns and damage here are made up for the tests."""

import pytest

from chirplake.llm import chat
from chirplake.llm.cli import main
from chirplake.llm.queries import TOKENIZER_FILENAME
from chirplake.llm.tokens import get_tokenizer_path
from tests.compare import assert_rows
from tests.llm.corpus import collect_by_id, make_documents, prose, words
from tests.llm.test_packing import plain_ids

TEXTS = [
    f"Menu\n{prose(0, 99)}",
    f"Menu\n{prose(0, 99)}",
    f"Menu\n{prose(2, 99)}",
    None,
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus") / "documents"
    make_documents(
        spark, [(n, text, "xx", "ab"[n // 2]) for n, text in enumerate(TEXTS)]
    ).write.parquet(str(path))
    return path


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, source, *options):
        main([command, str(source), str(tmp_path / "result"), *map(str, options)])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


def test_duplicates_have_same_fingerprint(run, source):
    rows_by_id = collect_by_id(run("fingerprint", source))
    assert (
        rows_by_id[0].fingerprint
        == rows_by_id[1].fingerprint
        != rows_by_id[2].fingerprint
    )


def test_tag_toxicity_scores_unlabelled_documents(spark, run, source, tmp_path):
    spark.sql("SELECT 0L AS doc_id, 0 AS toxic").write.parquet(str(tmp_path / "labels"))
    assert run("tag-toxicity", source, "--labels", tmp_path / "labels").filter(
        "score < 0.5"
    ).count() == len(TEXTS)


def test_tag_language_trains_on_source_documents(run, source):
    assert_rows(
        run("tag-language", source).select("best_lang"), [("xx",)] * 3 + [("und",)]
    )


@pytest.mark.parametrize(
    ("command", "kept"), [("drop-repetitive", {0, 1, 2}), ("drop-copies", {0, 2, 3})]
)
def test_filters_leave_retained_rows_unchanged(run, source, command, kept):
    assert_rows(
        run(command, source).select("doc_id", "text"), [(n, TEXTS[n]) for n in kept]
    )


def test_drop_lines_keeps_first_occurrence(run, source):
    result_df = run("drop-lines", source, "--min-documents", 3).select("doc_id", "text")
    assert_rows(
        result_df, list(enumerate([TEXTS[0], prose(0, 99), prose(2, 99), None]))
    )


def test_mix_samples_sources_by_weight(run, source):
    mixed_rows = run(
        "mix", source, "--weight", "a=1", "--weight", "b=2", "--ratio", 1
    ).collect()
    assert [
        sum(len(words(row.text)) for row in mixed_rows if row.source == name)
        for name in "ab"
    ] == [100, 200]


def test_pack_preserves_token_count(run, source):
    sequences = run(
        "pack",
        source,
        "--tokenizer",
        get_tokenizer_path(TOKENIZER_FILENAME),
        "--end-id",
        2,
    ).collect()
    assert sum(len(row.ids) // 4 for row in sequences) == sum(
        len(plain_ids(text or "")) + 1 for text in TEXTS
    )


def test_format_chats_round_trips_turns(spark, run, tmp_path):
    expected_turns = [("user", "Hi </turn>"), ("assistant", "Hello")]
    ranks_path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    turns = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(expected_turns)],
        ["conv_id", "turn", "role", "text"],
    )
    turns.write.parquet(str(tmp_path / "turns"))
    (row,) = run("format-chats", tmp_path / "turns", "--ranks", ranks_path).collect()
    assert chat.Template(ranks_path).read_turns(row.ids) == expected_turns


def test_salvage_recovers_records_after_corrupt_bytes(spark, run, tmp_path):
    spark.sql("SELECT 1L AS page_id, 'u' AS url, 'page' AS html").write.parquet(
        str(tmp_path / "pages")
    )
    main(["archive", str(tmp_path / "pages"), str(tmp_path / "crawl")])
    (archive,) = (tmp_path / "crawl").glob("*.warc.gz")
    (tmp_path / "damaged.warc.gz").write_bytes(b"junk" + archive.read_bytes())
    entries = run("salvage", tmp_path / "damaged.warc.gz").select(
        "offset", "damage", "payload"
    )
    assert_rows(entries, [(0, "no version line", None), (4, None, b"page")])


def test_rejects_existing_target(source):
    with pytest.raises(SystemExit):
        main(["fingerprint", str(source), str(source)])
