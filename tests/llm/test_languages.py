import pytest
from pyspark.sql import functions as F

from chirplake.llm.languages import identify_languages, train_dictionaries
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents, prose

# Syllables for three synthetic test languages.
SYLLABLES = {
    "north": ("ska", "fjo", "rd", "vik", "hol", "men", "ør"),
    "south": ("lla", "ci", "ño", "que", "ra", "do", "mi"),
    "east": ("зна", "ко", "ще", "ни", "ва", "ть", "пре"),
}
EXAMPLES = [
    (seed, prose(seed, 80, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(20)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(
        make_documents(
            spark, [*EXAMPLES, (1, None, "none"), (2, "12", "none"), (3, "text", None)]
        )
    )


def test_identifies_language_of_unseen_text_ignoring_case_and_symbols(
    spark, dictionaries
):
    rows = [
        (seed, prose(seed, 25, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(100, 120)
    ]
    rows += [(None, text.upper().replace(" ", "!! 7 "), lang) for _, text, lang in rows]
    predictions = identify_languages(
        make_documents(spark, rows), dictionaries
    ).collect()
    assert len(predictions) == 120 and all(
        row.accepted_lang == row.lang and 0.5 <= row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text(spark, dictionaries):
    text = f"{prose(50, 5_000, SYLLABLES['north'])} {prose(51, 30_000, SYLLABLES['south'])}"
    assert (
        identify_languages(make_documents(spark, [text]), dictionaries)
        .first()
        .best_lang
        == "south"
    )


def test_rejects_low_margin_prediction_but_reports_best_lang(spark, dictionaries):
    identical_dictionaries = {
        "one": dictionaries["north"],
        "other": dictionaries["north"],
    }
    result = identify_languages(
        make_documents(spark, [prose(50, 40, SYLLABLES["north"])]),
        identical_dictionaries,
    ).first()
    assert (result.best_lang, result.accepted_lang, result.rejected, result.score) == (
        "one",
        "und",
        True,
        0,
    )
    assert (
        identify_languages(
            make_documents(spark, [prose(50, 200, "αβγδεζηθ")]), dictionaries
        )
        .first()
        .rejected
    )


def test_handles_edge_case_texts_duplicates_and_column_collisions(spark, dictionaries):
    docs = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (99, "12 ½ ## \u0301")] * 2
    ).withColumn("score", F.lit("mine"))
    rows_by_id = collect_by_id(identify_languages(docs, dictionaries).distinct())
    assert {doc_id for doc_id, row in rows_by_id.items() if row.best_lang == "und"} == {
        0,
        1,
        2,
        3,
        99,
    }
    assert all(0 <= row.score <= 1 for row in rows_by_id.values())


def test_dictionaries_are_bounded_and_independent_of_duplicates_and_partitioning(
    spark, dictionaries
):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert (
        train_dictionaries(
            make_documents(spark, EXAMPLES + EXAMPLES[:1] * 50, partitions=7)
        )
        == dictionaries
    )
    assert {
        len(content)
        for content in train_dictionaries(
            make_documents(spark, EXAMPLES), size=999
        ).values()
    } == {999}


def test_mislabelled_training_example_is_not_memorized(spark):
    text = prose(77, 80, SYLLABLES["north"])
    trained_dictionaries = train_dictionaries(
        make_documents(spark, [*EXAMPLES, (77, text, "south")])
    )
    assert (
        identify_languages(make_documents(spark, [text]), trained_dictionaries)
        .first()
        .best_lang
        == "north"
    )


def test_handles_empty_input(spark, dictionaries):
    assert train_dictionaries(make_documents(spark, [])) == {}
    assert (
        identify_languages(make_documents(spark, ["words"]), {}).first().best_lang
        == "und"
    )
    assert identify_languages(make_documents(spark, []), dictionaries).collect() == []
