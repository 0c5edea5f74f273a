"""JSON handling against Python's parser. The broken documents are made up for the tests."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chirplake import schemas
from chirplake.functions import json_text
from chirplake.operators import decoding, messages
from tests.builders import from_noon, make_document, make_dataframe, make_message
from tests.compare import assert_rows, physical_plan, rows

JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.text(max_size=5)
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=3), inner),
    max_leaves=6,
)
TWEETS = st.dictionaries(
    st.sampled_from(
        ["tweet_id", "created_at", "user", "hashtags", "_marker", "_error"]
    ),
    JSON_VALUES,
)
JSON_EDGE_CASES = [
    *(
        "",
        " ",
        "\n",
        "nul",
        "NaN",
        "Infinity",
        "01",
        "-0.0e3",
        " { } ",
        "[\n]",
        '"',
        "'a'",
        "{'a':1}",
        "{a:1}",
    ),
    *(
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1},{"a":1}',
        '{"a":1,}',
        '{"a":1}]',
        '{"a":1}]}',
        "1,2",
    ),
    *(
        '{"a":NaN}',
        '{"a":"\n"}',
        '{"a":"\\x"}',
        '{"a":1 /* */}',
        '\ufeff{"a":1}',
        '[{"tweet_id":"t"}]',
        "1]",
    ),
    *(
        '{"user":"bo"} x',
        '{"hashtags":"#a"}]',
        '{"user":"bo","a":}',
        ' \t{"user":[1]}\r\n',
        '{"a":1}],"b":[{}',
    ),
    *(
        "}",
        '{"a":1} x}',
        '{"a":{"b":1}',
        '{"a":"}',
        '{"a":"\\}',
        '{"a":}',
        '{"a"}',
        '[{"a":1}',
        '{"a":"é"}',
    ),
]


def get_expected_rejection_reason(text):
    def reject_constant(constant):
        raise ValueError(constant)

    if not text:
        return "empty"
    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    return "empty" if not value else None if isinstance(value, dict) else "not_object"


def assert_classified_like_python(spark, texts):
    messages_df = make_dataframe(
        spark,
        [make_message(offset, text) for offset, text in enumerate(texts)],
        schemas.MESSAGE,
    )
    actual = rows(
        messages.classify_messages(messages_df, schemas.TWEET).select(
            "msg_value", "reason"
        )
    )
    assert actual == [(text, get_expected_rejection_reason(text)) for text in texts]


def create_documents_df(spark, *bodies):
    return make_dataframe(
        spark,
        [
            make_document(f"k{n}", body, from_noon(hours=n))
            for n, body in enumerate(bodies)
        ],
        schemas.DOCUMENT,
    )


def test_edge_case_classification_matches_python_parser(spark):
    assert_classified_like_python(spark, [None, *JSON_EDGE_CASES])


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(JSON_VALUES | TWEETS, min_size=5, max_size=10),
    indent=st.sampled_from([None, 1]),
)
def test_json_value_and_fragment_classification_matches_python_parser(
    spark, values, indent
):
    texts = [json.dumps(value, indent=indent) for value in values]
    fragments = [
        part
        for text in texts
        for pos in range(len(text))
        for part in (text[:pos], text[pos:])
    ]
    assert_classified_like_python(
        spark,
        [
            *fragments,
            *(text + suffix for text in texts for suffix in (text, "]", ",1")),
        ],
    )


def test_fields_are_cast_or_set_to_null_without_affecting_other_fields(spark):
    cases = [
        ("like_count", "12", 12),
        ("like_count", 12.0, 12),
        ("like_count", "many", None),
        ("like_count", 2**63, None),
        ("engagement_score", 2**31, None),
        ("sentiment_score", "-0.5", -0.5),
        ("sentiment_score", 1, 1.0),
        ("sentiment_score", "NaN", None),
        ("has_url", "true", True),
        ("has_url", "yes", None),
        ("has_url", 1, None),
        ("region", 17, "17"),
        ("region", {"name": "north"}, None),
        ("region", ["north"], None),
        ("region", '["north"]', '["north"]'),
        ("hashtags", "#a", None),
        ("hashtags", ["#a", None, "#a"], ["#a", None, "#a"]),
        ("user", "bo", None),
        ("user", [{"user_id": "u"}], None),
    ]
    bodies = [
        {"tweet_id": "before", field: raw_value, "unknown": [1], "text": "after"}
        for field, raw_value, _ in cases
    ]
    decoded_rows = decoding.decode(create_documents_df(spark, *bodies)).collect()
    assert [row[field] for row, (field, _, _) in zip(decoded_rows, cases)] == [
        expected for _, _, expected in cases
    ]
    assert {
        (row.corrupt, row.tweet_id, row.text, row.quoted_user) for row in decoded_rows
    } == {(False, "before", "after", None)}


def test_corrupt_document_decodes_to_null_fields(spark):
    decoded_df = decoding.decode(
        create_documents_df(
            spark, '{"tweet_id":"t","text":"cut', '{"tweet_id":"t"} trailing', ""
        )
    )
    assert rows(decoded_df.select("corrupt", "tweet_id")) == [(True, None)] * 3


def test_filters_on_decoded_fields_do_not_reparse_json(spark):
    decoded_df = decoding.decode(create_documents_df(spark, {"tweet_id": "t"}))
    filtered_df = decoded_df.filter(
        "tweet_id IS NOT NULL AND text IS NOT NULL AND NOT corrupt"
    )
    assert physical_plan(filtered_df).count("from_json") == physical_plan(
        decoded_df
    ).count("from_json")


def test_field_profiling_uses_last_value_of_duplicate_key(spark):
    bodies = [
        '{"text":1,"text":"7","a\\"b":{"text":null}}',
        '{"text":"true","poll":[],"poll":false}',
        "[1]",
    ]
    expected = [
        ("text", "string", 2, from_noon(), from_noon(hours=1), True),
        ('a"b', "object", 1, from_noon(), from_noon(), False),
        ("poll", "boolean", 1, from_noon(hours=1), from_noon(hours=1), False),
    ]
    assert_rows(
        decoding.profile_json_fields(create_documents_df(spark, *bodies)), expected
    )


def test_to_single_line_preserves_json_value(spark):
    value = {"text": "two\r\nlines", "user": {"user_id": None}}
    multiline_json = json.dumps(value, indent="\t").replace("\n", "\r\n")
    [(line,)] = rows(
        create_documents_df(spark, multiline_json).select(
            json_text.to_single_line(F.col("body"))
        )
    )
    assert line.splitlines() == [line] and json.loads(line) == value
