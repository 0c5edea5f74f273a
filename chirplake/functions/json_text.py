"""JSON validation and conversion using only built-in Spark expressions.

Spark's parsers stop after the first value and ignore trailing content. To detect this, a marker derived from the
input's hash is appended: it is parsed at the expected position only if the input is exactly one JSON value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from chirplake.schemas import STRING, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_WHITESPACE_PATTERN = r"[ \t\r\n]*"

# JSON values treated as empty: null, false, zero, and the empty string, array and object.
_EMPTY_VALUE_PATTERN = rf'\A{_WHITESPACE_PATTERN}(null|false|-?0(\.0+)?([eE][+-]?\d+)?|""|\[{_WHITESPACE_PATTERN}\]|\{{{_WHITESPACE_PATTERN}\}}){_WHITESPACE_PATTERN}\z'
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object."""
    json_array = F.concat(
        F.lit("["), text, F.lit(",{"), _marker_member(text), F.lit("}]")
    )
    parsed_marker = F.get(
        F.from_json(json_array, "array<struct<_marker string>>", _STRICT_JSON_OPTIONS),
        1,
    )["_marker"]
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}\{{") & parsed_marker.eqNullSafe(
        _marker(text)
    )


def is_json_value(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON value of any type."""
    json_array = F.concat(F.lit("["), text, F.lit(',"'), _marker(text), F.lit('"]'))
    return F.get(
        F.from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(_marker(text))


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the `schema` fields from `text` for use with `cast_field_sql`; return null unless `is_json_object`.

    Appending the marker as the last member lets a single parse validate and read well-formed input. Parse errors
    do not distinguish bad syntax from a type mismatch, so the few rows with errors are validated and read separately.
    """
    parse_schema = struct(to_string_schema(schema), _marker=STRING, _error=STRING)
    without_closing_brace = F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - 1
    ).cast("string")
    with_marker = F.when(
        text.endswith("}"),
        F.concat(without_closing_brace, F.lit(","), _marker_member(text), F.lit("}")),
    )

    def validate_or_reparse(parsed: Column) -> Column:
        is_valid = parsed["_error"].isNull() & (parsed["_marker"] == _marker(text))
        return F.when(is_valid, parsed).when(
            is_json_object(text), F.from_json(text, parse_schema)
        )

    return F.transform(
        F.array(F.from_json(with_marker, parse_schema, _STRICT_JSON_OPTIONS)),
        validate_or_reparse,
    )[0]


def rejection_reason(text: Column, is_object: Column) -> Column:
    """Return 'empty', 'malformed' or 'not_object', or null if `is_object` is true and `text` has any members."""
    return (
        F.when(text.isNull() | (text == "") | text.rlike(_EMPTY_VALUE_PATTERN), "empty")
        .when(is_object, None)
        .when(is_json_value(text), "not_object")
        .otherwise("malformed")
    )


def to_string_schema(data_type: DataType) -> DataType:
    """Recursively replace scalar types with strings, which accept any JSON type. Arrays are left unchanged."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    return data_type if isinstance(data_type, ArrayType) else STRING


def cast_field_sql(
    json_column: str, parsed_column: str, path: str, data_type: DataType
) -> str:
    """Build SQL that casts the field at `path` to `data_type`, yielding null for incompatible values.

    `json_column` names the raw JSON column and `parsed_column` the struct parsed from it using `to_string_schema`.
    Quoted numbers and booleans are coerced, and numbers can be cast to strings. Other strings are not valid
    numbers or booleans, and arrays and objects are not valid strings.
    """
    value = f"{parsed_column}.{path}"
    match data_type:
        case StructType():
            fields = (
                f"'{f.name}', {cast_field_sql(json_column, parsed_column, f'{path}.{f.name}', f.dataType)}"
                for f in data_type
            )
            return f"IF({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
        case ArrayType():
            return value
        case StringType():
            # The raw JSON is needed to distinguish an array or object from a string that looks like one.
            json_type = f"schema_of_variant(variant_get(try_parse_json({json_column}), '$.{path}'))"
            starts_with_bracket = (
                f"startswith({value}, '[') OR startswith({value}, '{{')"
            )
            return f"IF({starts_with_bracket}, IF({json_type} <> 'STRING', NULL, {value}), {value})"
        case BooleanType():
            return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case DoubleType():
            number = f"try_cast({value} AS double)"
            return f"IF({value} RLIKE '{_NUMBER_PATTERN}' AND abs({number}) < double('Infinity'), {number}, NULL)"
        case _:
            integer_text = f"IF(contains({value}, '.'), regexp_replace({value}, '[.]0+$', ''), {value})"
            return f"try_cast({integer_text} AS {data_type.simpleString()})"


def parse_tagged_members(text: Column) -> Column:
    """Parse a well-formed object's top-level members into (key, value) pairs, preserving order and duplicates.

    All strings, including keys, are prefixed with 's' before parsing. A value's first character then identifies
    its JSON type, which would otherwise be lost when the quotes are stripped.
    """
    return F.map_entries(
        F.from_json(
            F.regexp_replace(text, _STRING_LITERAL_PATTERN, '"s$1"'),
            "map<string, string>",
        )
    )


def get_member_name(member: Column) -> Column:
    """Return the name of a member from `parse_tagged_members`."""
    return F.substr(member["key"], F.lit(2))


def get_member_type(member: Column) -> Column:
    """Return the JSON type of a member from `parse_tagged_members`."""
    first_char = F.left(member["value"], F.lit(1))
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def to_json_object(
    required_columns: Sequence[str], optional_columns: Sequence[str]
) -> Column:
    """Serialise columns as a JSON object, omitting nulls only for `optional_columns` (strings or structs)."""
    json_options = {"ignoreNullFields": "false"}

    def serialise_member(name: str) -> Column:
        value = F.btrim(F.to_json(F.array(name), json_options), F.lit("[]"))
        return F.when(F.col(name).isNotNull(), F.concat(F.lit(f'"{name}":'), value))

    required_json = F.ltrim(
        F.to_json(F.struct(*required_columns), json_options), F.lit("{")
    )
    return F.concat(
        F.lit("{"),
        F.concat_ws(",", *map(serialise_member, optional_columns), required_json),
    )


def to_single_line(text: Column) -> Column:
    """Replace line breaks with spaces. This is safe for well-formed JSON, where they only occur between tokens."""
    single_line = F.replace(
        F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    return F.when(text.contains("\n") | text.contains("\r"), single_line).otherwise(
        text
    )


def _marker(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _marker_member(text: Column) -> Column:
    return F.concat(F.lit('"_marker":"'), _marker(text), F.lit('"'))
