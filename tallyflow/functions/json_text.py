"""Strict parsing of JSON whose fields may hold values of any type.

`from_json` ignores trailing content, and with a `string` schema it returns the same
result for `12` and `"12"`. This module represents each value as a *token*: its JSON text, except that
a string is unescaped and keeps only its opening quote. The first character identifies the type, and
JSON null maps to SQL null. All parsing uses Spark's built-in JSON parser.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_OBJECT_SCHEMA = MapType(StringType(), StringType())


def object_token(text: Column) -> Column:
    """Return the token if the text is exactly one valid JSON object, otherwise null."""
    # Wrap the text in an array ending in a random sentinel to detect input that closes the array early.
    sentinel = uuid.uuid4().hex
    wrapped = concat(
        lit("["),
        regexp_replace(text, _STRING_PATTERN, r'"\\"$1"'),
        lit(f',"{sentinel}"]'),
    )

    def unwrap_object(elements: Column) -> Column:
        first = get(elements, 0)
        return when(
            (size(elements) == 2)
            & (get(elements, 1) == sentinel)
            & first.startswith("{"),
            first,
        )

    return get(
        transform(
            array(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)),
            unwrap_object,
        ),
        0,
    )


def extract_fields(token: Column, *names: str) -> Column:
    """Extract an object's named fields as a struct of tokens. Duplicate keys use the last value."""
    return _parse(token, "{", _build_fields_schema(names, '"')).cast(
        _build_fields_schema(names)
    )


def extract_array_fields(token: Column, *names: str) -> Column:
    """Apply `extract_fields` to each array element. Return null for non-array tokens."""
    return _parse_array(token, _build_fields_schema(names, '"')).cast(
        ArrayType(_build_fields_schema(names))
    )


def members(token: Column) -> Column:
    """Return an object's fields as an array of `struct<name, token>`, or null for non-object tokens."""
    return _to_members(_parse(token, "{", _OBJECT_SCHEMA))


def extract_array_members(token: Column) -> Column:
    """Return the flattened `members` of all objects in an array, or null for non-array tokens."""
    return flatten(
        transform(array_compact(_parse_array(token, _OBJECT_SCHEMA)), _to_members)
    )


def _build_fields_schema(names: Sequence[str], prefix: str = "") -> StructType:
    return StructType([StructField(prefix + name, StringType()) for name in names])


def _to_members(fields: Column) -> Column:
    def to_member(entry: Column) -> Column:
        return struct(
            as_string(entry["key"]).alias("name"), entry["value"].alias("token")
        )

    return transform(map_entries(fields), to_member)


def _parse(token: Column, opening_char: str, schema: DataType) -> Column:
    return from_json(when(token.startswith(opening_char), token), schema)


def _parse_array(token: Column, schema: DataType) -> Column:
    # A single parse handles an array of objects but returns null for mixed arrays, which need per-element parsing.
    fallback = transform(
        _parse(token, "[", ArrayType(StringType())),
        lambda element: _parse(element, "{", schema),
    )
    return coalesce(_parse(token, "[", ArrayType(schema)), fallback)


def json_type(token: Column) -> Column:
    """Return the token's type: null, string, object, array, boolean, integer (no fraction or exponent) or number."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith('"'), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike(_INTEGER_PATTERN), "integer")
        .otherwise("number")
    )


def as_string(token: Column) -> Column:
    return when(token.startswith('"'), substr(token, lit(2)))


def as_integer(token: Column, data_type: str = "bigint") -> Column:
    return when(token.rlike(_INTEGER_PATTERN), token.try_cast(data_type))


def as_boolean(token: Column) -> Column:
    return when(token.isin("true", "false"), token == "true")
