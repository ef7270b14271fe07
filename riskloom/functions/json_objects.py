"""Strict parsing of JSON objects whose schema is not known in advance.

Parsing JSON as a map of strings loses the distinction between ``true`` and ``"true"``, and Spark ignores trailing
content after the first value. To work around this, a marker is inserted after each string's opening quote, and the
input is wrapped in an array that ends with an unmarked sentinel. The parser reaches the sentinel only if the input
is exactly one value.

A *token* is a value in this encoding: null for JSON null, the marker followed by the unescaped text for a string,
and the JSON text for any other value.

The JVM parser rejects numbers with over 1,000 digits, nesting over 1,000 levels deep and very long strings. The few
long inputs it rejects fall back to a Python parser, which has no such limits.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    size,
    substr,
    substring,
    to_json,
    when,
)

from riskloom.functions.text import parse_decimal

STRING_MARKER = "'"

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_ENVELOPE_SCHEMA = "items array<map<string,string>>, malformed string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

_MAX_SAFE_JSON_LENGTH = 1_000
_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+(?:(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")"""
    r"|(?P<plain>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)|(?P<sign>[{}\[\]:,]))"
)


def parse_envelope(text: Column) -> Column:
    """Parse ``text`` into an envelope struct. Select it as its own column before passing it to :func:`members`."""
    marked_json = regexp_replace(text, _STRING_PATTERN, f'"{STRING_MARKER}$1')
    return from_json(
        concat(lit('{"items":['), marked_json, lit(',{"end":0}]}')),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )


def members(envelope: Column, text: Column) -> Column:
    """Return the object's entries (marked ``key``, token ``value``) in order, including duplicate keys.

    Return null unless the input is a valid, non-empty JSON object.
    """
    payload = get(envelope["items"], 0)
    sentinel = get(envelope["items"], 1)
    is_valid = (
        envelope["malformed"].isNull()
        & map_contains_key(sentinel, "end")
        & (size(payload) > 0)
    )
    fallback_text = when(
        envelope["malformed"].isNotNull() & (length(text) > _MAX_SAFE_JSON_LENGTH), text
    )

    @arrow_udf("array<struct<key:string,value:string>>")
    def parse_members_udf(texts: pa.Array) -> pa.Array:
        entries_type = pa.list_(pa.struct({"key": pa.string(), "value": pa.string()}))
        return pa.array(
            [
                text and parse_members(text)
                for text in texts.to_numpy(zero_copy_only=False)
            ],
            entries_type,
        )

    return when(is_valid, map_entries(payload)).otherwise(
        parse_members_udf(fallback_text)
    )


def parse_members(text: str) -> list[tuple[str, str | None]] | None:
    """Parse one JSON string into the same entries as :func:`members`, without recursion or numeric conversion."""
    entries = []
    bracket_stack = []
    expected = {"{"}
    position = 0
    while lexeme := _TOKEN_PATTERN.match(text, position):
        kind = lexeme["sign"] or lexeme.lastgroup
        start = lexeme.start(lexeme.lastgroup)
        position = lexeme.end()
        kind = "key" if kind == "string" and "key" in expected else kind
        if kind not in expected:
            return None
        if len(bracket_stack) == 1 and kind == "key":
            key = lexeme["string"]
        elif len(bracket_stack) == 1 and kind == ":":
            value_start = position
        elif len(bracket_stack) == 1 and "," in expected:
            entries.append(
                (
                    _normalize_null_token(key),
                    _normalize_null_token(text[value_start:start].strip()),
                )
            )
        if kind in ("{", "["):
            bracket_stack.append("}" if kind == "{" else "]")
        elif kind in ("}", "]") and bracket_stack.pop() and not bracket_stack:
            return None if text[position:].strip(" \t\n\r") else entries or None
        value_kinds = {"string", "plain", "{", "["}
        item_kinds = {"key"} if bracket_stack[-1] == "}" else value_kinds
        transitions = {
            "{": {*item_kinds, "}"},
            "[": {*item_kinds, "]"},
            ",": item_kinds,
            "key": {":"},
            ":": value_kinds,
        }
        expected = transitions.get(kind, {",", bracket_stack[-1]})
    return None


def _normalize_null_token(value: str) -> str | None:
    if value.startswith('"'):
        return STRING_MARKER + json.loads(value).encode(errors="replace").decode()
    return None if value == "null" else value


def token_text(token: Column) -> Column:
    """Strip the marker from a string token. Other tokens are returned unchanged."""
    return when(token.startswith(STRING_MARKER), substr(token, lit(2))).otherwise(token)


def token_number(token: Column) -> Column:
    """Convert a number, quoted number or boolean (1 or 0) to a double. Return null for other tokens or on overflow."""
    return coalesce(
        parse_decimal(token_text(token)),
        when(token == "true", 1.0).when(token == "false", 0.0),
    )


def is_nested(token: Column) -> Column:
    return token.startswith("{") | token.startswith("[")


def token_json(token: Column) -> Column:
    """Serialize a token back to JSON text."""
    array_json = to_json(array(token_text(token)))
    quoted = substring(array_json, 2, length(array_json) - 2)
    return when(token.startswith(STRING_MARKER), quoted).otherwise(
        coalesce(token, lit("null"))
    )


def build_json_object(values: Mapping[str, Column]) -> Column:
    """Build a JSON object string from numbers or already serialized JSON, which ``to_json`` would quote."""
    keys = [
        lit(f"{',' if index else '{'}{json.dumps(key)}:")
        for index, key in enumerate(values)
    ]
    parts = [
        part
        for key, value in zip(keys, values.values())
        for part in (key, value.cast("string"))
    ]
    return concat(*parts, lit("}"))
