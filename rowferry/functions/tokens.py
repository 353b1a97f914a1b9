"""Strict parsing of JSON objects into maps from field name to *token*.

Spark's JSON reader loses information needed for type conversion: it treats ``1`` and ``"1"`` the same, rounds
high-precision decimals through a double and ignores trailing text. To avoid this, a regular expression first
encodes every scalar as a string token that preserves its JSON type and exact source text:

    "abc"  ->  :abc          1.50  ->  1.50:          true  ->  true:

JSON nulls remain null, and arrays remain JSON text with tokenized elements.
"""

from __future__ import annotations

import base64
import datetime
import json
import math
from decimal import Decimal

from rowferry.errors import RequestError
from rowferry.functions.sql import literal

# Possessive quantifiers match a line of any length in a single pass without recursion.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR_PREFIX = rf'(?:[\s{{}}\[\],:]++|null|"{_STRING_BODY}"\s*+:)*+'
_NEXT_SCALAR = (
    rf'\G({_SCALAR_PREFIX})(?:"({_STRING_BODY})"|({_NUMBER}|true|false)(?!\s*+:))'
)
_TOKEN_REPLACEMENT = '$1"$3:$2"'
# By default, the JSON parser rejects strings longer than 20 million characters.
MAX_STRING_LENGTH = 2**31 - 1
_STRICT_JSON_OPTIONS = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '{MAX_STRING_LENGTH}')"

# Appended to the line as the second element of a wrapping array. Its value is not a valid token, so the input
# cannot forge it, and it is parsed as the second element only if the line contains exactly one JSON value.
_END_SENTINEL = ',{"":"end"}]'


def parse_object_fields(text: str) -> str:
    """Parse a JSON object into a ``map<string, string>`` of tokens, returning null for any other input."""
    tokenized = f"regexp_replace({text}, {literal(_NEXT_SCALAR)}, {literal(_TOKEN_REPLACEMENT)})"
    parsed = f"from_json(concat('[', {tokenized}, {literal(_END_SENTINEL)}), 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
    is_object = "size(parts) = 2 AND parts[0] IS NOT NULL AND parts[1][''] = 'end'"
    return f"transform(array({parsed}), parts -> IF({is_object}, {_deduplicate_fields('parts[0]')}, NULL))[0]"


def _deduplicate_fields(fields: str) -> str:
    names = f"map_keys({fields})"
    has_later_duplicate = (
        f"array_contains(slice({names}, place + 2, size({fields})), entry.key)"
    )
    deduplicated = f"map_from_entries(filter(map_entries({fields}), (entry, place) -> NOT {has_later_duplicate}))"
    return (
        f"IF(size(array_distinct({names})) = size({fields}), {fields}, {deduplicated})"
    )


def field(fields: str, name: str) -> str:
    """Return a field's token, or null if the field is missing or null."""
    return f"{fields}[{literal(name)}]"


def present_field_names(fields: str, names: str) -> str:
    """Filter the ``names`` array to keys present in ``fields``, including those with null values. Preserves order."""
    return f"IF({fields} IS NULL, NULL, filter({names}, name -> map_contains_key({fields}, name)))"


def is_string(token: str) -> str:
    return f"startswith({token}, ':')"


def string_text(token: str) -> str:
    """Extract the value of a JSON string token, returning null for any other token."""
    return f"IF({is_string(token)}, substring({token}, 2), NULL)"


def number_text(token: str) -> str:
    """Extract the source text of a JSON number token. Other tokens produce text that cannot be cast to a number."""
    return f"substring_index({token}, ':', 1)"


def array_elements(token: str) -> str:
    """Parse a JSON array into its element tokens, returning null for any other token."""
    return f"IF(startswith({token}, '['), from_json({token}, 'array<string>', {_STRICT_JSON_OPTIONS}), NULL)"


def nested_fields(token: str) -> str:
    """Parse a nested JSON object into a map of tokens, returning null for any other token."""
    parsed = f"from_json({token}, 'map<string,string>', {_STRICT_JSON_OPTIONS})"
    return f"IF(startswith({token}, '{{'), transform(array({parsed}), raw -> {_deduplicate_fields('raw')})[0], NULL)"


def to_token(value: object) -> str | None:
    """Encode a Python value as a token so that arguments and defaults are converted exactly like pushed values."""
    match value:
        case None:
            return None
        case str():
            return ":" + value
        case bool():
            return json.dumps(value) + ":"
        case float() if not math.isfinite(value):
            return ":" + json.dumps(value)
        case int() | float() | Decimal():
            return f"{value}:"
        case datetime.date():
            return ":" + value.isoformat()
        case bytes() | bytearray():
            return ":" + base64.b64encode(value).decode("ascii")
        case list() | tuple():
            return json.dumps([to_token(element) for element in value])
    raise RequestError(f"a {type(value).__name__} is not a column value")
