"""Translate PostgreSQL-dialect predicates to Spark SQL. Parsing is left to Spark."""

from __future__ import annotations

import re
from dataclasses import dataclass

from rowferry.errors import RequestError
from rowferry.functions.sql import literal, quote_identifier

_QUOTED = re.compile(r"""'(?:[^']|'')*'|"(?:[^"]|"")*\"""")
_PLACEHOLDER = re.compile(r"`[^`]*`|@(\d+)@")

# PostgreSQL-to-Spark rewrite rules, applied while string literals are masked by @index@ placeholders.
_DIALECT_REWRITES = (
    (r"!~\*", " NOT RLIKE '(?i)' || "),
    (r"~\*", " RLIKE '(?i)' || "),
    (r"!~", " NOT RLIKE "),
    (r"~", " RLIKE "),
    (r"(-?[\w.@`]+)\s*=\s*ANY\s*\(\s*([\w.`]+)\s*\)", r"array_contains(\2, \1)"),
    (r"=\s*ANY\s*(?=\(\s*SELECT\b)", " IN "),
    (r"\bTIME\s+(@\d+@)", r"rpad(\1, greatest(8, length(\1)), ':00')"),
    (r"\bTIMESTAMP\b", "TIMESTAMP_NTZ"),
    (r"(::|\bAS\s+)(?:text|varchar)\b(?!\s*\()", r"\1string"),
)

# Spark syntax that allows access outside the database: Java calls, dynamic identifiers, file queries and variables.
_UNSAFE_SQL = re.compile(
    r"\b(?:(?:try_)?reflect|java_method|identifier|transform)\b|\.\s*`|\$\{|/\*|--|;",
    re.IGNORECASE,
)
_TRAILING_ORDER = re.compile(r"\bORDER\s+BY\s+([^()]+)\Z", re.IGNORECASE)
_SORT_ITEM = re.compile(
    r"\s*`?(\w+)`?(?:\s+(ASC|DESC))?(?:\s+NULLS\s+(FIRST|LAST))?\s*", re.IGNORECASE
)


@dataclass(frozen=True)
class SortKey:
    column: str
    descending: bool
    nulls_first: bool


def translate_where(where: str) -> tuple[str, tuple[SortKey, ...]]:
    """Translate a user-supplied WHERE clause into a Spark predicate and the sort keys of any trailing ORDER BY."""
    string_literals: list[str] = []

    def replace_quoted(match: re.Match[str]) -> str:
        quote_char, body = match[0][0], match[0][1:-1]
        if quote_char == '"':
            return quote_identifier(body.replace('""', '"'))
        string_literals.append(body.replace("''", "'"))
        return f"@{len(string_literals) - 1}@"

    def restore_literal(match: re.Match[str]) -> str:
        return literal(string_literals[int(match[1])]) if match[1] else match[0]

    if re.search(r"""[@`'"\\]""", _QUOTED.sub("", where)):
        raise RequestError("the condition has a stray quote or sign")
    text = _QUOTED.sub(replace_quoted, where)
    if unsafe_match := _UNSAFE_SQL.search(text):
        raise RequestError(f"{unsafe_match[0]!r} is not allowed in a condition")
    sort_keys = ()
    if order_match := _TRAILING_ORDER.search(text):
        text = text[: order_match.start()]
        sort_keys = tuple(map(_parse_sort_key, order_match[1].split(",")))
    for pattern, replacement in _DIALECT_REWRITES:
        text = re.sub(pattern, replacement, text, flags=re.IGNORECASE)
    return _PLACEHOLDER.sub(restore_literal, text), sort_keys


def _parse_sort_key(item: str) -> SortKey:
    if not (match := _SORT_ITEM.fullmatch(item)):
        raise RequestError("only columns can be ordered by")
    descending = (match[2] or "").upper() == "DESC"
    # By default, PostgreSQL sorts null as the largest value, whereas Spark sorts it as the smallest.
    return SortKey(
        match[1], descending, match[3].upper() == "FIRST" if match[3] else descending
    )
