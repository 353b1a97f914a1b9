"""Parse pushed lines, convert them to their table's types and record the first validation error, if any.

Input rows have ``line_text`` plus ``table_name``, ``push_mode`` and ``key_override`` from the push request.
All transformations are row-level, so they also work on streaming DataFrames.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from rowferry.functions.convert import convert_token
from rowferry.functions.sql import (
    case_when,
    key_from_expressions,
    literal,
    names_where,
    quote_identifier,
    string_array,
    struct_of,
)
from rowferry.functions.tokens import field, parse_object_fields, present_field_names
from rowferry.model import Catalog, ColumnSpec, TableSpec
from rowferry.operators.frames import with_staged_columns, with_expensive_columns

MODES = ("insert", "update", "delete", "truncate", "upsert")
LINE_ID = ["push_id", "line_no"]
_PARSE_EXPRS = {"fields": parse_object_fields("line_text")}


def mode_in(*modes: str) -> str:
    return f"push_mode IN ({', '.join(map(literal, modes))})"


def is_supported_request(
    tables: Iterable[TableSpec], modes: Iterable[str] = MODES
) -> str:
    """Build a predicate that checks a request's table and mode for an exact match. Never evaluates to null."""
    is_known_table = (
        f"array_contains({string_array(table.name for table in tables)}, table_name)"
    )
    return f"(({is_known_table} AND {mode_in(*modes)}) IS TRUE)"


def with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``fields``, a map of field name to JSON token; null unless the line is exactly one JSON object."""
    return with_expensive_columns(lines_df, **_PARSE_EXPRS)


def with_typed_data(df: DataFrame, table: TableSpec) -> DataFrame:
    """Convert ``fields`` to the table's column types.

    Adds ``data``, a struct of the converted values, and two arrays of column names in table order:
    ``supplied`` (present in the line, even if null) and ``bad_values`` (failed conversion).
    """
    return with_staged_columns(
        df,
        [_conversion_exprs(table), _bad_value_exprs(table)],
        keep=["data", "supplied", "bad_values"],
    )


def convert_lines(lines_df: DataFrame, table: TableSpec) -> DataFrame:
    """Parse, convert and validate one table's lines, adding ``data``, ``supplied``, ``match_on`` and ``fault``."""
    stages = [
        _PARSE_EXPRS,
        _conversion_exprs(table),
        _bad_value_exprs(table) | _match_column_exprs([table]),
        _first_fault_exprs([table]),
    ]
    return with_staged_columns(
        lines_df, stages, keep=["data", "supplied", "match_on", "fault"]
    )


def validate_lines(lines_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate lines for all tables in a single pass, adding ``fields``, ``match_on`` and ``fault``."""
    tables = catalog.tables
    conversion_failed = case_by_column(
        catalog,
        "name",
        lambda column: f"{convert_token('token', column.data_type)} IS NULL",
    )
    validation_exprs = {
        "supplied": present_field_names(
            "fields", case_by_table(tables, lambda table: table.names)
        ),
        "bad_values": f"map_keys(map_filter(fields, (name, token) -> token IS NOT NULL AND {conversion_failed}))",
    }
    stages = [
        _PARSE_EXPRS,
        validation_exprs,
        _match_column_exprs(tables),
        _first_fault_exprs(tables),
    ]
    return with_staged_columns(lines_df, stages, keep=["fields", "match_on", "fault"])


def line_key_expr(table: TableSpec, key_columns: Iterable[str]) -> str:
    """Build a key from ``key_columns`` for a ``validate_lines`` row; null if the line targets another table."""
    key = key_from_expressions(
        [
            convert_token(field("fields", name), table.types[name])
            for name in key_columns
        ]
    )
    return f"IF(table_name = {literal(table.name)}, {key}, NULL)"


def case_by_table(
    tables: Iterable[TableSpec], get_names: Callable[[TableSpec], Iterable[str]]
) -> str:
    """Build a CASE expression that returns an array of names based on the row's ``table_name``."""
    return case_when(
        "table_name", {table.name: string_array(get_names(table)) for table in tables}
    )


def case_by_column(
    catalog: Catalog, name_expr: str, build_expr: Callable[[ColumnSpec], str | None]
) -> str:
    """Build a CASE expression on ``table_name`` and the column name in ``name_expr``; null if no branch matches.

    Columns with the same expression share a branch, so the branch count scales with types, not catalog size.
    """
    branches: dict[str, list[str]] = defaultdict(list)
    for table in catalog.tables:
        for column in table.columns:
            if (expr := build_expr(column)) is not None:
                branches[expr].append(literal(f"{table.name}.{column.name}"))
    cases = " ".join(
        f"WHEN path IN ({', '.join(paths)}) THEN {expr}"
        for expr, paths in branches.items()
    )
    return (
        f"transform(array(concat(table_name, '.', {name_expr})), path -> CASE {cases} END)[0]"
        if cases
        else "NULL"
    )


def _conversion_exprs(table: TableSpec) -> dict[str, str]:
    value_exprs = {
        name: convert_token(field("fields", name), data_type)
        for name, data_type in table.types.items()
    }
    return {
        "data": struct_of(value_exprs),
        "supplied": present_field_names("fields", string_array(table.names)),
    }


def _bad_value_exprs(table: TableSpec) -> dict[str, str]:
    failure_conditions = {
        name: f"data.{quote_identifier(name)} IS NULL AND {field('fields', name)} IS NOT NULL"
        for name in table.names
    }
    return {"bad_values": names_where(failure_conditions)}


def _match_column_exprs(tables: Iterable[TableSpec]) -> dict[str, str]:
    primary_keys = case_by_table(tables, lambda table: table.keys)
    return {
        "match_on": f"filter(supplied, name -> array_contains(coalesce(key_override, {primary_keys}), name))"
    }


def _first_fault_exprs(tables: Iterable[TableSpec]) -> dict[str, str]:
    primary_keys = case_by_table(tables, lambda table: table.keys)
    # Deletes only use their match columns, so their other fields are not validated.
    fault_expr = f"""
        CASE WHEN NOT {is_supported_request(tables)} THEN 'bad_request'
             WHEN fields IS NULL THEN 'malformed'
             WHEN push_mode <> 'delete' AND size(fields) > size(supplied) THEN 'unknown_field'
             WHEN size(bad_values) > 0 AND (push_mode <> 'delete' OR arrays_overlap(bad_values, match_on))
                  THEN 'bad_value'
             WHEN IF({mode_in("update", "delete")}, size(match_on) = 0, exists({primary_keys}, name -> fields[name] IS NULL))
                  THEN 'no_key'
             WHEN push_mode = 'update' AND size(supplied) = size(match_on) THEN 'no_change'
        END"""
    return {"fault": fault_expr}
