"""Serialize typed values as plain text for reports or JSON for files, independent of the session time zone."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StructType,
    TimestampNTZType,
)

from rowferry.functions.sql import literal, pack_struct, column_refs

_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON_OPTIONS = (
    f"map('ignoreNullFields', 'false', 'timestampNTZFormat', {literal(_TIMESTAMP_NTZ_FORMAT)}, "
    f"'timestampFormat', {literal(_TIMESTAMP_NTZ_FORMAT + 'XXX')}, 'timeZone', 'UTC')"
)


def to_plain_text(value: str, data_type: DataType) -> str:
    """Format a value as unquoted text (full-scale decimals, microsecond timestamps, Base64 binary). Null stays null."""
    match data_type:
        case TimestampNTZType():
            # date_format converts through the session time zone, which would shift timestamps in a DST gap.
            return f"""btrim({to_json_text(value, data_type)}, '"')"""
        case BinaryType():
            return f"replace(base64({value}), '\\r\\n', '')"
        case ArrayType() | StructType() | MapType():
            return to_json_text(value, data_type)
    # Unlike CAST, try_cast never formats decimals in scientific notation, regardless of ANSI mode.
    return f"try_cast({value} AS string)"


def to_json_text(value: str, data_type: DataType) -> str:
    """Serialize a value as JSON, returning SQL null for null input."""
    match data_type:
        case IntegralType() | DecimalType() | BooleanType():
            return to_plain_text(value, data_type)
        case ArrayType() if _has_high_scale_decimal(data_type):
            json_elements = f"transform({value}, item -> {to_json_text('item', data_type.elementType)})"
            return f"concat('[', array_join({json_elements}, ',', 'null'), ']')"
        case StructType() if _has_high_scale_decimal(data_type):
            field_types = {field.name: field.dataType for field in data_type}
            return (
                f"IF({value} IS NULL, NULL, {json_object(field_types, within=value)})"
            )
        case ArrayType() | StructType() | MapType():
            return f"to_json({value}, {_JSON_OPTIONS})"
    return f"IF({value} IS NULL, NULL, btrim(to_json(array({value}), {_JSON_OPTIONS}), '[]'))"


def json_object(
    field_types: Mapping[str, DataType],
    within: str | None = None,
    only_if: Mapping[str, str] | None = None,
) -> str:
    """Serialize columns as a JSON object with explicit nulls.

    ``only_if`` maps column names to conditions that must hold for a row to include them. This distinguishes
    missing fields from null fields; Spark's JSON writer can only drop all nulls or none.
    """
    only_if = only_if or {}
    if not only_if and not any(map(_has_high_scale_decimal, field_types.values())):
        return f"to_json({pack_struct(field_types, within)}, {_JSON_OPTIONS})"
    members = []
    for (name, data_type), value in zip(
        field_types.items(), column_refs(field_types, within), strict=True
    ):
        key_prefix = literal(json.dumps(name, ensure_ascii=False) + ":")
        member = (
            f"concat({key_prefix}, coalesce({to_json_text(value, data_type)}, 'null'))"
        )
        members.append(
            f"IF({only_if[name]}, {member}, NULL)" if name in only_if else member
        )
    return f"concat('{{', concat_ws(',', {', '.join(members)}), '}}')"


def _has_high_scale_decimal(data_type: DataType) -> bool:
    """Check whether the type contains a decimal that Spark's JSON writer may emit in scientific notation, e.g. 0E-9."""
    match data_type:
        case DecimalType():
            return data_type.scale > 6
        case ArrayType():
            return _has_high_scale_decimal(data_type.elementType)
        case StructType():
            return any(_has_high_scale_decimal(field.dataType) for field in data_type)
    return False


def format_key(parts: Iterable[str]) -> str:
    """Format a key as comma-separated values so that keys from different tables can share one report column."""
    return (
        f"concat_ws(',', {', '.join(f'try_cast({part} AS string)' for part in parts)})"
    )


def to_portable_value(value: str, data_type: DataType) -> str:
    """Convert arrays to string arrays, and binary, struct and map values to strings. Other values are unchanged."""
    match data_type:
        case ArrayType():
            return f"transform({value}, element -> {to_plain_text('element', data_type.elementType)})"
        case BinaryType() | StructType() | MapType():
            return to_plain_text(value, data_type)
    return value
