"""Helpers for quoting and composing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_refs(names: Iterable[str], within: str | None = None) -> list[str]:
    """Return quoted references to columns, or to fields of the struct ``within`` if given."""
    return [
        f"{within}.{quote_identifier(name)}" if within else quote_identifier(name)
        for name in names
    ]


def column_refs_by_name(
    names: Iterable[str], within: str | None = None
) -> dict[str, str]:
    """Map each name to its quoted reference. See ``column_refs``."""
    return {name: column_refs([name], within)[0] for name in names}


def literal(text: str | None) -> str:
    """Build a string literal. Dollar signs are escaped to prevent Spark's ``${...}`` variable substitution."""
    if text is None:
        return "CAST(NULL AS string)"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def typed_null(data_type: DataType) -> str:
    return f"CAST(NULL AS {data_type.simpleString()})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of aliases to expressions."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def string_array(values: Iterable[str]) -> str:
    return f"CAST({array_of(map(literal, values))} AS array<string>)"


def struct_of(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def pack_struct(names: Iterable[str], within: str | None = None) -> str:
    """Pack the named columns into a struct. Struct comparison is field by field and null-safe."""
    return struct_of(column_refs_by_name(names, within))


def without_codegen(expression: str) -> str:
    """Exclude the projection containing a long expression from whole-stage code generation.

    Whole-stage codegen would emit a single Java method too large to JIT-compile, which runs several times
    slower. A projection containing a higher-order function is compiled separately and split into small methods.
    """
    return f"array({expression})[aggregate(array(0), 0, (zero, unused) -> zero)]"


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_not_null(names: Iterable[str], within: str | None = None) -> str:
    return all_of(f"{column} IS NOT NULL" for column in column_refs(names, within))


def null_count(names: Iterable[str]) -> str:
    """Count the nulls across the named columns in each row."""
    return (
        "("
        + " + ".join(f"int({column} IS NULL)" for column in column_refs(names))
        + ")"
    )


def case_when(expression: str, cases: Mapping[str, str]) -> str:
    """Build a CASE expression that matches ``expression`` against the keys of ``cases``, defaulting to null."""
    branches = " ".join(
        f"WHEN {literal(text)} THEN {result}" for text, result in cases.items()
    )
    return f"CASE {expression} {branches} END" if cases else "NULL"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, preserving input order."""
    return f"array_compact({array_of(f'IF({cond}, {literal(name)}, NULL)' for name, cond in conditions.items())})"


def membership_flags(names: Iterable[str], array: str) -> str:
    """Build a struct with one boolean field per name, indicating whether ``array`` contains that name."""
    return struct_of(
        {name: f"array_contains({array}, {literal(name)})" for name in names}
    )


def differing_fields(names: Iterable[str], left: str, right: str) -> str:
    """Build an array of the names of fields that differ between two structs, using null-safe equality."""
    return names_where(
        {
            name: f"NOT ({left}.{quote_identifier(name)} <=> {right}.{quote_identifier(name)})"
            for name in names
        }
    )


def row_hash(schema: StructType) -> str:
    """Build a 128-bit row hash. Unlike plain ``xxhash64``, it is sensitive to null positions at any nesting depth."""
    row = _with_null_markers(pack_struct(schema.names), schema)
    return struct_of(
        {half: f"xxhash64({seed}, {row})" for seed, half in enumerate(("high", "low"))}
    )


def _with_null_markers(value: str, data_type: DataType) -> str:
    match data_type:
        case StructType():
            parts = [
                _with_null_markers(
                    f"{value}.{quote_identifier(field.name)}", field.dataType
                )
                for field in data_type
            ]
        case ArrayType():
            item = _with_null_markers("item", data_type.elementType)
            parts = [f"size({value})", f"transform({value}, item -> {item})"]
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            entries = f"transform(map_entries({value}), item -> {_with_null_markers('item', entry_type)})"
            parts = [f"size({value})", f"array_sort({entries})"]
        case _:
            parts = [value]
    return struct_of(
        {
            f"part{index}": part
            for index, part in enumerate([f"{value} IS NULL", *parts])
        }
    )


def join_with_commas(array: str) -> str:
    return f"array_join({array}, ',')"


def key_from_columns(names: Iterable[str], within: str | None = None) -> str:
    """Combine columns into one join or grouping key. If any column is null, the key is null and never matches."""
    return key_from_expressions(column_refs(names, within))


def key_from_expressions(parts: Sequence[str]) -> str:
    """Combine SQL expressions into one join or grouping key. See ``key_from_columns``."""
    if len(parts) == 1:
        return parts[0]
    has_no_nulls = all_of(f"{part} IS NOT NULL" for part in parts)
    return f"IF({has_no_nulls}, {struct_of({f'part{index}': part for index, part in enumerate(parts)})}, NULL)"


def unpack_key(key: str, names: Sequence[str]) -> dict[str, str]:
    """Map each column name to the expression that extracts it from a key built by ``key_from_columns``."""
    return {
        name: key if len(names) == 1 else f"{key}.part{index}"
        for index, name in enumerate(names)
    }
