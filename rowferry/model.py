"""Table schemas and foreign key metadata.

Data files do not store keys or defaults, so every operator that needs them takes one of these specs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowferry.errors import RequestError

# Maps each SQL type name to its JDBC type code and Spark type.
SQL_TYPES: dict[str, tuple[int, DataType]] = {
    "tinyint": (-6, ByteType()),
    "smallint": (5, ShortType()),
    "integer": (4, IntegerType()),
    "bigint": (-5, LongType()),
    "real": (7, FloatType()),
    "double": (8, DoubleType()),
    "boolean": (16, BooleanType()),
    "varchar": (12, StringType()),
    "varbinary": (-3, BinaryType()),
    "date": (91, DateType()),
    "time": (92, StringType()),
    "timestamp": (93, TimestampNTZType()),
}
DECIMAL_CODE = 3
VENDOR_CODE = 1111
ARRAY_CODE = 2003


def resolve_type(type_name: str) -> tuple[int, DataType]:
    """Return the JDBC type code and Spark type for a SQL type name. Vendor-specific types map to strings."""
    if type_name.endswith("[]"):
        return ARRAY_CODE, ArrayType(resolve_type(type_name[:-2])[1])
    if decimal_match := re.fullmatch(
        r"(?:decimal|numeric)\((\d+), ?(\d+)\)", type_name
    ):
        return DECIMAL_CODE, DecimalType(int(decimal_match[1]), int(decimal_match[2]))
    return SQL_TYPES.get(type_name, (VENDOR_CODE, StringType()))


def sql_type_name(data_type: DataType) -> str:
    """Return the SQL type name for a Spark type."""
    if isinstance(data_type, ArrayType):
        return sql_type_name(data_type.elementType) + "[]"
    return next(
        (name for name, (_, dtype) in SQL_TYPES.items() if dtype == data_type),
        data_type.simpleString(),
    )


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. ``default`` uses the same representation as a pushed value; None means null."""

    name: str
    data_type: DataType
    type_name: str
    type_code: int
    size: int | None = None
    default: object = None

    @classmethod
    def of(
        cls, name: str, type_name: str, size: int | None = None, default: object = None
    ) -> ColumnSpec:
        type_code, data_type = resolve_type(type_name)
        return cls(name, data_type, type_name, type_code, size, default)


@dataclass(frozen=True)
class TableSpec:
    """A table's columns in table order and its primary key in key order (empty if it has none)."""

    name: str
    columns: tuple[ColumnSpec, ...]
    keys: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        self.in_table_order(self.keys)

    @classmethod
    def from_schema(
        cls, name: str, schema: StructType, keys: Sequence[str] = ()
    ) -> TableSpec:
        """Build a table spec from a Spark schema, without column sizes or defaults."""
        columns = []
        for field in schema:
            type_name = sql_type_name(field.dataType)
            columns.append(
                ColumnSpec(
                    field.name, field.dataType, type_name, resolve_type(type_name)[0]
                )
            )
        return cls(name, tuple(columns), tuple(keys))

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def non_keys(self) -> list[str]:
        return [name for name in self.names if name not in self.keys]

    @property
    def types(self) -> dict[str, DataType]:
        return {column.name: column.data_type for column in self.columns}

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )

    def in_table_order(self, names: Iterable[str]) -> list[str]:
        """Return the given column names, deduplicated and in table order. Matching is exact and case-sensitive."""
        requested = set(names)
        if unknown := requested.difference(self.names):
            raise RequestError(
                f"table {self.name!r} has no column {', '.join(sorted(map(repr, unknown)))}"
            )
        return [name for name in self.names if name in requested]


@dataclass(frozen=True)
class Relation:
    """A foreign key: ``child_keys`` in ``child`` reference ``parent_keys`` in ``parent``, matched by position."""

    name: str
    parent: str
    parent_keys: tuple[str, ...]
    child: str
    child_keys: tuple[str, ...]

    @property
    def is_recursive(self) -> bool:
        return self.parent == self.child


@dataclass(frozen=True)
class Catalog:
    """The tables of one database and the foreign key relations between them."""

    tables: tuple[TableSpec, ...]
    relations: tuple[Relation, ...] = ()

    @property
    def names(self) -> list[str]:
        return [table.name for table in self.tables]

    def table(self, name: str) -> TableSpec:
        for table in self.tables:
            if table.name == name:
                return table
        raise RequestError(f"unknown table {name!r}")

    def require_relations(self) -> tuple[Relation, ...]:
        """Return the relations, raising ``RequestError`` if none are declared."""
        if not self.relations:
            raise RequestError("the catalog declares no relations")
        return self.relations

    def parents_of(self, child: str) -> list[Relation]:
        return [relation for relation in self.relations if relation.child == child]

    def children_of(self, parent: str) -> list[Relation]:
        return [relation for relation in self.relations if relation.parent == parent]

    def referring_columns(self, relation: Relation) -> list[str]:
        """Return the foreign key columns in the parent's primary key order. The relation must reference that key."""
        primary_key = self.table(relation.parent).keys
        parent_to_child = dict(
            zip(relation.parent_keys, relation.child_keys, strict=True)
        )
        if set(parent_to_child) != set(primary_key):
            raise RequestError(
                f"relation {relation.name!r} does not refer to the primary key of {relation.parent!r}"
            )
        return [parent_to_child[column] for column in primary_key]

    def dependents(self, name: str) -> set[str]:
        """Return the other tables that reference ``name``, directly or transitively."""
        visited = {self.table(name).name}
        while (
            frontier := {
                relation.child
                for relation in self.relations
                if relation.parent in visited
            }
            - visited
        ):
            visited |= frontier
        return visited - {name}

    def load_levels(self) -> list[list[str]]:
        """Group table names into topologically sorted levels, parents first. Self-references are ignored."""
        sorter = TopologicalSorter(
            {
                name: {relation.parent for relation in self.parents_of(name)} - {name}
                for name in self.names
            }
        )
        try:
            sorter.prepare()
        except CycleError as error:
            raise RequestError(
                f"tables refer to each other in a circle: {' -> '.join(error.args[1])}"
            ) from error
        levels = []
        while sorter.is_active():
            levels.append(sorted(sorter.get_ready()))
            sorter.done(*levels[-1])
        return levels

    def parents_first(self) -> list[str]:
        return [name for level in self.load_levels() for name in level]
