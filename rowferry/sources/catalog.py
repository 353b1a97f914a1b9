"""Read catalogs from metadata tables and export them as JSON documents for other tools."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import replace
from decimal import Decimal
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame

from rowferry.model import Catalog, ColumnSpec, Relation, TableSpec

COLUMNS_SCHEMA = (
    "table_name string, column_name string, column_pos int, type_code int, type_name string, "
    "column_size int, default_json string, key_seq int"
)
RELATIONS_SCHEMA = "fk_name string, key_seq int, parent_table string, parent_column string, child_table string, child_column string"
DOCUMENT_VERSION = "v1"

Record = Mapping[str, Any]


def read_catalog(columns: DataFrame, relations: DataFrame) -> Catalog:
    """Build a catalog from one row per table column and one row per foreign key column.

    Both inputs are metadata and safe to collect: their size depends on the schema, not the data volume.
    """
    columns_by_table = _group_records(
        (row.asDict() for row in columns.collect()), "table_name", "column_pos"
    )
    tables = tuple(_table(name, records) for name, records in columns_by_table.items())
    return Catalog(tables, build_relations(row.asDict() for row in relations.collect()))


def build_relations(records: Iterable[Record]) -> tuple[Relation, ...]:
    """Build one relation per foreign key. Checking a composite key's columns separately would miss orphans."""
    return tuple(
        Relation(
            name,
            fk_columns[0]["parent_table"],
            tuple(column["parent_column"] for column in fk_columns),
            fk_columns[0]["child_table"],
            tuple(column["child_column"] for column in fk_columns),
        )
        for name, fk_columns in _group_records(records, "fk_name", "key_seq").items()
    )


def _group_records(
    records: Iterable[Record], group_key: str, sort_key: str
) -> dict[str, list[Record]]:
    sorted_records = sorted(records, key=itemgetter(group_key, sort_key))
    return {
        key: list(group)
        for key, group in groupby(sorted_records, itemgetter(group_key))
    }


def _table(name: str, records: list[Record]) -> TableSpec:
    key_columns = sorted(
        (record for record in records if record["key_seq"] is not None),
        key=itemgetter("key_seq"),
    )
    return TableSpec(
        name,
        tuple(map(_build_column_spec, records)),
        tuple(column["column_name"] for column in key_columns),
    )


def _build_column_spec(record: Record) -> ColumnSpec:
    default = json.loads(record["default_json"] or "null", parse_float=Decimal)
    column = ColumnSpec.of(
        record["column_name"], record["type_name"], record["column_size"], default
    )
    return replace(column, type_code=record["type_code"])


def build_tables_document(catalog: Catalog) -> dict[str, Any]:
    tables = [
        {
            "name": table.name,
            "keys": list(table.keys),
            "columns": [
                {
                    "name": column.name,
                    "type": column.type_code,
                    "typeName": column.type_name,
                    "size": column.size,
                }
                for column in table.columns
            ],
        }
        for table in catalog.tables
    ]
    return {"version": DOCUMENT_VERSION, "tables": tables}


def build_relations_document(catalog: Catalog) -> dict[str, Any]:
    relations = [
        {
            "name": relation.name,
            "parent": {"name": relation.parent, "keys": list(relation.parent_keys)},
            "child": {"name": relation.child, "keys": list(relation.child_keys)},
        }
        for relation in catalog.relations
    ]
    return {"version": DOCUMENT_VERSION, "relations": relations}
