"""Remap the keys of a table with a single-column primary key, and update every foreign key that references them.

A *key map* has one row per changed key: the old value as ``_key`` and the new one as ``new_key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.sql import key_from_expressions, literal, quote_identifier
from rowferry.operators.frames import (
    select_non_null_keys,
    look_up,
    collect_scalar,
    aggregate_by,
    union_all,
)
from rowferry.operators.ordering import number_rows
from rowferry.sources.database import Database


def build_sequential_key_map(
    source_df: DataFrame, target_df: DataFrame, key_column: str
) -> DataFrame:
    """Build a key map that assigns consecutive keys, in key order, starting after the maximum key in ``target_df``."""
    max_key = collect_scalar(
        target_df, f"coalesce(max({quote_identifier(key_column)}), 0)"
    )
    numbered_df, _ = number_rows(
        select_non_null_keys(source_df, [key_column]), ["_key"], "place"
    )
    return numbered_df.selectExpr("_key", f"{max_key}L + 1 + place AS new_key")


def build_dedup_key_map(
    df: DataFrame, key_column: str, natural_key: Sequence[str]
) -> DataFrame:
    """Map each duplicate to the lowest key with the same ``natural_key`` expressions, skipping rows where any is null."""
    keyed_df = df.selectExpr(
        f"{quote_identifier(key_column)} AS own_key",
        f"explode(array({key_from_expressions(natural_key)})) AS _key",
    )
    keyed_df = keyed_df.where("_key IS NOT NULL")
    groups_df = aggregate_by(
        keyed_df, ["_key"], new_key="min(own_key)", size="count(*)"
    ).where("size > 1")
    duplicates_df = look_up(keyed_df, "_key", groups_df, "inner").where(
        "own_key <> new_key"
    )
    return duplicates_df.selectExpr("own_key AS _key", "new_key")


def rekey_table(
    database: Database, table_name: str, key_map: DataFrame
) -> dict[str, DataFrame]:
    """Apply ``key_map`` to a table and its child tables, and return them by name.

    Unmapped foreign keys become null so that they cannot reference an unrelated row after rekeying.
    """
    (key_column,) = database.catalog.table(table_name).keys
    rekeyed_df = _remap_column(
        database.read(table_name), key_column, key_map, keep_unmapped=False
    )
    return _remap_foreign_keys(
        database, table_name, rekeyed_df, key_map, keep_unmapped=False
    )


def merge_duplicates(
    database: Database, table_name: str, key_map: DataFrame
) -> dict[str, DataFrame]:
    """Return the table without the duplicates in ``key_map``, and its child tables remapped to the retained rows."""
    (key_column,) = database.catalog.table(table_name).keys
    deduplicated_df = look_up(
        database.read(table_name), quote_identifier(key_column), key_map, "left_anti"
    )
    return _remap_foreign_keys(
        database, table_name, deduplicated_df, key_map, keep_unmapped=True
    )


def count_remapped_references(
    database: Database, table_name: str, key_map: DataFrame
) -> DataFrame:
    """Add a column to ``key_map`` for each relation to the table, counting the stored rows that reference the old key."""
    relations = database.catalog.children_of(table_name)
    references_df = union_all(
        select_non_null_keys(
            database.read(relation.child),
            relation.child_keys,
            relation=literal(relation.name),
        )
        for relation in relations
    )
    count_exprs = {
        relation.name: f"count_if(relation = {literal(relation.name)})"
        for relation in relations
    }
    counts_df = aggregate_by(
        look_up(references_df, "_key", key_map, "left_semi"), ["_key"], **count_exprs
    )
    return key_map.join(counts_df, "_key", "left").fillna(0, list(count_exprs))


def _remap_foreign_keys(
    database: Database,
    table_name: str,
    parent_df: DataFrame,
    key_map: DataFrame,
    keep_unmapped: bool,
) -> dict[str, DataFrame]:
    tables = {table_name: parent_df}
    for relation in database.catalog.children_of(table_name):
        (fk_column,) = relation.child_keys
        child_df = database.with_tables(tables).read(relation.child)
        tables[relation.child] = _remap_column(
            child_df, fk_column, key_map, keep_unmapped
        )
    return tables


def _remap_column(
    df: DataFrame, column: str, key_map: DataFrame, keep_unmapped: bool
) -> DataFrame:
    joined_df = look_up(
        df, quote_identifier(column), key_map.selectExpr("_key", "new_key AS _new_key")
    )
    value_expr = (
        f"coalesce(_new_key, {quote_identifier(column)})"
        if keep_unmapped
        else "_new_key"
    )
    return joined_df.withColumn(
        column, F.expr(value_expr).cast(df.schema[column].dataType)
    ).drop("_new_key")
