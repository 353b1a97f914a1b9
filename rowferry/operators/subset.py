"""Select database subsets that can be migrated independently while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rowferry.functions.sql import key_from_columns, column_refs
from rowferry.model import Relation, TableSpec
from rowferry.operators.components import components
from rowferry.operators.frames import (
    extend,
    select_non_null_keys,
    look_up,
    aggregate_by,
    union_all,
)
from rowferry.operators.hierarchy import with_ancestors
from rowferry.session import side_by_side
from rowferry.sources.database import Database
from rowferry.sources.storage import materialize

_HASH_RANGE = 1 << 32


def sample_by_key(
    df: DataFrame, table: TableSpec, fraction: float, seed: int
) -> DataFrame:
    """Sample a fraction of the rows deterministically by hashing each row's key with the seed."""
    bucket_expr = (
        f"pmod(xxhash64({seed}L, {', '.join(column_refs(table.keys))}), {_HASH_RANGE})"
    )
    return df.where(f"{bucket_expr} < {round(fraction * _HASH_RANGE)}")


def children(database: Database, relation: Relation, parent_df: DataFrame) -> DataFrame:
    """Return the rows of the relation's child table that reference a row in ``parent_df``."""
    parent_keys_df = select_non_null_keys(parent_df, relation.parent_keys)
    return look_up(
        database.read(relation.child),
        key_from_columns(relation.child_keys),
        parent_keys_df,
        "left_semi",
    )


def include_ancestors(
    database: Database, seed_rows: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return, for every table, the ``seed_rows`` and all rows that they reference directly or transitively.

    Each table is visited once, children first, so that all keys required by its children are known when it is read.
    """
    subsets: dict[str, DataFrame] = {}

    def build_table_subset(table_name: str) -> DataFrame:
        table = database.catalog.table(table_name)
        df = database.read(table_name)
        seed_df = seed_rows[table_name] if table_name in seed_rows else df.limit(0)
        relations = database.catalog.children_of(table_name)
        if not relations:
            return materialize(seed_df)
        referenced_key_dfs = [
            select_non_null_keys(
                subsets[relation.child], database.catalog.referring_columns(relation)
            )
            for relation in relations
            if not relation.is_recursive
        ]
        required_keys_df = union_all(
            [select_non_null_keys(seed_df, table.keys), *referenced_key_dfs]
        ).distinct()
        hierarchies = [
            select_non_null_keys(
                df,
                table.keys,
                parent=key_from_columns(database.catalog.referring_columns(relation)),
            )
            for relation in relations
            if relation.is_recursive
        ]
        return materialize(
            look_up(
                df,
                key_from_columns(table.keys),
                _transitive_closure(required_keys_df, hierarchies),
                "left_semi",
            )
        )

    for level in reversed(database.catalog.load_levels()):
        subsets |= side_by_side(database.spark, build_table_subset, level)
    return subsets


def _transitive_closure(keys_df: DataFrame, hierarchies: list[DataFrame]) -> DataFrame:
    """Add ancestor keys from each hierarchy. One hierarchy needs a single pass; several are iterated to a fixed point."""
    while True:
        previous_keys_df = keys_df
        for edges_df in hierarchies:
            keys_df = with_ancestors(keys_df, edges_df)
        if len(hierarchies) <= 1 or keys_df.count() == previous_keys_df.count():
            return keys_df


def find_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Group nodes (``_key``, ``weight``) connected by edges (``a``, ``b``), ignoring edges to unknown nodes.

    Returns each node with its component's lowest key as ``group_id``, plus ``group_size`` and ``group_weight``.
    """
    edges_df = edges_df.where("a <> b").distinct()
    for endpoint in ("a", "b"):
        edges_df = look_up(edges_df, endpoint, nodes_df.select("_key"), "left_semi")
    labelled_df = materialize(
        extend(
            nodes_df.join(components(edges_df), "_key", "left"),
            component="coalesce(component, _key)",
        )
    )
    component_stats_df = aggregate_by(
        labelled_df,
        ["component"],
        group_id="min(_key)",
        group_size="count(*)",
        group_weight="sum(weight)",
    )
    joined_df = look_up(
        labelled_df,
        "component",
        component_stats_df.withColumnRenamed("component", "_key"),
        "inner",
    )
    return joined_df.select("_key", "group_id", "group_size", "group_weight")
