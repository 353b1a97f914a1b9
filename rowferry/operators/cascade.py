"""Cascading deletes from parent rows to child rows.

Each table is processed once, in topological order, and self-references are resolved by pointer jumping.
The number of jobs therefore depends on the schema and grows only logarithmically with the longest chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowferry.functions.sql import key_from_columns
from rowferry.model import Relation
from rowferry.operators.frames import (
    extend,
    with_match_flag,
    select_non_null_keys,
    look_up,
)
from rowferry.operators.hierarchy import inherit
from rowferry.session import side_by_side
from rowferry.sources.database import Database
from rowferry.sources.storage import materialize

DEPTH = "_depth"


def truncate_with_dependents(
    database: Database, name: str, df: DataFrame
) -> dict[str, DataFrame]:
    """Return ``df`` as the table's new contents, plus an empty DataFrame for each direct or transitive dependent."""
    return {name: df} | {
        table: database.read(table).limit(0)
        for table in sorted(database.catalog.dependents(name))
    }


def mark_deletions(
    database: Database, name: str, keys: DataFrame
) -> dict[str, DataFrame]:
    """Return the table and its dependents with the cascade depth in ``DEPTH``.

    The depth is 0 for rows whose primary key matches a ``_key`` in ``keys``, the minimum depth of their deleted
    parents plus one for cascaded deletes, and null for retained rows.
    """
    table = database.catalog.table(name)
    flagged = with_match_flag(
        database.read(name),
        key_from_columns(table.keys),
        keys.select("_key").distinct(),
        "_named",
    )
    seeded_db = database.with_tables(
        {name: extend(flagged, **{DEPTH: "IF(_named, 0, NULL)"}).drop("_named")}
    )
    return _propagate_depths(
        seeded_db, {name, *database.catalog.dependents(name)}, orphan_depth=None
    )


def mark_orphans(database: Database) -> dict[str, DataFrame]:
    """Return every table with the cascade depth in ``DEPTH``.

    The depth is 1 for orphans, 2 for rows orphaned by deleting those, and so on. It is null for retained rows.
    """
    return _propagate_depths(database, set(database.catalog.names), orphan_depth=1)


def get_remaining_rows(marked_df: DataFrame) -> DataFrame:
    return marked_df.where(f"{DEPTH} IS NULL").drop(DEPTH)


def get_deleted_rows(marked_df: DataFrame, depth_column: str) -> DataFrame:
    return marked_df.where(f"{DEPTH} IS NOT NULL").withColumnRenamed(
        DEPTH, depth_column
    )


def _propagate_depths(
    database: Database, table_names: set[str], orphan_depth: int | None
) -> dict[str, DataFrame]:
    marked_tables: dict[str, DataFrame] = {}

    def mark_table(name: str) -> DataFrame:
        df = database.read(name)
        df = initial_df = (
            df if DEPTH in df.columns else extend(df, **{DEPTH: "CAST(NULL AS int)"})
        )
        relations = [
            relation
            for relation in database.catalog.parents_of(name)
            if relation.parent in table_names
        ]
        for relation in relations:
            if orphan_depth is not None or not relation.is_recursive:
                df = _inherit_parent_depths(
                    df,
                    marked_tables.get(relation.parent, initial_df),
                    relation,
                    orphan_depth,
                )
        self_references = [relation for relation in relations if relation.is_recursive]
        return (
            _propagate_self_references(materialize(df), self_references)
            if relations
            else df
        )

    for level in database.catalog.load_levels():
        marked_tables |= side_by_side(
            database.spark, mark_table, [name for name in level if name in table_names]
        )
    return marked_tables


def _inherit_parent_depths(
    df: DataFrame, parents: DataFrame, relation: Relation, orphan_depth: int | None
) -> DataFrame:
    foreign_key = key_from_columns(relation.child_keys)
    parents = select_non_null_keys(
        parents, relation.parent_keys, _above=DEPTH, _found="true"
    )
    if orphan_depth is None:
        parents = parents.where("_above IS NOT NULL")
        depth_expr = "_above + 1"
    else:
        depth_expr = f"IF(_found IS NULL AND {foreign_key} IS NOT NULL, {orphan_depth}, _above + 1)"
    return extend(
        look_up(df, foreign_key, parents), **{DEPTH: f"least({DEPTH}, {depth_expr})"}
    ).drop("_above", "_found")


def _propagate_self_references(
    df: DataFrame, relations: Sequence[Relation]
) -> DataFrame:
    """Propagate depths along self-referencing foreign keys.

    A single relation needs one pass; multiple relations are iterated until the depths converge.
    """
    pending = list(relations)
    while pending:
        relation = pending.pop(0)
        edges = select_non_null_keys(
            df,
            relation.parent_keys,
            parent=key_from_columns(relation.child_keys),
            depth=DEPTH,
            origin="0",
        )
        depths = (
            inherit(edges)
            .where("depth IS NOT NULL")
            .selectExpr("_key", "CAST(depth AS int) AS _reached")
        )
        joined = materialize(
            look_up(df, key_from_columns(relation.parent_keys), depths)
        )
        if (
            len(relations) > 1
            and not joined.where(f"NOT (_reached <=> {DEPTH})").isEmpty()
        ):
            pending = [other for other in relations if other != relation]
        df = extend(joined, **{DEPTH: "_reached"}).drop("_reached")
    return df
