"""Denormalize related rows into nested documents, and flatten nested documents back into tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rowferry.errors import RequestError
from rowferry.functions.sql import (
    key_from_columns,
    alias_expressions,
    pack_struct,
    quote_identifier,
    column_refs,
)
from rowferry.model import Catalog, Relation, TableSpec
from rowferry.operators.frames import (
    extend,
    select_non_null_keys,
    look_up,
    prefilter_by_keys,
    collect_scalar,
    skew_join,
    aggregate_by,
    union_all,
)
from rowferry.sources.database import Database
from rowferry.sources.storage import materialize

# Maximum string length on the JVM.
MAX_LINE_BYTES = 2**31 - 1
# Lists up to this size are collected without first checking that their parent row exists.
SMALL_LIST_BYTES = 2**20


@dataclass(frozen=True)
class Parent:
    """Embed the row referenced by ``relation`` as the struct ``field``; null for a null or orphaned foreign key."""

    field: str
    relation: Relation
    parents: tuple[Parent, ...] = ()


@dataclass(frozen=True)
class Children:
    """Embed the rows that reference the root row through ``relation`` as the array ``field``."""

    field: str
    relation: Relation
    parents: tuple[Parent, ...] = ()


@dataclass(frozen=True)
class DocumentLayout:
    """The structure of a document: a root row from ``table`` with its embedded parents and child lists."""

    table: str
    parents: tuple[Parent, ...] = ()
    lists: tuple[Children, ...] = ()

    def schema(self, catalog: Catalog) -> StructType:
        def build_row_schema(table_name: str, parents: Sequence[Parent]) -> StructType:
            row_schema = catalog.table(table_name).schema
            for parent in parents:
                row_schema.add(
                    parent.field,
                    build_row_schema(parent.relation.parent, parent.parents),
                )
            return row_schema

        document_schema = build_row_schema(self.table, self.parents)
        for child_spec in self.lists:
            document_schema.add(
                child_spec.field,
                ArrayType(
                    build_row_schema(child_spec.relation.child, child_spec.parents)
                ),
            )
        return document_schema


def build_documents(
    database: Database, layout: DocumentLayout, longest_list_bytes: int = MAX_LINE_BYTES
) -> DataFrame:
    """Build exactly one document per row of the root table, including all its children.

    Each child list must fit in one line and one task, so sizes are checked before any list is collected.
    Raises ``RequestError`` if a list's JSON exceeds ``longest_list_bytes``.
    """
    documents_df = database.read(layout.table)
    primary_keys = database.catalog.table(layout.table).keys
    for child_spec in layout.lists:
        join_key = key_from_columns(child_spec.relation.parent_keys)
        child_lists_df = _collect_children(database, child_spec, longest_list_bytes)
        if set(child_spec.relation.parent_keys) == set(primary_keys):
            # A primary key cannot be skewed, so a plain join can reuse the partitioning of the aggregated lists.
            joined_df = documents_df.join(
                child_lists_df, F.expr(f"{join_key} = _owner"), "left"
            ).drop("_owner")
        else:
            joined_df = look_up(
                documents_df,
                join_key,
                child_lists_df.withColumnRenamed("_owner", "_key"),
            )
        documents_df = extend(
            joined_df, **{child_spec.field: "coalesce(_items, array())"}
        ).drop("_items")
    # Embed parents last because they widen the rows.
    return _embed_parents(database, documents_df, layout.parents).selectExpr(
        *column_refs(layout.schema(database.catalog).names)
    )


def _embed_parents(
    database: Database, df: DataFrame, parents: Sequence[Parent]
) -> DataFrame:
    """Embed each parent as a struct. The widest is joined last, since each join shuffles those already embedded."""

    def count_columns(parent: Parent) -> int:
        return len(database.catalog.table(parent.relation.parent).names) + sum(
            map(count_columns, parent.parents)
        )

    output_columns = [*df.columns, *(parent.field for parent in parents)]
    for parent in sorted(parents, key=count_columns):
        parent_df = _embed_parents(
            database, database.read(parent.relation.parent), parent.parents
        )
        join_keys = dict(
            zip(
                parent.relation.child_keys,
                column_refs(parent.relation.parent_keys),
                strict=True,
            )
        )
        parent_structs_df = parent_df.selectExpr(
            *alias_expressions(
                join_keys | {parent.field: pack_struct(parent_df.columns)}
            )
        )
        df = skew_join(df, parent_structs_df, list(join_keys), "left")
    return df.selectExpr(*column_refs(output_columns))


def _collect_children(
    database: Database, child_spec: Children, max_list_bytes: int
) -> DataFrame:
    """Collect child rows into ``_items`` per ``_owner``, skipping large orphaned lists since no document uses them."""
    children_df = _embed_parents(
        database, database.read(child_spec.relation.child), child_spec.parents
    )
    items_df = select_non_null_keys(
        children_df,
        child_spec.relation.child_keys,
        _item=pack_struct(children_df.columns),
    )
    sizes_df = aggregate_by(
        items_df,
        ["_key"],
        size="sum(octet_length(to_json(_item, map('ignoreNullFields', 'false'))) + 1)",
    )
    large_lists_df = materialize(
        sizes_df.where(f"size > {min(max_list_bytes, SMALL_LIST_BYTES)}")
    )
    if not large_lists_df.isEmpty():
        parent_keys_df = prefilter_by_keys(
            select_non_null_keys(
                database.read(child_spec.relation.parent),
                child_spec.relation.parent_keys,
            ),
            "_key",
            large_lists_df,
        )
        oversized_df = look_up(
            large_lists_df.where(f"size > {max_list_bytes}"),
            "_key",
            parent_keys_df,
            "left_semi",
        )
        if largest := collect_scalar(
            oversized_df, "max(struct(size, string(_key) AS owner))"
        ):
            raise RequestError(
                f"the {child_spec.field} of {largest.owner} take {largest.size} bytes, too many for one document"
            )
        items_df = look_up(
            items_df,
            "_key",
            materialize(look_up(large_lists_df, "_key", parent_keys_df, "left_anti")),
            "left_anti",
        )
    return aggregate_by(
        items_df.withColumnRenamed("_key", "_owner"),
        ["_owner"],
        _items="sort_array(collect_list(_item))",
    )


def occurrences(
    documents_df: DataFrame, layout: DocumentLayout, catalog: Catalog
) -> dict[str, DataFrame]:
    """Flatten documents into one DataFrame per table. A shared parent appears once for each time it is embedded."""

    def extract_tables(
        df: DataFrame, table_name: str, parents: Sequence[Parent]
    ) -> Iterator[tuple[str, DataFrame]]:
        yield table_name, df.selectExpr(*column_refs(catalog.table(table_name).names))
        for parent in parents:
            parent_df = df.where(
                f"{quote_identifier(parent.field)} IS NOT NULL"
            ).selectExpr(f"{quote_identifier(parent.field)}.*")
            yield from extract_tables(parent_df, parent.relation.parent, parent.parents)

    sources = [(documents_df, layout.table, layout.parents)]
    for child_spec in layout.lists:
        sources.append(
            (
                documents_df.selectExpr(
                    f"inline({quote_identifier(child_spec.field)})"
                ),
                child_spec.relation.child,
                child_spec.parents,
            )
        )
    dfs_by_table = defaultdict(list)
    for source in sources:
        for table_name, df in extract_tables(*source):
            dfs_by_table[table_name].append(df)
    return {table_name: union_all(dfs) for table_name, dfs in dfs_by_table.items()}


def deduplicate_by_key(df: DataFrame, table: TableSpec) -> DataFrame:
    """Keep one row per primary key. Keyless tables are returned unchanged, since their duplicates are valid rows.

    Keys are counted first to avoid shuffling rows that are already unique. ``df`` is scanned three times.
    """
    if not table.keys:
        return df
    key = pack_struct(table.keys)
    key_counts_df = aggregate_by(df, table.keys, _uses="count(*)")
    duplicate_keys_df = materialize(
        key_counts_df.where("_uses > 1").selectExpr(f"{key} AS _key")
    )
    deduplicated_df = prefilter_by_keys(df, key, duplicate_keys_df).dropDuplicates(
        list(table.keys)
    )
    return deduplicated_df.unionByName(
        prefilter_by_keys(df, key, duplicate_keys_df, "left_anti")
    )
