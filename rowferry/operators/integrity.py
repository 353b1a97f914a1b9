"""Validate declared primary and foreign keys against the data, since file storage enforces neither."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowferry.functions.render import format_key
from rowferry.functions.sql import (
    key_from_columns,
    unpack_key,
    literal,
    alias_expressions,
    all_not_null,
    column_refs,
    string_array,
)
from rowferry.model import Relation, TableSpec
from rowferry.operators.frames import select_non_null_keys, aggregate_by, union_all
from rowferry.sources.database import Database


def parent_keys(database: Database, relation: Relation) -> DataFrame:
    """Return the distinct parent keys that a relation may reference, as ``_key``."""
    keys = select_non_null_keys(database.read(relation.parent), relation.parent_keys)
    is_primary_key = set(relation.parent_keys) == set(
        database.catalog.table(relation.parent).keys
    )
    return keys if is_primary_key else keys.distinct()


def count_key_usage(database: Database, relation: Relation) -> DataFrame:
    """Count ``parent_rows`` and ``child_rows`` for each ``_key`` on either side of a relation.

    Both sides are counted in one aggregation instead of being joined, which avoids skew from hot parent keys.
    Foreign keys that contain a null are grouped under a null key.
    """
    parents = select_non_null_keys(
        database.read(relation.parent), relation.parent_keys, is_parent="true"
    )
    children = database.read(relation.child).selectExpr(
        f"{key_from_columns(relation.child_keys)} AS _key", "false AS is_parent"
    )
    all_keys = parents.unionByName(children)
    return aggregate_by(
        all_keys,
        ["_key"],
        parent_rows="count_if(is_parent)",
        child_rows="count_if(NOT is_parent)",
    )


def _sum_where(expression: str, condition: str = "true") -> str:
    return f"coalesce(sum({expression}) FILTER (WHERE {condition}), 0)"


def audit_table(df: DataFrame, table: TableSpec) -> DataFrame:
    """Summarize a table's schema, row count and key violations in one row. Keyless tables compare all columns."""
    key_counts = aggregate_by(df, table.keys or table.names, _rows="count(*)")
    report = {
        "table_name": literal(table.name),
        "key_columns": literal(",".join(table.keys)),
        "column_types": literal(
            ";".join(f"{column.name}:{column.type_name}" for column in table.columns)
        ),
        "row_count": _sum_where("_rows"),
        "surplus_rows": _sum_where("_rows - 1"),
        "null_keys": _sum_where("_rows", f"NOT {all_not_null(table.keys)}"),
    }
    return key_counts.selectExpr(*alias_expressions(report))


def audit_tables(database: Database) -> DataFrame:
    return union_all(
        audit_table(database.read(table.name), table)
        for table in database.catalog.tables
    )


def audit_relations(database: Database) -> DataFrame:
    """Return one row per relation with counts of child rows, null foreign keys and orphan rows."""

    def audit_relation(relation: Relation) -> DataFrame:
        report = {
            "fk_name": literal(relation.name),
            "parent_table": literal(relation.parent),
            "parent_keys": literal(",".join(relation.parent_keys)),
            "child_table": literal(relation.child),
            "child_keys": literal(",".join(relation.child_keys)),
            "child_rows": _sum_where("child_rows"),
            "null_rows": _sum_where("child_rows", "_key IS NULL"),
            "orphan_rows": _sum_where(
                "child_rows", "_key IS NOT NULL AND parent_rows = 0"
            ),
        }
        return count_key_usage(database, relation).selectExpr(
            *alias_expressions(report)
        )

    return union_all(map(audit_relation, database.catalog.require_relations()))


def find_missing_parents(database: Database, relation: Relation) -> DataFrame:
    """Find foreign key values (``_key``) with no matching parent, along with their ``child_rows`` counts."""
    return (
        count_key_usage(database, relation)
        .where("_key IS NOT NULL AND parent_rows = 0")
        .drop("parent_rows")
    )


def find_orphan_keys(database: Database) -> DataFrame:
    """Find missing parent keys across all relations, returning ``fk_name``, ``parent_key`` (text) and ``child_rows``."""
    return union_all(
        find_missing_parents(database, relation).selectExpr(
            f"{literal(relation.name)} AS fk_name",
            f"{format_key(unpack_key('_key', relation.parent_keys).values())} AS parent_key",
            "child_rows",
        )
        for relation in database.catalog.require_relations()
    )


def compare_orphan_counts(
    before: Database, after: Database, relations: Sequence[Relation]
) -> DataFrame:
    """Compare orphan counts per relation between two database states. ``new_orphans`` sums the per-key increases."""

    def compare_relation(relation: Relation) -> DataFrame:
        orphans_before = find_missing_parents(before, relation).withColumnRenamed(
            "child_rows", "old"
        )
        orphans_after = find_missing_parents(after, relation).withColumnRenamed(
            "child_rows", "new"
        )
        report = {
            "fk_name": literal(relation.name),
            "orphans_before": _sum_where("old"),
            "orphans_after": _sum_where("new"),
            "new_orphans": _sum_where("greatest(new - coalesce(old, 0), 0)"),
        }
        return orphans_before.join(orphans_after, "_key", "full").selectExpr(
            *alias_expressions(report)
        )

    return union_all(map(compare_relation, relations))


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Find key violations and classify each as ``null_key``, ``repeat`` (harmless exact duplicate) or ``conflict``."""
    distinct_rows = aggregate_by(df, df.columns, _rows="count(*)")
    key_counts = aggregate_by(
        distinct_rows, key_columns, row_count="sum(_rows)", distinct_rows="count(*)"
    )
    has_null = f"NOT {all_not_null(key_columns)}"
    violation_type = f"CASE WHEN {has_null} THEN 'null_key' WHEN distinct_rows = 1 THEN 'repeat' ELSE 'conflict' END"
    return key_counts.where(f"row_count > 1 OR {has_null}").selectExpr(
        *column_refs(key_columns),
        "row_count",
        "distinct_rows",
        f"{violation_type} AS problem",
    )


def compute_fanout_stats(database: Database) -> DataFrame:
    """Compute the exact mean, median, 99th percentile and maximum of children per parent for each relation.

    The percentiles come from a histogram of fan-outs. With n child rows there are fewer than
    sqrt(2n) + 1 distinct fan-outs, so the window over the histogram stays small.
    """

    def build_histogram(relation: Relation) -> DataFrame:
        parents = count_key_usage(database, relation).where("parent_rows > 0")
        bins = aggregate_by(parents, ["child_rows"], parents="sum(parent_rows)")
        return bins.selectExpr(
            f"{literal(relation.name)} AS fk_name", "child_rows", "parents"
        )

    relations = database.catalog.require_relations()
    fk_names = database.spark.sql(
        f"SELECT explode({string_array(relation.name for relation in relations)}) AS fk_name"
    )
    cumulative_bins = union_all(
        [*map(build_histogram, relations), fk_names]
    ).selectExpr(
        "*",
        "sum(parents) OVER (PARTITION BY fk_name ORDER BY child_rows) AS parents_so_far",
        "sum(parents) OVER (PARTITION BY fk_name) AS all_parents",
    )
    return aggregate_by(
        cumulative_bins,
        ["fk_name"],
        parent_rows=_sum_where("parents"),
        childless_parents=_sum_where("parents", "child_rows = 0"),
        mean_children="sum(child_rows * parents) / sum(parents)",
        median_children="min(child_rows) FILTER (WHERE 2 * parents_so_far >= all_parents)",
        p99_children="min(child_rows) FILTER (WHERE 100 * parents_so_far >= 99 * all_parents)",
        max_children="max(child_rows)",
    )
