"""Foreign key validation for the lines of a change set, run before any data is written."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowferry.functions.render import format_key
from rowferry.functions.sql import (
    any_of,
    column_refs_by_name,
    key_from_expressions,
    key_from_columns,
    unpack_key,
    literal,
    alias_expressions,
    pack_struct,
    quote_identifier,
)
from rowferry.model import Relation
from rowferry.operators.changes import LINE_ORDER, ChangeSet, inserted_values, supplies
from rowferry.operators.frames import (
    with_expensive_columns,
    with_match_flag,
    select_non_null_keys,
    look_up,
    aggregate_by,
    union_all,
)
from rowferry.operators.integrity import parent_keys
from rowferry.operators.lines import line_key_expr
from rowferry.sources.database import Database
from rowferry.sources.storage import materialize


def check_inserted_references(changes: ChangeSet, database: Database) -> ChangeSet:
    """Reject enforced inserts as ``orphan`` if the new row would reference a missing parent."""
    lines, is_orphan = _check_foreign_keys(
        changes, inserted_values(changes.table), database
    )
    return changes.failing("orphan", is_orphan, lines)


def check_updated_references(changes: ChangeSet, database: Database) -> ChangeSet:
    """Reject enforced updates as ``orphan`` if they match an existing row and supply a foreign key with no parent.

    If a line supplies only part of a composite foreign key, the remaining columns come from the existing row.
    """
    table = changes.table
    relations = database.catalog.parents_of(changes.table.name)
    composite_cols = [
        name
        for relation in relations
        if len(relation.child_keys) > 1
        for name in relation.child_keys
    ]
    stored_struct = pack_struct(table.in_table_order([*table.keys, *composite_cols]))
    stored_df = select_non_null_keys(
        database.read(table.name), table.keys, _stored=stored_struct
    )
    joined_changes = changes.with_lines(
        look_up(changes.lines, key_from_columns(table.keys, "data"), stored_df)
    )
    merged_exprs = {
        name: f"IF({supplies(name)}, data.{quote_identifier(name)}, _stored.{quote_identifier(name)})"
        for name in composite_cols
    }
    lines, is_orphan = _check_foreign_keys(
        joined_changes,
        column_refs_by_name(table.names, "data") | merged_exprs,
        database,
        only_supplied=True,
    )
    return changes.failing("orphan", f"_stored IS NOT NULL AND {is_orphan}", lines)


def _check_foreign_keys(
    changes: ChangeSet,
    column_exprs: dict[str, str],
    database: Database,
    only_supplied: bool = False,
) -> tuple[DataFrame, str]:
    """Return the lines with parent match flags, and a SQL predicate for violations of enforced foreign keys."""
    lines, orphan_conditions = changes.lines, []
    for index, relation in enumerate(database.catalog.parents_of(changes.table.name)):
        foreign_key = key_from_expressions(
            [column_exprs[name] for name in relation.child_keys]
        )
        lines = with_match_flag(
            lines, foreign_key, parent_keys(database, relation), f"_parent{index}"
        )
        is_written = (
            any_of(map(supplies, relation.child_keys)) if only_supplied else "true"
        )
        orphan_conditions.append(
            f"{is_written} AND {foreign_key} IS NOT NULL AND NOT _parent{index}"
        )
    return lines, f"(enforced AND {any_of(orphan_conditions)})"


def check_deleted_parents(changes: ChangeSet, database: Database) -> ChangeSet:
    """Reject enforced deletes by primary key as ``referenced`` if the target row has existing child rows.

    Rows already deleted by an earlier push with constraints disabled are exempt. Such pushes stop
    only at invalid lines, so their deletes can be computed up front.
    """
    table = changes.table
    materialized = changes.materialized()
    df = database.read(table.name)
    referenced_dfs = [
        look_up(
            df,
            key_from_columns(relation.parent_keys),
            _read_foreign_keys(database, relation).distinct(),
            "left_semi",
        )
        for relation in database.catalog.children_of(table.name)
    ]
    if not referenced_dfs:
        return materialized
    referenced_keys = select_non_null_keys(
        union_all(referenced_dfs), table.keys, _protected="true"
    ).distinct()
    unenforced = materialized.with_lines(
        materialized.lines.where("NOT enforced")
    ).stop_at_first_fault()
    deletes = aggregate_by(unenforced.keyed(), ["_key"], _removed_at="min(seq)")
    lines = look_up(
        materialized.lines,
        key_from_columns(table.keys, "data"),
        referenced_keys.join(deletes, "_key", "left"),
    )
    return materialized.failing(
        "referenced",
        "enforced AND _protected AND (_removed_at < seq) IS NOT TRUE",
        lines,
    )


def _read_foreign_keys(database: Database, relation: Relation) -> DataFrame:
    return select_non_null_keys(database.read(relation.child), relation.child_keys)


def find_insert_order_violations(inserts: DataFrame, database: Database) -> DataFrame:
    """Find inserts, across all tables, whose parent is neither already stored nor inserted by the time they run.

    ``inserts`` holds valid lines from ``validate_lines``. ``parent_comes_later`` distinguishes an
    out-of-order load from a missing parent.
    """
    catalog, key_exprs = database.catalog, {}
    for index, relation in enumerate(catalog.require_relations()):
        key_exprs[f"needs{index}"] = line_key_expr(
            catalog.table(relation.child), relation.child_keys
        )
        key_exprs[f"brings{index}"] = line_key_expr(
            catalog.table(relation.parent), relation.parent_keys
        )
    lines = with_expensive_columns(
        inserts, seq=LINE_ORDER, enforced="disable_constraints IS NOT TRUE", **key_exprs
    )
    lines = materialize(lines.select("seq", "enforced", *key_exprs))

    def find_violations(index: int, relation: Relation) -> DataFrame:
        children = select_non_null_keys(
            lines, [f"needs{index}"], seq="seq", enforced="enforced"
        )
        unmatched = look_up(
            children, "_key", parent_keys(database, relation), "left_anti"
        )
        parent_inserts = aggregate_by(
            select_non_null_keys(lines, [f"brings{index}"], seq="seq"),
            ["_key"],
            arrives="min(seq)",
        )
        violations = look_up(unmatched, "_key", parent_inserts).where(
            "arrives IS NULL OR arrives > seq"
        )
        report_columns = {
            "fk_name": literal(relation.name),
            "parent_key": format_key(unpack_key("_key", relation.parent_keys).values()),
            "parent_comes_later": "arrives IS NOT NULL",
        }
        return violations.selectExpr(
            "seq.push_id", "seq.line_no", *alias_expressions(report_columns), "enforced"
        )

    return union_all(
        find_violations(index, relation)
        for index, relation in enumerate(catalog.relations)
    )
