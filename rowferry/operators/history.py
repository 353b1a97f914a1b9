"""Reconstruct row history from a log of partial updates by primary key."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from rowferry.functions.render import to_plain_text
from rowferry.functions.sql import (
    column_refs_by_name,
    differing_fields,
    membership_flags,
    key_from_columns,
    unpack_key,
    literal,
    alias_expressions,
    pack_struct,
    quote_identifier,
    struct_of,
)
from rowferry.model import TableSpec
from rowferry.operators.changes import ChangeSet, column_write
from rowferry.operators.frames import (
    extend,
    with_expensive_columns,
    select_non_null_keys,
    look_up,
    aggregate_by,
    union_all,
    unpivot,
)
from rowferry.operators.mutate import last_writes_expr, overwrite_expr
from rowferry.operators.ordering import KeyedWindow
from rowferry.sources.storage import materialize


def _line_writes(lines: DataFrame, table: TableSpec) -> DataFrame:
    writes = struct_of({name: column_write(name) for name in table.non_keys})
    return lines.selectExpr("_key", "seq", f"{writes} AS _writes")


def _with_previous_writes(
    events: DataFrame, order_by: list[str], table: TableSpec
) -> tuple[KeyedWindow, dict[str, str]]:
    """Add each column's latest prior write to every event. Also return the added columns' aliases by table column."""
    previous_aliases = {
        name: f"_earlier{index}" for index, name in enumerate(table.non_keys)
    }
    writes = {
        alias: f"_writes.{quote_identifier(name)}"
        for name, alias in previous_aliases.items()
    }
    return (
        KeyedWindow.of(events, ["_key"], order_by).previous(**writes),
        previous_aliases,
    )


def _with_row_images(
    target: DataFrame, events: DataFrame, order_by: list[str], table: TableSpec
) -> KeyedWindow:
    """Add full ``before`` and ``after`` row images for each event's ``_writes``, dropping keys not in ``target``."""
    window, previous_aliases = _with_previous_writes(events, order_by, table)
    before = column_refs_by_name(table.names, "stored")
    before |= {
        name: overwrite_expr(before[name], alias)
        for name, alias in previous_aliases.items()
    }
    after = before | {
        name: overwrite_expr(before[name], f"_writes.{quote_identifier(name)}")
        for name in previous_aliases
    }

    def add_images(df: DataFrame) -> DataFrame:
        df = look_up(
            df,
            "_key",
            select_non_null_keys(target, table.keys, stored=pack_struct(table.names)),
            "inner",
        )
        df = with_expensive_columns(
            df, before=struct_of(before), after=struct_of(after)
        )
        return df.drop("stored", "_writes", *previous_aliases.values())

    return window.then(add_images)


def build_row_history(target: DataFrame, changes: ChangeSet) -> DataFrame:
    """Build the SCD Type 2 history of each stored row, with ``version_no``, ``valid_from`` and ``valid_to``.

    Version 0 is the stored row, and each line that changes a value creates a new version.
    """
    table = changes.table
    events = _line_writes(changes.keyed(), table)
    change_window = _with_row_images(target, events, ["seq"], table).then(
        lambda df: materialize(df.where("before <> after").drop("before"))
    )
    numbered_changes = (
        change_window.total_before(earlier="1")
        .following(valid_to="seq.received_at")
        .rows
    )
    new_versions = numbered_changes.selectExpr(
        "after.*",
        "earlier + 1 AS version_no",
        "seq.received_at AS valid_from",
        "valid_to",
    )
    first_changes = aggregate_by(
        change_window.rows, ["_key"], valid_to="min(seq.received_at)"
    )
    return union_all(
        [
            new_versions,
            look_up(
                extend(target, version_no="0L"),
                key_from_columns(table.keys),
                first_changes,
            ),
        ]
    )


def compute_push_diffs(target: DataFrame, changes: ChangeSet) -> DataFrame:
    """Return the ``before`` and ``after`` images and ``changed`` columns for each push and row it modifies."""
    table = changes.table
    lines = extend(changes.keyed(), received_at="seq.received_at")
    events = aggregate_by(
        lines,
        ["_key", "received_at", "push_id"],
        _writes=last_writes_expr(table, table.non_keys),
    )
    diffs = _with_row_images(
        target, events, ["received_at", "push_id"], table
    ).rows.where("before <> after")
    return extend(
        diffs.select("push_id", "before", "after"),
        changed=differing_fields(table.non_keys, "before", "after"),
    )


def build_undo_lines(diffs: DataFrame, table: TableSpec) -> DataFrame:
    """Build update lines that revert each push. ``_restores`` flags the columns each line must include."""
    return diffs.selectExpr(
        "push_id",
        "before.*",
        f"{membership_flags(table.non_keys, 'changed')} AS _restores",
    )


def explode_cell_changes(diffs: DataFrame, table: TableSpec) -> DataFrame:
    """Explode ``compute_push_diffs`` output to one row per changed cell, with plain-text old and new values."""
    cells = [
        {
            "column_name": literal(name),
            "old_value": to_plain_text(
                f"before.{quote_identifier(name)}", table.types[name]
            ),
            "new_value": to_plain_text(
                f"after.{quote_identifier(name)}", table.types[name]
            ),
        }
        for name in table.non_keys
    ]
    keyed_diffs = extend(diffs, **column_refs_by_name(table.keys, "before"))
    all_cells = unpivot(keyed_diffs, ["push_id", *table.keys, "changed"], cells)
    return all_cells.where("array_contains(changed, column_name)").drop("changed")


def find_lost_updates(
    target: DataFrame, changes: ChangeSet, within: datetime.timedelta
) -> DataFrame:
    """Find writes that another push overwrote with a different value at most ``within`` later."""
    table = changes.table
    lines = look_up(
        changes.keyed(), "_key", select_non_null_keys(target, table.keys), "left_semi"
    )
    window, previous_aliases = _with_previous_writes(
        _line_writes(lines, table), ["seq"], table
    )

    def build_lost_write_record(name: str) -> dict[str, str]:
        old = previous_aliases[name]
        new = f"_writes.{quote_identifier(name)}"
        value_changed = f"{new} IS NOT NULL AND NOT ({old}.value <=> {new}.value)"
        return {
            "column_name": literal(name),
            "lost": f"IF({value_changed}, {old}.seq, NULL)",
        }

    within_interval = f"seq.received_at <= lost.received_at + INTERVAL {int(within.total_seconds())} SECONDS"
    overwrites = unpivot(
        window.rows, ["_key", "seq"], map(build_lost_write_record, table.non_keys)
    )
    return overwrites.where(
        f"lost.push_id <> seq.push_id AND {within_interval}"
    ).selectExpr(
        *alias_expressions(unpack_key("_key", table.keys)),
        "column_name",
        "lost.push_id AS lost_push_id",
        "lost.line_no AS lost_line_no",
        "seq.push_id",
        "seq.line_no",
    )


def get_rows_as_of(
    target: DataFrame, changes: ChangeSet, lookups: DataFrame
) -> DataFrame:
    """Return the point-in-time row for each lookup (``pull_id``, ``received_at``, ``_key``).

    Lookups are unioned and sorted with the writes instead of being joined to them, which avoids a
    many-to-many join explosion on hot keys.
    """
    table = changes.table
    lines = look_up(
        changes.keyed(), "_key", lookups.select("_key").distinct(), "left_semi"
    )
    writes = aggregate_by(
        extend(lines, received_at="seq.received_at"),
        ["_key", "received_at"],
        _writes=last_writes_expr(table, table.non_keys),
    )
    # Writes have a null pull_id and nulls sort first, so a lookup sees writes with the same timestamp.
    row_images = _with_row_images(
        target, union_all([writes, lookups]), ["received_at", "pull_id"], table
    ).rows
    return row_images.where("pull_id IS NOT NULL").select("pull_id", "before.*")
