"""Enforce a foreign key on a stream by buffering child lines until their parent arrives."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from rowferry.functions.sql import unpack_key, literal, alias_expressions
from rowferry.model import Catalog, Relation
from rowferry.operators.frames import (
    extend,
    with_expensive_columns,
    with_match_flag,
    look_up,
    collect_scalar,
    aggregate_by,
    union_all,
)
from rowferry.operators.integrity import parent_keys
from rowferry.operators.lines import LINE_ID, line_key_expr, validate_lines
from rowferry.operators.push_log import PushLog
from rowferry.sources.database import Database
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import materialize
from rowferry.streaming.arrivals import make_empty_log, foreach_log_batch
from rowferry.streaming.batches import BatchTable, StreamJob, commit_all

_CHILD_COLUMNS = [*LINE_ID, "_key", "read_at", "line_text"]


def buffer_child_inserts(
    database: Database,
    log: PushLog,
    relation: Relation,
    timeout: datetime.timedelta,
    out: OutputFolder,
) -> StreamJob:
    """Buffer each valid child insert until its parent is found in the database or the stream, or until it expires.

    Event time is each line's ``read_at``. The outcome is ``ready`` if the parent arrived no later than the child,
    ``waited`` if it arrived within ``timeout``, and ``expired`` otherwise. Each batch appends its released and
    expired lines to ``decisions``. Lines that were not immediately ready remain in ``held``, because a
    late-arriving parent line can still upgrade their outcome.

    The job's result is each child's outcome given the data received so far. Reading it also refreshes the
    ``released`` and ``expired`` tables, so that each child is in exactly one of them.
    """
    empty_df = _parent_and_child_lines(database.catalog, make_empty_log(log), relation)
    deadline_expr = f"(read_at + INTERVAL {int(timeout.total_seconds())} SECONDS)"

    def select_children(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.withColumnRenamed("child_key", "_key")
            .where("_key IS NOT NULL")
            .select(*_CHILD_COLUMNS)
        )

    def select_parents(batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr("parent_key AS _key", "read_at AS parent_at").where(
            "_key IS NOT NULL"
        )

    decision_schema = extend(
        select_children(empty_df), was="''", outcome="''", released_at="read_at"
    ).schema
    parents_table = BatchTable(
        out, "_parents", select_parents(empty_df).schema, keys=["_key"]
    )
    held_table = BatchTable(out, "held", decision_schema, keys=["_key", *LINE_ID])
    waiting_table = BatchTable(
        out, "_waiting", select_children(empty_df).select("_key", "read_at").schema
    )
    decisions_table = BatchTable(out, "decisions", decision_schema)

    def process_batch(batch_log: PushLog, batch_id: int) -> None:
        batch_df = materialize(
            _parent_and_child_lines(database.catalog, batch_log, relation)
        )
        max_read_at = collect_scalar(batch_df, "CAST(max(read_at) AS string)")
        batch_time_expr = f"CAST({literal(max_read_at)} AS timestamp_ntz)"
        new_children = with_match_flag(
            select_children(batch_df),
            "_key",
            parent_keys(database, relation),
            "is_stored",
        )
        pending_keys = (
            waiting_table.read_batches([batch_id - 1]).drop("_batch")
            if batch_id
            else waiting_table.read(batch_id)
        )
        keys_to_recheck = (
            union_all(
                [
                    select_parents(batch_df),
                    pending_keys.where(f"{deadline_expr} < {batch_time_expr}"),
                ]
            )
            .select("_key")
            .distinct()
        )
        children_to_recheck = held_table.read(batch_id, among=keys_to_recheck).where(
            "outcome <> 'ready'"
        )
        lookup_keys = (
            union_all([keys_to_recheck, select_children(batch_df)])
            .select("_key")
            .distinct()
        )
        parent_arrivals = parents_table.read(batch_id, among=lookup_keys).unionByName(
            select_parents(batch_df)
        )
        earliest_arrivals = materialize(
            aggregate_by(parent_arrivals, ["_key"], parent_at="min(parent_at)")
        )
        children = look_up(
            union_all(
                [
                    new_children,
                    children_to_recheck.selectExpr(*_CHILD_COLUMNS, "outcome AS was"),
                ]
            ),
            "_key",
            earliest_arrivals,
        )
        outcome_expr = f"""CASE WHEN is_stored OR parent_at <= read_at THEN 'ready'
                           WHEN parent_at <= {deadline_expr} THEN 'waited'
                           WHEN {deadline_expr} < {batch_time_expr} OR was = 'expired' THEN 'expired'
                           ELSE 'held' END"""
        released_at_expr = (
            "CASE outcome WHEN 'ready' THEN read_at WHEN 'waited' THEN parent_at END"
        )
        decisions = materialize(
            extend(
                extend(children, outcome=outcome_expr), released_at=released_at_expr
            ).select(*decision_schema.names)
        )
        still_pending = union_all(
            [
                look_up(pending_keys, "_key", keys_to_recheck, "left_anti"),
                decisions.where("outcome = 'held'"),
            ]
        )
        commits = {
            parents_table: earliest_arrivals,
            waiting_table: aggregate_by(
                still_pending, ["_key"], read_at="min(read_at)"
            ),
            held_table: decisions.where("outcome <> 'ready' OR was IS NOT NULL"),
            decisions_table: decisions.where(
                "outcome <> 'held' AND NOT (was <=> outcome OR was <=> 'waited')"
            ),
        }
        commit_all(batch_id, commits)

    def refresh_outcomes() -> DataFrame:
        children = (
            decisions_table.read()
            .where("outcome = 'ready' AND was IS NULL")
            .unionByName(held_table.read())
        )
        children = children.selectExpr(
            *LINE_ID,
            *alias_expressions(unpack_key("_key", relation.child_keys)),
            "IF(outcome = 'held', 'expired', outcome) AS outcome",
            "released_at",
            "line_text",
        )
        out.revise("expired", children.where("outcome = 'expired'"))
        out.revise("released", children.where("outcome <> 'expired'"))
        return children.drop("line_text")

    return StreamJob(foreach_log_batch(log, out, process_batch), refresh_outcomes)


def _parent_and_child_lines(
    catalog: Catalog, log: PushLog, relation: Relation
) -> DataFrame:
    """Return valid inserts into either table, with the ``parent_key`` they create or ``child_key`` they reference."""
    relation_catalog = Catalog(
        tuple(map(catalog.table, sorted({relation.parent, relation.child})))
    )
    valid_lines = validate_lines(
        log.to_tables(relation_catalog.names).in_modes("insert").entries(),
        relation_catalog,
    ).where("fault IS NULL")
    keyed_lines = with_expensive_columns(
        valid_lines,
        parent_key=line_key_expr(catalog.table(relation.parent), relation.parent_keys),
        child_key=line_key_expr(catalog.table(relation.child), relation.child_keys),
    )
    return keyed_lines.select(
        *LINE_ID, "read_at", "line_text", "parent_key", "child_key"
    )
