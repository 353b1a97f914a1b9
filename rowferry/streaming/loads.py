"""Apply streams of pushed lines to tables. Invalid lines are written to ``unapplied`` without failing the job."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowferry.functions.sql import case_when, key_from_columns, literal, pack_struct
from rowferry.model import Catalog, TableSpec
from rowferry.operators.changes import ChangeSet, not_matched_by_primary_key
from rowferry.operators.frames import (
    extend,
    select_non_null_keys,
    look_up,
    aggregate_by,
    union_all,
)
from rowferry.operators.lines import LINE_ID, validate_lines, with_typed_data
from rowferry.operators.mutate import (
    CREATES_ROW,
    apply_effects,
    get_insert_candidates,
    aggregate_effects,
    merge_effects,
)
from rowferry.operators.push_log import PushLog
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import materialize, materialize_partitioned
from rowferry.streaming.arrivals import make_empty_log, foreach_log_batch
from rowferry.streaming.batches import BatchTable, StreamJob, commit_all


def unapplied_lines_table(out: OutputFolder) -> BatchTable:
    schema = StructType.fromDDL(
        "push_id bigint, line_no bigint, reason string, line_text string"
    )
    return BatchTable(out, "unapplied", schema)


def append_lines(
    target: DataFrame, log: PushLog, table: TableSpec, out: OutputFolder
) -> StreamJob:
    """Append each valid line exactly once to a table without a primary key."""
    appended_table = BatchTable(out, table.name, table.schema)
    unapplied_table = unapplied_lines_table(out)

    def process_batch(batch_log: PushLog, batch_id: int) -> None:
        changes = batch_log.changes(table).materialized()
        commit_all(
            batch_id,
            {appended_table: changes.new_rows(), unapplied_table: changes.unapplied()},
        )

    return StreamJob(
        foreach_log_batch(log, out, process_batch),
        lambda: target.unionByName(appended_table.read()),
    )


def reload_table(
    target: DataFrame, log: PushLog, table: TableSpec, out: OutputFolder
) -> StreamJob:
    """Reload a table without a primary key from its latest truncate push, or leave it unchanged if there is none.

    The reloaded table consists only of committed batches, so it starts empty and a restart never needs to
    truncate again. The selected push is persisted, so a restart resumes the same one.
    """
    reload_request = out.table("reload_request", log.last_truncate(table.name).requests)
    return append_lines(
        target if reload_request.isEmpty() else target.limit(0),
        PushLog(reload_request, log.lines),
        table,
        out,
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base table merged with per-batch changes at read time. Deletes are tombstones: keys with null ``data``."""

    stored: DataFrame
    table: TableSpec
    changed: BatchTable

    @classmethod
    def on(
        cls, base_rows: DataFrame, table: TableSpec, out: OutputFolder
    ) -> MergeOnReadTable:
        schema = select_non_null_keys(
            base_rows, table.keys, data=pack_struct(table.names)
        ).schema
        return cls(base_rows, table, BatchTable(out, table.name, schema, keys=["_key"]))

    def changes(self, affected_keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Return the change records for ``affected_keys``: upserts for keys in ``rows``, tombstones for the rest."""
        upserts = select_non_null_keys(
            rows, self.table.keys, data=pack_struct(self.table.names)
        )
        return affected_keys.select("_key").join(upserts, "_key", "left")

    def read(
        self, before: float = math.inf, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows prior to batch ``before``, optionally filtered to the distinct ``_key`` values in ``among``."""
        latest_changes = self.changed.read(before, among)
        key_expr = key_from_columns(self.table.keys)
        base_rows = (
            self.stored
            if among is None
            else look_up(self.stored, key_expr, among, "left_semi")
        )
        return look_up(base_rows, key_expr, latest_changes, "left_anti").unionByName(
            latest_changes.where("data IS NOT NULL").select("data.*")
        )


def replicate(
    target: DataFrame, log: PushLog, table: TableSpec, out: OutputFolder
) -> StreamJob:
    """Maintain a table as if all inserts, upserts, updates and deletes by primary key had been applied in order.

    The state holds each key's latest delete and the latest write to each column, so it tolerates out-of-order
    and duplicate lines. Only insert candidates are stored individually, since a late-arriving delete can make
    any of them the effective insert. Each batch re-aggregates and rewrites only the affected keys.
    """

    def extract_changes(batch_log: PushLog) -> ChangeSet:
        return batch_log.changes(table).failing(
            "partial_key", not_matched_by_primary_key(table)
        )

    empty_changes = extract_changes(make_empty_log(log))
    may_insert = not empty_changes.pushes.where(CREATES_ROW).isEmpty()
    effects_table = BatchTable(
        out, "_effects", aggregate_effects(empty_changes).schema, keys=["_key"]
    )
    candidates_table = BatchTable(
        out,
        "_creations",
        get_insert_candidates(empty_changes).schema,
        keys=["_key", "seq"],
    )
    rejected_ids_table = BatchTable(
        out, "_set_aside", empty_changes.lines.select(*LINE_ID).schema, keys=LINE_ID
    )
    replica = MergeOnReadTable.on(target, table, out)
    unapplied_table = unapplied_lines_table(out)

    def process_batch(batch_log: PushLog, batch_id: int) -> None:
        changes = extract_changes(batch_log).materialized()
        affected_keys = changes.keyed().select("_key").distinct()
        rejected_ids = changes.unapplied().select(*LINE_ID)
        merged_effects = materialize(
            merge_effects(
                aggregate_effects(changes).unionByName(
                    effects_table.read(batch_id, affected_keys)
                ),
                table,
            )
        )
        insert_candidates = get_insert_candidates(changes).where(str(may_insert))
        base_rows = look_up(
            target, key_from_columns(table.keys), merged_effects, "left_semi"
        )
        rows = apply_effects(
            base_rows,
            merged_effects,
            insert_candidates.unionByName(
                candidates_table.read(batch_id, affected_keys)
            ),
            table,
        )
        commits = {
            effects_table: merged_effects,
            replica.changed: replica.changes(merged_effects, rows),
            rejected_ids_table: rejected_ids,
            unapplied_table: changes.unapplied().join(
                rejected_ids_table.read(batch_id, rejected_ids), LINE_ID, "left_anti"
            ),
        }
        commit_all(
            batch_id,
            commits | ({candidates_table: insert_candidates} if may_insert else {}),
        )

    return StreamJob(
        foreach_log_batch(log, out, process_batch, once=False), replica.read
    )


def route_lines(log: PushLog, catalog: Catalog, out: OutputFolder) -> StreamJob:
    """Route valid lines as typed rows to per-table directories under ``changes``, and invalid lines to ``quarantine``.

    The job's result counts the routed lines and pushes by destination and by push mode or fault.
    """

    def validate_batch(batch_log: PushLog) -> DataFrame:
        lines = validate_lines(batch_log.entries(keep_strays=True), catalog)
        return extend(lines, line_text="IF(fault IS NULL, NULL, line_text)")

    def select_for_destination(destination: str, lines: DataFrame) -> DataFrame:
        if destination == "quarantine":
            return lines.where("fault IS NOT NULL").select(
                *LINE_ID, "table_name", "fault", "line_text"
            )
        valid_lines = lines.where(
            f"fault IS NULL AND table_name = {literal(destination)}"
        )
        typed_lines = with_typed_data(valid_lines, catalog.table(destination))
        return typed_lines.select(
            "received_at",
            *LINE_ID,
            "push_mode",
            "disable_constraints",
            "match_on",
            "supplied",
            "data",
        )

    empty_df = validate_batch(make_empty_log(log))
    sinks = {
        name: BatchTable(
            out, f"changes/{name}", select_for_destination(name, empty_df).schema
        )
        for name in catalog.names
    }
    sinks["quarantine"] = BatchTable(
        out, "quarantine", select_for_destination("quarantine", empty_df).schema
    )
    route_ids = {
        destination: str(route_id) for route_id, destination in enumerate(sinks)
    }
    route_expr = case_when("IF(fault IS NULL, table_name, 'quarantine')", route_ids)

    def process_batch(batch_log: PushLog, batch_id: int) -> None:
        # Partition by destination so that each sink scans only its own lines.
        lines = materialize_partitioned(
            extend(validate_batch(batch_log), _route=route_expr), "_route"
        )
        commits = {
            sinks[name]: select_for_destination(
                name, lines.where(f"_route = {route_id}")
            )
            for name, route_id in route_ids.items()
        }
        commit_all(batch_id, commits)

    def count_routed_lines() -> DataFrame:
        routed_lines = union_all(
            sink.read().selectExpr(
                f"{literal(destination)} AS destination",
                f"{'fault' if destination == 'quarantine' else 'push_mode'} AS category",
                "push_id",
            )
            for destination, sink in sinks.items()
        )
        return aggregate_by(
            routed_lines,
            ["destination", "category"],
            line_count="count(*)",
            push_count="count(DISTINCT push_id)",
        )

    return StreamJob(
        foreach_log_batch(log, out, process_batch, strays=True), count_routed_lines
    )
