"""Apply streamed lines using their push request's settings: mode, match columns and constraint enforcement.

After each batch, the table equals the result of running all pushes in order on the lines received so far. A push
stops at its first failing line, so a late-arriving failure retracts the lines after it and reverts their changes.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from rowferry.errors import RequestError
from rowferry.functions.sql import literal, alias_expressions, column_refs, string_array
from rowferry.model import TableSpec
from rowferry.operators.changes import LINE_ORDER, ChangeSet, inserted_values
from rowferry.operators.constraints import check_inserted_references
from rowferry.operators.frames import (
    extend,
    look_up,
    collect_scalar,
    aggregate_by,
    union_all,
)
from rowferry.operators.matching import Matcher
from rowferry.operators.mutate import CREATES_ROW
from rowferry.operators.push_log import PushLog
from rowferry.operators.removals import find_rows_matching_deletes, with_removed_at
from rowferry.replay.run import replay
from rowferry.sources.database import Database
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import materialize
from rowferry.streaming.arrivals import make_empty_log, foreach_log_batch
from rowferry.streaming.batches import BatchTable, StreamJob, commit_all
from rowferry.streaming.loads import MergeOnReadTable, unapplied_lines_table

_IS_DELETE = "push_mode = 'delete'"
# Nulls sort first, so stored rows are ordered before any push.
_STORED_ORDER = (
    "named_struct('received_at', CAST(NULL AS timestamp_ntz), 'push_id', CAST(NULL AS bigint), "
    "'line_no', monotonically_increasing_id())"
)


def apply_request_stream(
    database: Database,
    log: PushLog,
    table_name: str,
    out: OutputFolder,
    lineage: bool = False,
) -> StreamJob:
    """Maintain a keyed or keyless table from a streaming push log whose lines may arrive out of order.

    Rejected lines are written to ``unapplied`` with a reason. Inserts, deletes and truncates on a keyless table cannot
    cause each other to fail, so each batch writes only the affected rows. In that case, ``lineage`` also includes
    deleted rows and the ``added_by`` and ``removed_by`` push IDs. With a key or with updates, a late-arriving line can
    change the outcome of any subsequent line, so each batch replays all of the table's lines received so far.
    """
    table = database.catalog.table(table_name)
    log = log.to_tables([table_name])
    has_keys_or_children = bool(table.keys or database.catalog.children_of(table_name))
    if not has_keys_or_children and log.in_modes("update", "upsert").requests.isEmpty():
        sink = _SoftDeleteSink(database, log, table, out)
    elif lineage:
        raise RequestError(
            "lineage is kept only for inserts, deletes and truncates of a table without a key"
        )
    else:
        sink = _ReplaySink(database, log, table, out)
    return StreamJob(
        foreach_log_batch(log, out, sink.apply), sink.lineage if lineage else sink.read
    )


class _SoftDeleteSink:
    """Keyless table sink that tracks each row's inserting line (``_born``) and deleting push (``_removed_by``), if any."""

    def __init__(
        self, database: Database, log: PushLog, table: TableSpec, out: OutputFolder
    ):
        self._database, self._table = database, table
        truncates = extend(
            log.in_modes("truncate").requests, line_no="CAST(NULL AS bigint)"
        )
        self._truncates = materialize(
            truncates.selectExpr(
                f"{LINE_ORDER} AS seq", f"{string_array([])} AS match_on"
            )
        )
        truncated_at, truncated_by = collect_scalar(
            self._truncates, "struct(string(min(seq).received_at), min(seq).push_id)"
        )
        removed_by = f"bigint({'NULL' if truncated_by is None else truncated_by})"
        first_truncate = (
            f"struct(CAST({literal(truncated_at)} AS timestamp_ntz), {removed_by})"
        )
        # The first truncate removes all remaining stored rows, so later deletes cannot affect them.
        before_first_truncate = (
            f"struct(seq.received_at, seq.push_id) < {first_truncate}"
        )
        self._meets_stored = "true" if truncated_by is None else before_first_truncate
        stored = out.table(
            "stored",
            extend(
                database.read(table.name), _born=_STORED_ORDER, _removed_by=removed_by
            ),
        )
        self._rows = MergeOnReadTable.on(
            stored,
            TableSpec.from_schema(table.name, stored.schema, keys=["_born"]),
            out,
        )

        empty_changes = make_empty_log(log).changes(table)
        self._accepted = BatchTable(
            out, "_accepted", extend(empty_changes.lines, was_applied="true").schema
        )
        self._faults = BatchTable(out, "_faults", empty_changes.first_faults().schema)
        self._unapplied = unapplied_lines_table(out)

    def read(self) -> DataFrame:
        return (
            self._rows.read()
            .where("_removed_by IS NULL")
            .selectExpr(*column_refs(self._table.names))
        )

    def lineage(self) -> DataFrame:
        lineage_columns = {"added_by": "_born.push_id", "removed_by": "_removed_by"}
        return self._rows.read().selectExpr(
            *column_refs(self._table.names), *alias_expressions(lineage_columns)
        )

    def apply(self, batch_log: PushLog, batch_id: int) -> None:
        """Apply a micro-batch. A push's first failure can only move earlier, so rejected lines stay rejected."""
        changes = self._checked(batch_log)
        previously_accepted = self._accepted.read(batch_id)
        self._faults.commit(changes.first_faults(), batch_id)
        faults = self._faults.read_batches(self._faults.batch_ids(batch_id + 1))
        faults = extend(
            faults,
            _key="push_id",
            known=f"IF(_batch < {batch_id}, first_bad_line, NULL)",
        )
        first_faults = materialize(
            aggregate_by(
                faults, ["_key"], _stop="min(first_bad_line)", _old_stop="min(known)"
            )
        )

        retracted = look_up(
            previously_accepted,
            "push_id",
            first_faults.where("NOT _stop <=> _old_stop"),
            "inner",
        )
        retracted = retracted.where(
            "line_no > _stop AND (line_no > _old_stop) IS NOT TRUE"
        )
        pending = look_up(changes.lines, "push_id", first_faults).unionByName(retracted)
        resolved = changes.failing(
            "push_stopped", "line_no > _stop", pending
        ).materialized()
        commits = {
            self._rows.changed: self._changed_rows(
                resolved, previously_accepted, first_faults
            ),
            self._accepted: extend(
                resolved.lines.where("fault IS NULL"), was_applied="true"
            ),
            self._unapplied: resolved.unapplied(),
        }
        commit_all(batch_id, commits)

    def _checked(self, batch_log: PushLog) -> ChangeSet:
        changes = batch_log.changes(self._table)
        lines = extend(
            changes.lines, enforced=f"enforced AND {CREATES_ROW}", was_applied="false"
        )
        return check_inserted_references(
            changes.with_lines(lines), self._database
        ).materialized()

    def _changed_rows(
        self,
        resolved: ChangeSet,
        previously_accepted: DataFrame,
        first_faults: DataFrame,
    ) -> DataFrame:
        """Compute ``_removed_by`` for new rows and rows matching a new or retracted delete; drop retracted inserts."""

        def with_active_flag(df: DataFrame, seq_column: str) -> DataFrame:
            joined = look_up(df, f"{seq_column}.push_id", first_faults)
            return joined.selectExpr(
                *column_refs(df.columns),
                f"({seq_column}.line_no > _stop) IS NOT TRUE AS _stands",
            )

        def to_inserted_rows(lines: DataFrame) -> DataFrame:
            return lines.where(CREATES_ROW).selectExpr(
                *alias_expressions(inserted_values(self._table)), "seq AS _born"
            )

        applied = resolved.lines.where("fault IS NULL")
        retracted = resolved.lines.where("was_applied")
        changed_lines = extend(
            resolved.lines.where("fault IS NULL OR was_applied"), _is_news="true"
        )
        deletes = union_all(
            [
                previously_accepted.where(_IS_DELETE),
                changed_lines.where(_IS_DELETE),
                self._truncates,
            ]
        )
        deletes = materialize(
            with_active_flag(
                deletes.select("seq", "data", "match_on", "_is_news"), "seq"
            )
        )
        matcher = Matcher.for_probes(self._table, deletes)
        changed_deletes = deletes.where("_is_news")

        stored = find_rows_matching_deletes(
            self._rows.stored.drop("_removed_by"),
            changed_deletes.where(self._meets_stored),
            matcher,
        )
        inserted = with_active_flag(
            find_rows_matching_deletes(
                to_inserted_rows(previously_accepted), changed_deletes, matcher
            ),
            "_born",
        )
        affected = materialize(
            union_all(
                [
                    stored,
                    inserted.where("_stands").drop("_stands"),
                    to_inserted_rows(applied),
                ]
            )
        )
        updated = extend(
            with_removed_at(affected, deletes.where("_stands"), matcher),
            _removed_by="_removed_at.push_id",
        )
        return self._rows.changes(
            affected.unionByName(to_inserted_rows(retracted)).selectExpr(
                "_born AS _key"
            ),
            updated,
        )


class _ReplaySink:
    """Sink that replays the log on each batch and writes full snapshots of the table and ``unapplied``."""

    def __init__(
        self, database: Database, log: PushLog, table: TableSpec, out: OutputFolder
    ):
        self._database = database
        self._log = log
        self._out = out
        self._lines = BatchTable(out, "_lines", log.lines.schema)
        self._versions = BatchTable(out, table.name, table.schema)
        self._emptied = (
            []
            if log.in_modes("truncate").requests.isEmpty()
            else database.catalog.dependents(table.name)
        )

    def read(self) -> DataFrame:
        if latest := self._versions.batch_ids()[-1:]:
            return self._versions.read_batches(latest).drop("_batch")
        return replay(self._database, make_empty_log(self._log)).tables[
            self._versions.name
        ]

    def apply(self, batch_log: PushLog, batch_id: int) -> None:
        self._lines.commit(
            batch_log.entries().select(*self._lines.schema.names), batch_id
        )
        replayed = replay(
            self._database, replace(self._log, lines=self._lines.read(batch_id + 1))
        )
        self._out.tables({name: replayed.tables[name] for name in self._emptied})
        self._out.revise("unapplied", replayed.unapplied)
        self._versions.commit(replayed.tables[self._versions.name], batch_id)
