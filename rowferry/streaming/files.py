"""A continuous push that applies plain NDJSON files to a table as they land in a directory."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame

from rowferry.errors import PushRefused
from rowferry.operators import constraints
from rowferry.operators.changes import ChangeSet
from rowferry.operators.frames import empty_dataframe
from rowferry.operators.mutate import apply_in_order, insert, skip_existing_inserts
from rowferry.operators.push import Push, apply_checked, push
from rowferry.sources.database import Database
from rowferry.sources.ndjson import number_lines, with_file_splits
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import materialize
from rowferry.streaming.batches import BatchTable, StreamJob, commit_all, foreach_batch
from rowferry.streaming.loads import MergeOnReadTable, unapplied_lines_table

Commits = dict[BatchTable, DataFrame]


def push_arriving_files(
    database: Database, name: str, input_dir: str, request: Push, out: OutputFolder
) -> StreamJob:
    """Apply files as they arrive, in file name order within a batch. Rejected lines are written to ``unapplied``.

    Lines matched by primary key are validated individually, and only the affected keys are written.
    Updates and deletes that can match multiple rows rewrite the table and are validated per batch: any key
    violation rejects the whole batch. A truncate runs once, before the first file. Unless it cascades or
    disables foreign keys, it raises ``PushRefused`` if it would leave orphaned rows.
    """
    table = database.catalog.table(name)
    unapplied_table = unapplied_lines_table(out)
    if request.mode == "truncate":
        truncated_tables = push(
            database,
            name,
            empty_dataframe(out.spark, "line_no bigint, line_text string"),
            request,
        )
        out.tables(
            {
                table_name: rows
                for table_name, rows in truncated_tables.items()
                if table_name != name
            }
        )
        database = database.with_tables(truncated_tables)
    matches_full_key = (
        bool(table.keys) and request.keys is None and not request.partial_keys
    )
    if request.mode in ("update", "delete") and not matches_full_key:
        sink = _OverwriteSink(database, name, request, out)
    else:
        sink = (
            _KeyedSink(database, name, request, out)
            if table.keys
            else _AppendSink(database, name, out)
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        changes, commits = sink.apply(request.parse(table, lines), batch_id)
        commit_all(batch_id, commits | {unapplied_table: changes.unapplied()})

    stream = with_file_splits(
        out.spark.readStream.text(input_dir, recursiveFileLookup=True)
    )
    return StreamJob(
        foreach_batch(
            stream, out, process_batch, store=partial(number_lines, across_files=True)
        ),
        sink.read,
    )


class _AppendSink:
    """Append-only sink for a table without a primary key."""

    def __init__(self, database: Database, name: str, out: OutputFolder):
        self._database = database
        self._added = BatchTable(out, name, database.catalog.table(name).schema)

    def read(self) -> DataFrame:
        return self._database.read(self._added.name).unionByName(self._added.read())

    def apply(self, changes: ChangeSet, batch_id: int) -> tuple[ChangeSet, Commits]:
        changes = constraints.check_inserted_references(changes, self._database)
        return changes, {self._added: changes.new_rows()}


class _KeyedSink:
    """Sink for changes that each identify a single row by primary key."""

    def __init__(self, database: Database, name: str, request: Push, out: OutputFolder):
        self._database, self._request = database, request
        self._overlay = MergeOnReadTable.on(
            database.read(name), database.catalog.table(name), out
        )

    def read(self) -> DataFrame:
        return self._overlay.read()

    def apply(self, changes: ChangeSet, batch_id: int) -> tuple[ChangeSet, Commits]:
        affected_keys = materialize(changes.keyed().select("_key").distinct())
        existing_rows = materialize(self._overlay.read(batch_id, among=affected_keys))
        if not self._request.disable_constraints:
            current_db = self._database.with_tables(
                {changes.table.name: self._overlay.read(batch_id)}
            )
            changes = self._with_references_checked(changes, current_db)
        commits = {
            self._overlay.changed: self._overlay.changes(
                affected_keys, apply_in_order(existing_rows, changes)
            )
        }
        if self._request.mode in ("insert", "truncate"):
            changes = skip_existing_inserts(existing_rows, changes)
        return changes, commits

    def _with_references_checked(
        self, changes: ChangeSet, current_db: Database
    ) -> ChangeSet:
        """Validate foreign keys, iterating on self-references since a rejected row can orphan others in its batch."""
        name = changes.table.name
        mode = self._request.mode
        if mode == "delete":
            return constraints.check_deleted_parents(changes, current_db).materialized()
        if mode in ("update", "upsert"):
            changes = constraints.check_updated_references(
                changes, current_db
            ).materialized()
        needs_check = mode != "update"
        while needs_check:
            candidate_db = current_db.with_tables(
                {name: insert(current_db.read(name), changes)}
            )
            before = changes
            changes = constraints.check_inserted_references(
                changes, candidate_db
            ).materialized()
            is_recursive = any(
                relation.is_recursive
                for relation in current_db.catalog.parents_of(name)
            )
            needs_check = (
                is_recursive and changes.applied().count() < before.applied().count()
            )
        return changes


class _OverwriteSink:
    """Sink that writes a full new version of the table for each batch."""

    def __init__(self, database: Database, name: str, request: Push, out: OutputFolder):
        self._database, self._request = database, request
        self._versions = BatchTable(out, name, database.catalog.table(name).schema)

    def read(self, before: float = math.inf) -> DataFrame:
        if latest := self._versions.batch_ids(before)[-1:]:
            return self._versions.read_batches(latest).drop("_batch")
        return self._database.read(self._versions.name)

    def apply(self, changes: ChangeSet, batch_id: int) -> tuple[ChangeSet, Commits]:
        current_db = self._database.with_tables(
            {changes.table.name: self.read(batch_id)}
        )
        try:
            return changes, {
                self._versions: apply_checked(current_db, changes, self._request)[
                    changes.table.name
                ]
            }
        except PushRefused:
            return changes.failing("push_refused", "true"), {}
