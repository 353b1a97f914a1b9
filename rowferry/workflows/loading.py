"""Run logged pushes against a table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from rowferry.errors import DatabaseError, RequestError
from rowferry.functions.sql import key_from_columns, pack_struct, quote_identifier
from rowferry.jdbc.connection import JdbcSource
from rowferry.jdbc.describe import describe_table, generated_columns
from rowferry.jdbc.reader import read_in_ranges
from rowferry.jdbc.writer import apply_changes
from rowferry.model import TableSpec
from rowferry.operators import mutate
from rowferry.operators.changes import ChangeSet, supplies
from rowferry.operators.conflicts import insert_serially
from rowferry.operators.constraints import check_inserted_references
from rowferry.operators.frames import extend, look_up, collect_scalar, skew_join
from rowferry.operators.lines import mode_in
from rowferry.operators.push import Push
from rowferry.operators.push_log import PushLog
from rowferry.sources.database import Database
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import materialize

DISPATCHED_MODES = ("insert", "update", "delete", "truncate")


def publish_push(
    df: DataFrame, changes: ChangeSet, out: OutputFolder, /, **reports: DataFrame
) -> DataFrame:
    """Write the updated table, the ``unapplied`` lines with their reasons and any reports; return the table."""
    return out.tables(
        {changes.table.name: df, "unapplied": changes.unapplied(), **reports}
    )[changes.table.name]


def run_inserts(
    log: PushLog, database: Database, table_name: str, out: OutputFolder
) -> DataFrame:
    """Run a keyed table's insert pushes in arrival order, each until an invalid line, orphan row or duplicate key."""
    target = database.read(table_name)
    changes = log.in_modes("insert").changes(database.catalog.table(table_name))
    changes = insert_serially(
        target, check_inserted_references(changes, database), atomic=False
    )
    return publish_push(mutate.insert(target, changes), changes, out)


def dispatch_pushes(
    log: PushLog, target: DataFrame, table: TableSpec, out: OutputFolder
) -> DataFrame:
    """Apply the table's pushes by primary key in arrival order, each in its own mode and up to its first invalid line.

    Pushes with a missing or unsupported mode are reported in ``refused``. Lines before the last truncate are marked
    ``superseded`` and skipped, because they cannot affect the result.
    """
    log = log.to_tables([table.name]).by_primary_key()
    is_rejected = f"({mode_in(*DISPATCHED_MODES)}) IS NOT TRUE"
    changes = (
        log.changes(table).failing("push_refused", is_rejected).stop_at_first_fault()
    )
    if not log.in_modes("truncate").requests.isEmpty():
        target = target.limit(0)
        changes = changes.failing(
            "superseded", log.precedes_last_truncate(table.name, within="seq")
        )
    rejected = log.requests.where(is_rejected).selectExpr(
        "push_id",
        "push_mode",
        "IF(push_mode IS NULL, 'no_mode', 'unsupported_mode') AS reason",
    )
    updated = mutate.apply_in_order(target, changes)
    return publish_push(
        updated, mutate.skip_existing_inserts(target, changes), out, refused=rejected
    )


def push_modes_to_database(
    source: JdbcSource, log: PushLog, table_name: str, modes: Sequence[str]
) -> None:
    """Apply a table's logged pushes over JDBC, with one change set and one commit per mode, in the order given.

    Each push stops at its first invalid line. Inserts of existing keys are skipped.
    """
    changes = (
        log.in_modes(*modes)
        .by_primary_key()
        .changes(describe_table(source, table_name))
        .stop_at_first_fault()
    )
    for mode in modes:
        apply_changes(source, changes.in_modes(mode), Push(mode), skip_existing=True)


def insert_with_generated_keys(
    source: JdbcSource, log: PushLog, table_name: str, out: OutputFolder
) -> None:
    """Run insert pushes against a database table that generates the primary key for lines that omit it.

    Each push stops at its first invalid line, null key or duplicate key, and the remaining lines go to ``unapplied``.
    To avoid collisions, generated keys start above every key in the table or on a valid line, and increase in line
    order. All rows are committed atomically. A commit marker is then written to ``out``, so a rerun with the same
    output folder is a no-op.
    """
    table = describe_table(source, table_name)
    if len(table.keys) != 1 or table.keys[0] not in generated_columns(
        source, table_name
    ):
        raise RequestError(
            f"the primary key of {table_name!r} is not one generated column"
        )
    if out.has("committed.json"):
        return
    key = table.keys[0]
    quoted_key = quote_identifier(table.keys[0])
    changes = replace(
        log.in_modes("insert").changes(replace(table, keys=())), table=table
    ).materialized()
    existing_keys = materialize(read_in_ranges(source, table).selectExpr(quoted_key))
    used_keys = existing_keys.unionByName(
        changes.applied().selectExpr(f"data.{quoted_key}")
    )
    # Null on overflow: if the type's maximum value is already in use, no more keys can be generated.
    next_key = collect_scalar(
        used_keys,
        f"try_cast(coalesce(max({quoted_key}), 0) + 1BD AS {table.types[key].simpleString()})",
    )
    changes = changes.failing(
        "no_key",
        f"data.{quoted_key} IS NULL AND ({supplies(key)} OR {next_key is None})",
    )
    changes = insert_serially(existing_keys, changes, atomic=False)
    out.table("unapplied", changes.unapplied())
    inserted_count = apply_changes(
        source,
        changes,
        Push("insert"),
        number_from={} if next_key is None else {key: next_key},
    )
    out.document("committed.json", {"inserted_rows": inserted_count})


def run_transactions(
    source: JdbcSource, steps: Iterable[tuple[ChangeSet, Push]]
) -> DataFrame:
    """Apply change sets to a database sequentially. On a database error, roll back that change set and continue."""
    report = []
    for step_no, (changes, request) in enumerate(steps, 1):
        try:
            outcome = (
                "committed",
                None,
                apply_changes(
                    source, changes, request, skip_existing=bool(changes.table.keys)
                ),
            )
        except DatabaseError as error:
            outcome = "rolled_back", str(error), 0
        table_name = changes.table.name
        report.append(
            (
                step_no,
                table_name,
                request.mode,
                request.disable_constraints,
                *outcome,
                source.count_rows(table_name),
            )
        )
    return source.spark.createDataFrame(
        report,
        "step_no int, table_name string, push_mode string, disable_constraints boolean, "
        "outcome string, refusal string, affected_rows bigint, rows_after bigint",
    )


def update_until_faults(
    target: DataFrame, changes: ChangeSet, out: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    """Apply each materialized update push up to its first fault. Write and return the table and those faults."""
    updated = mutate.update(target, changes.spread_faults(atomic=False))
    return out.table(f"first_run/{changes.table.name}", updated), out.table(
        "first_run/stops", changes.first_faults()
    )


def resume_updates(
    first_run: DataFrame, first_faults: DataFrame, changes: ChangeSet, out: OutputFolder
) -> DataFrame:
    """Apply the updates that ``update_until_faults`` skipped. The ``resumed`` column flags the rows that change.

    Only keys with a pending line are affected. All valid lines for those keys are reapplied, so a pending line
    cannot overwrite a value that a later line has already set.
    """
    table = changes.table
    pending = skew_join(changes.keyed(), first_faults, ["push_id"]).where(
        "line_no > first_bad_line"
    )
    affected_keys = pending.select("_key").distinct()
    changes_to_reapply = changes.with_lines(
        look_up(
            changes.lines,
            key_from_columns(table.keys, "data"),
            affected_keys,
            "left_semi",
        )
    )
    updated = mutate.update(
        extend(first_run, _before=pack_struct(table.names)), changes_to_reapply
    )
    return publish_push(
        extend(updated, resumed=f"_before <> {pack_struct(table.names)}").drop(
            "_before"
        ),
        changes,
        out,
    )
