"""Push jobs: apply records from the push log to their target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.sql import join_with_commas, key_from_columns, string_array
from rowferry.operators import compare, conflicts, constraints, mutate
from rowferry.operators.frames import (
    extend,
    with_match_flag,
    select_non_null_keys,
    look_up,
    aggregate_by,
)
from rowferry.plans.film_hire import (
    COPIES,
    FILMS,
    MEMBERS,
    PAYMENTS,
    RENTALS,
    database,
    read_push_log,
    read_primary_key_pushes,
    stored,
)
from rowferry.replay.run import replay
from rowferry.sources.database import Database
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import materialize
from rowferry.workflows.loading import (
    dispatch_pushes,
    publish_push,
    resume_updates,
    run_inserts,
    update_until_faults,
)
from rowferry.workflows.mirroring import write_change_sets


def push_insert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply insert pushes to rentals. Each push stops at its first invalid line, orphan or duplicate key."""
    out = OutputFolder.reserved(spark, output, "push_insert", data_dir)
    return run_inserts(
        read_push_log(spark, data_dir), database(spark, data_dir), "rentals", out
    )


def push_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply partial updates to members by primary key. Each push stops at its first invalid line or orphan."""
    out = OutputFolder.reserved(spark, output, "push_update", data_dir)
    changes = read_primary_key_pushes(spark, data_dir, MEMBERS, "update")
    changes = constraints.check_updated_references(
        changes, database(spark, data_dir)
    ).stop_at_first_fault()
    return publish_push(
        mutate.update(stored(spark, data_dir, MEMBERS), changes), changes, out
    )


def push_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete rentals by key. Each push stops at its first invalid line or, if it enforces constraints, paid rental."""
    out = OutputFolder.reserved(spark, output, "push_delete", data_dir)
    changes = read_primary_key_pushes(spark, data_dir, RENTALS, "delete")
    changes = constraints.check_deleted_parents(
        changes, database(spark, data_dir)
    ).stop_at_first_fault()
    return publish_push(
        mutate.delete(stored(spark, data_dir, RENTALS), changes), changes, out
    )


def push_truncate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload payments from the latest truncate push, stopping at its first invalid line or orphan."""
    out = OutputFolder.reserved(spark, output, "push_truncate", data_dir)
    truncate_log = read_push_log(spark, data_dir).last_truncate("payments")
    changes = truncate_log.changes(PAYMENTS)
    changes = constraints.check_inserted_references(
        changes, database(spark, data_dir)
    ).stop_at_first_fault()
    payments = (
        stored(spark, data_dir, PAYMENTS)
        if truncate_log.requests.isEmpty()
        else changes.new_rows()
    )
    return publish_push(payments, changes, out)


def push_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply upsert pushes to films: insert new keys and update only the supplied columns of existing rows."""
    out = OutputFolder.reserved(spark, output, "push_upsert", data_dir)
    changes = read_primary_key_pushes(
        spark, data_dir, FILMS, "upsert"
    ).stop_at_first_fault()
    films = mutate.apply_in_order(stored(spark, data_dir, FILMS), changes)
    return publish_push(films, changes, out)


def push_dispatch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all logged pushes to members in arrival order, each according to its mode."""
    out = OutputFolder.reserved(spark, output, "push_dispatch", data_dir)
    return dispatch_pushes(
        read_push_log(spark, data_dir), stored(spark, data_dir, MEMBERS), MEMBERS, out
    )


def replay_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the full log across all tables with serial execution semantics and return each push's outcome."""
    out = OutputFolder.reserved(spark, output, "replay_database", data_dir)
    replay_result = replay(
        Database.in_folder(spark, data_dir), read_push_log(spark, data_dir)
    )
    output_tables = replay_result.tables | {
        "unapplied": replay_result.unapplied,
        "outcomes": replay_result.outcomes,
    }
    return out.tables(output_tables)["outcomes"]


def push_key_override_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update members using email as the match key, allowing member_id to change, and flag duplicate or null IDs."""
    changes = (
        read_push_log(spark, data_dir)
        .in_modes("update")
        .by_override("email")
        .changes(MEMBERS)
        .stop_at_first_fault()
    )
    members = stored(spark, data_dir, MEMBERS).selectExpr(
        "member_id AS old_member_id", "*"
    )
    updated = materialize(mutate.update(members, changes))
    duplicate_keys = aggregate_by(
        select_non_null_keys(updated, MEMBERS.keys), ["_key"], holders="count(*)"
    ).where("holders > 1")
    return extend(
        with_match_flag(updated, "member_id", duplicate_keys, "key_clash"),
        key_clash="key_clash OR member_id IS NULL",
    )


def push_key_override_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete from payments, which has no primary key, using the match columns specified by each push."""
    out = OutputFolder.reserved(spark, output, "push_key_override_delete", data_dir)
    changes = (
        read_push_log(spark, data_dir)
        .in_modes("delete")
        .by_override()
        .changes(PAYMENTS)
        .stop_at_first_fault()
    )
    return publish_push(
        mutate.delete(stored(spark, data_dir, PAYMENTS), changes), changes, out
    )


def push_member_rental_deletes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete rentals by a non-key column, e.g. all of a member's rentals with a single line."""
    out = OutputFolder.reserved(spark, output, "push_member_rental_deletes", data_dir)
    changes = (
        read_push_log(spark, data_dir)
        .in_modes("delete")
        .by_override()
        .changes(RENTALS)
        .stop_at_first_fault()
    )
    return publish_push(
        mutate.delete(stored(spark, data_dir, RENTALS), changes), changes, out
    )


def push_copy_inserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert copies, checking a composite primary key and two foreign keys. A push may disable foreign key checks."""
    out = OutputFolder.reserved(spark, output, "push_copy_inserts", data_dir)
    return run_inserts(
        read_push_log(spark, data_dir), database(spark, data_dir), "copies", out
    )


def push_partial_key_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update copies by film, copy number or both. A line with a partial key updates every matching row."""
    out = OutputFolder.reserved(spark, output, "push_partial_key_update", data_dir)
    changes = read_primary_key_pushes(
        spark, data_dir, COPIES, "update"
    ).stop_at_first_fault()
    return publish_push(
        mutate.update(stored(spark, data_dir, COPIES), changes), changes, out
    )


def push_partial_key_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete copies by film, copy number or both."""
    out = OutputFolder.reserved(spark, output, "push_partial_key_delete", data_dir)
    changes = read_primary_key_pushes(
        spark, data_dir, COPIES, "delete"
    ).stop_at_first_fault()
    return publish_push(
        mutate.delete(stored(spark, data_dir, COPIES), changes), changes, out
    )


def push_all_or_nothing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply each update push to rentals atomically, rejecting the entire push if any line is invalid."""
    out = OutputFolder.reserved(spark, output, "push_all_or_nothing", data_dir)
    changes = read_primary_key_pushes(
        spark, data_dir, RENTALS, "update"
    ).all_or_nothing()
    rentals = mutate.update(stored(spark, data_dir, RENTALS), changes)
    return publish_push(rentals, changes, out, refused=changes.first_faults())


def push_insert_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert valid rentals, quarantine rejected lines and return each line's outcome."""
    out = OutputFolder.reserved(spark, output, "push_insert_quarantine", data_dir)
    rentals = stored(spark, data_dir, RENTALS)
    changes = read_push_log(spark, data_dir).in_modes("insert").changes(RENTALS)
    changes = constraints.check_inserted_references(changes, database(spark, data_dir))
    changes = conflicts.skip_duplicate_keys(rentals, changes)
    quarantine = changes.unapplied().withColumnRenamed("reason", "outcome")
    out.tables({"rentals": mutate.insert(rentals, changes), "quarantine": quarantine})
    return changes.lines.selectExpr(
        "push_id",
        "line_no",
        "IF(fault NOT IN ('orphan', 'duplicate_key'), NULL, data.rental_id) AS rental_id",
        "coalesce(fault, 'inserted') AS outcome",
    )


def push_serial_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run insert pushes to rentals as serial transactions and report which commit. Retries may conflict on keys."""
    out = OutputFolder.reserved(spark, output, "push_serial_transactions", data_dir)
    rentals = stored(spark, data_dir, RENTALS)
    changes = read_push_log(spark, data_dir).in_modes("insert").changes(RENTALS)
    changes = conflicts.insert_serially(rentals, changes, atomic=True)
    publish_push(mutate.insert(rentals, changes), changes, out)
    return conflicts.transaction_outcomes(changes)


def push_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply updates to rentals, then resume failed pushes without overwriting changes from later pushes."""
    out = OutputFolder.reserved(spark, output, "push_resume", data_dir)
    changes = read_primary_key_pushes(spark, data_dir, RENTALS, "update").materialized()
    first_run, stop_points = update_until_faults(
        stored(spark, data_dir, RENTALS), changes, out
    )
    return resume_updates(first_run, stop_points, changes, out)


def push_net_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the inserts, updates and deletes on rentals into at most one net change per key."""
    out = OutputFolder.reserved(spark, output, "push_net_changes", data_dir)
    changes = read_primary_key_pushes(
        spark, data_dir, RENTALS, "insert", "update", "delete"
    ).stop_at_first_fault()
    affected_keys = changes.keyed().select("_key").distinct()
    affected_rows = materialize(
        look_up(
            stored(spark, data_dir, RENTALS),
            key_from_columns(RENTALS.keys),
            affected_keys,
            "left_semi",
        )
    )
    net_changes = materialize(
        compare.row_changes(
            mutate.apply_in_order(affected_rows, changes), affected_rows, RENTALS
        )
    )
    write_change_sets(net_changes, RENTALS, out)
    changed_columns_expr = join_with_commas(
        f"array_except(supplied, {string_array(RENTALS.keys)})"
    )
    return net_changes.selectExpr(
        *RENTALS.names,
        "push_mode AS net_mode",
        f"IF(push_mode = 'update', {changed_columns_expr}, NULL) AS changed_columns",
    )


def push_keyless_top_up(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load payments idempotently by appending only the missing occurrences of each row."""
    out = OutputFolder.reserved(spark, output, "push_keyless_top_up", data_dir)
    changes = (
        read_push_log(spark, data_dir)
        .in_modes("insert")
        .changes(PAYMENTS)
        .stop_at_first_fault()
    )
    payments = stored(spark, data_dir, PAYMENTS)
    missing_counts = out.table("counts", mutate.count_missing_copies(payments, changes))
    publish_push(mutate.append_missing_copies(payments, missing_counts), changes, out)
    return missing_counts
