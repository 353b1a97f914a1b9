"""Repair jobs: deletes and key changes that must cascade through foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.sql import literal, string_array
from rowferry.functions.text import ascii_lower
from rowferry.operators import cascade, integrity, mutate, rekey
from rowferry.operators.frames import extend, look_up, aggregate_by, union_all
from rowferry.plans import film_hire
from rowferry.plans.film_hire import (
    MEMBERS,
    RENTALS,
    read_mirror_members,
    read_primary_key_pushes,
)
from rowferry.session import side_by_side
from rowferry.sources.database import Database
from rowferry.sources.outputs import OutputFolder


def truncate_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload members from its mirror, truncate all dependent tables and return row counts per table."""
    out = OutputFolder.reserved(spark, output, "truncate_cascade", data_dir)
    db_before = Database.in_folder(spark, data_dir)
    changed_tables = cascade.truncate_with_dependents(
        db_before, "members", read_mirror_members(spark, data_dir)
    )
    db_after = db_before.with_tables(out.tables(changed_tables))

    def count_rows(name: str) -> DataFrame:
        effect = (
            "reloaded"
            if name == "members"
            else "emptied" if name in changed_tables else "kept"
        )
        df = (
            db_before.read(name)
            .selectExpr("true AS is_old")
            .union(db_after.read(name).selectExpr("false"))
        )
        return df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{literal(effect)} AS effect",
            "count_if(is_old) AS rows_before",
            "count_if(NOT is_old) AS rows_after",
        )

    return union_all(map(count_rows, db_before.catalog.names))


def push_unchecked_orphans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply deletes to members and rentals with foreign key checks disabled, then count the resulting orphans."""
    out = OutputFolder.reserved(spark, output, "push_unchecked_orphans", data_dir)
    db_before = Database.in_folder(spark, data_dir)

    def run_deletes(name: str) -> DataFrame:
        changes = read_primary_key_pushes(
            spark, data_dir, db_before.catalog.table(name), "delete"
        ).stop_at_first_fault()
        return out.table(name, mutate.delete(db_before.read(name), changes))

    db_after = db_before.with_tables(
        side_by_side(spark, run_deletes, [MEMBERS.name, RENTALS.name])
    )
    return integrity.compare_orphan_counts(
        db_before, db_after, db_before.catalog.relations
    )


def delete_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply delete pushes to members, cascade recursively to dependent rows and return the deleted rows."""
    out = OutputFolder.reserved(spark, output, "delete_cascade", data_dir)
    deletes = read_primary_key_pushes(
        spark, data_dir, MEMBERS, "delete"
    ).stop_at_first_fault()
    marked_tables = cascade.mark_deletions(
        Database.in_folder(spark, data_dir), "members", deletes.keyed()
    )
    out.tables(
        {name: cascade.get_remaining_rows(df) for name, df in marked_tables.items()}
    )
    deleted_rows = union_all(
        extend(cascade.get_deleted_rows(df, "depth"), table_name=literal(name))
        for name, df in marked_tables.items()
    )
    return deleted_rows.select("table_name", "member_id", "rental_id", "depth")


def prune_orphans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove orphans iteratively until all foreign keys are satisfied and return row counts per table and iteration."""
    out = OutputFolder.reserved(spark, output, "prune_orphans", data_dir)
    marked_tables = cascade.mark_orphans(Database.in_folder(spark, data_dir))
    repaired = {
        name: cascade.get_remaining_rows(df) for name, df in marked_tables.items()
    }
    quarantined = {
        f"quarantine/{name}": cascade.get_deleted_rows(df, "round_no")
        for name, df in marked_tables.items()
    }
    out.tables(repaired | quarantined)
    row_outcomes = [
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"coalesce({cascade.DEPTH}, 0) AS round_no",
            "1 AS rows",
        )
        for name, df in marked_tables.items()
    ]
    zero_counts = spark.sql(
        f"SELECT explode({string_array(marked_tables)}) AS table_name, 0 AS round_no, 0 AS rows"
    )
    return aggregate_by(
        union_all([zero_counts, *row_outcomes]),
        ["table_name", "round_no"],
        row_count="sum(rows)",
    )


def renumber_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Renumber members above the mirror's maximum ID, remap foreign keys and return old and new IDs per rental."""
    out = OutputFolder.reserved(spark, output, "renumber_keys", data_dir)
    database = film_hire.database(spark, data_dir)
    new_keys = rekey.build_sequential_key_map(
        database.read("members"), read_mirror_members(spark, data_dir), "member_id"
    )
    key_map = out.table("id_map", new_keys.toDF("old_member_id", "new_member_id")).toDF(
        *new_keys.columns
    )
    out.tables(rekey.rekey_table(database, "members", key_map))
    rentals = look_up(database.read("rentals"), "member_id", key_map)
    return rentals.selectExpr(
        "rental_id", "member_id AS old_member_id", "new_key AS new_member_id"
    )


def merge_duplicate_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate members by name and email, keeping the lowest ID and remapping foreign keys to it."""
    out = OutputFolder.reserved(spark, output, "merge_duplicate_rows", data_dir)
    database = film_hire.database(spark, data_dir)
    dedup_keys = ["nullif(full_name, '')", f"nullif({ascii_lower('trim(email)')}, '')"]
    duplicates = rekey.build_dedup_key_map(
        database.read("members"), "member_id", dedup_keys
    )
    key_map = out.table("id_map", duplicates.toDF("member_id", "survivor_id")).toDF(
        *duplicates.columns
    )
    out.tables(rekey.merge_duplicates(database, "members", key_map))
    return rekey.count_remapped_references(database, "members", key_map).selectExpr(
        "_key AS member_id",
        "new_key AS survivor_id",
        f"{film_hire.RENTAL_MEMBER.name} AS rentals_moved",
        f"{film_hire.PAYMENT_MEMBER.name} AS payments_moved",
        f"{film_hire.MEMBER_REFERRER.name} AS referrals_moved",
    )
