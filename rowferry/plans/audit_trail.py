"""Audit trail jobs that reconstruct the history of the members table from the update log."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import history
from rowferry.operators.changes import ChangeSet
from rowferry.operators.pull_log import typed_pulls
from rowferry.plans.film_hire import (
    MEMBERS,
    pull_requests,
    read_primary_key_pushes,
    stored,
)
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import materialize

LOST_UPDATE_WINDOW = datetime.timedelta(hours=24)


def _load_members_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ChangeSet]:
    return (
        stored(spark, data_dir, MEMBERS),
        read_primary_key_pushes(
            spark, data_dir, MEMBERS, "update"
        ).stop_at_first_fault(),
    )


def row_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build full row versions with validity periods (SCD Type 2) from members and their partial updates."""
    output_folder = OutputFolder.reserved(spark, output, "row_history", data_dir)
    return output_folder.table(
        "history",
        history.build_row_history(*_load_members_and_updates(spark, data_dir)),
    )


def push_undo_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the values that each update push overwrites, and write the undo log that would roll it back."""
    output_folder = OutputFolder.reserved(spark, output, "push_undo_log", data_dir)
    diffs_df = materialize(
        history.compute_push_diffs(*_load_members_and_updates(spark, data_dir))
    )
    output_folder.lines(
        "undo", history.build_undo_lines(diffs_df, MEMBERS), only="_restores"
    )
    return history.explode_cell_changes(diffs_df, MEMBERS)


def push_lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that one push wrote and another overwrote within a day, to detect conflicting writers."""
    return history.find_lost_updates(
        *_load_members_and_updates(spark, data_dir), within=LOST_UPDATE_WINDOW
    )


def pull_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member row as of the request time for each logged primary key lookup."""
    pulls_df = typed_pulls(pull_requests(spark, data_dir), MEMBERS)
    key_pulls_df = pulls_df.where("verdict = 'ok' AND match_on = array('member_id')")
    lookups_df = materialize(
        key_pulls_df.selectExpr("pull_id", "received_at", "data.member_id AS _key")
    )
    return history.get_rows_as_of(
        *_load_members_and_updates(spark, data_dir), lookups_df
    )
