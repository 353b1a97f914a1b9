"""Synchronize a mirror table with its source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowferry.functions.sql import membership_flags
from rowferry.model import TableSpec
from rowferry.operators import compare
from rowferry.operators.changes import ChangeSet
from rowferry.operators.frames import extend, union_all
from rowferry.operators.lines import mode_in
from rowferry.operators.mutate import apply_in_order
from rowferry.operators.push import Push
from rowferry.session import side_by_side
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import materialize

CHANGE_MODES = ("insert", "update", "delete")


def write_change_sets(
    row_changes: DataFrame, table: TableSpec, out: OutputFolder
) -> dict[str, str]:
    """Write ``row_changes`` as one NDJSON folder per mode. Each line contains only its supplied columns."""

    def write_change_set(mode: str) -> str:
        mode_changes = extend(
            row_changes.where(mode_in(mode)),
            supplied=membership_flags(table.names, "supplied"),
        ).drop("push_mode")
        return out.lines(f"changes/{mode}", mode_changes, only="supplied")

    return side_by_side(out.spark, write_change_set, CHANGE_MODES)


def synchronize(
    source: DataFrame, mirror: DataFrame, table: TableSpec, out: OutputFolder
) -> ChangeSet:
    """Write the minimal change sets that make the mirror match the source, apply those files and verify the result.

    The updated table is written as ``mirror``. Returns the changes as read back from the files.
    """
    folders = write_change_sets(
        materialize(compare.row_changes(source, mirror, table)), table, out
    )

    def read_change_set(mode: str) -> ChangeSet:
        lines = out.spark.read.text(folders[mode]).toDF("line_text")
        return Push(mode).parse(
            table, extend(lines, line_no="monotonically_increasing_id()")
        )

    # Each key appears on only one line, so line order does not matter and the three pushes can be applied together.
    change_sets = side_by_side(out.spark, read_change_set, CHANGE_MODES).values()
    changes = ChangeSet(
        table,
        union_all(change_set.pushes for change_set in change_sets),
        union_all(change_set.lines for change_set in change_sets),
    )
    compare.verify_equal(
        source, out.table("mirror", apply_in_order(mirror, changes)), "the mirror"
    )
    return changes


def refresh_incrementally(
    source: DataFrame,
    mirror: DataFrame,
    table: TableSpec,
    version_column: str,
    out: OutputFolder,
) -> DataFrame:
    """Pull rows whose ``version_column`` is at or above the mirror's high-water mark, and upsert them as full rows.

    The new high-water mark is saved last, so it is never ahead of the table.
    """
    high_water_mark = compare.high_water_mark(mirror, table, version_column)
    pulled = out.ndjson(
        "pulled", compare.changed_since(source, table, version_column, high_water_mark)
    )
    refreshed = out.table("mirror", compare.replace_rows(mirror, pulled, table))
    out.document(
        "mark.json",
        {version_column: compare.high_water_mark(refreshed, table, version_column)},
    )
    return refreshed
