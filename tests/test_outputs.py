"""Tests for job side outputs and recovery after an interrupted run."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowferry import OutputFolder
from rowferry.operators.integrity import audit_relations, compare_orphan_counts
from rowferry.plans import film_hire
from rowferry.plans.film_hire import MEMBERS
from rowferry.plans.registry import JOBS
from rowferry.sources.storage import materialize
from rowferry.workflows.mirroring import refresh_incrementally
from tests.model.wire import convert, parse_object
from tests.support import collect_records, read_text_lines, collect_sorted_tuples


def get_part_file_mtimes(out):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(out.root).rglob("part-*")
        if "_staging" not in path.parts
    }


def read_parquet_output(out, name):
    return collect_records(out.spark.read.parquet(out.path(name)))


def read_json_output(out, name, column_types):
    records = map(parse_object, read_text_lines(out.path(name)))
    return [
        {
            field: convert(value, column_types.get(field, "bigint"))
            for field, value in record.items()
        }
        for record in records
    ]


def test_temporary_and_default_outputs_use_checkpoint_dir(spark, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert OutputFolder(spark).root.startswith(str(tmp_path))


def test_failed_write_commits_no_partial_output(spark, out):
    with pytest.raises(Exception, match="stopped"):
        out.table(
            "rows",
            spark.range(0, 8, 1, 4).selectExpr(
                "IF(id = 7, raise_error('stopped'), id) AS id"
            ),
        )
    assert not out.has("rows")
    assert out.table("rows", spark.range(8)).count() == 8


def test_incremental_refresh_is_idempotent(spark, sample, out):
    refreshed_df = JOBS["pull_incremental"](spark, sample.folder, out.root).drop(
        "refreshed"
    )
    watermark = max(
        row["last_update"]
        for row in collect_records(refreshed_df)
        if row["last_update"]
    )
    assert json.loads(Path(out.path("mark.json")).read_text()) == {
        "last_update": watermark.isoformat(timespec="microseconds")
    }
    rerun_df = refresh_incrementally(
        film_hire.stored(spark, sample.folder, MEMBERS),
        refreshed_df,
        MEMBERS,
        "last_update",
        OutputFolder(spark),
    )
    assert collect_sorted_tuples(rerun_df.drop("refreshed")) == collect_sorted_tuples(
        refreshed_df
    )
