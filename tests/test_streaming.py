"""Streaming tests for mid-batch interruptions, varying micro-batch boundaries and incremental file ingestion."""

import datetime
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowferry import PushLog
from rowferry.operators.push_log import LINES_SCHEMA, REQUESTS_SCHEMA
from rowferry.streaming.arrivals import foreach_log_batch
from rowferry.streaming.batches import BatchTable
from rowferry.streaming.files import push_arriving_files
from rowferry.streaming.holding import buffer_child_inserts
from rowferry.streaming.loads import replicate, route_lines
from rowferry.streaming.requests import apply_request_stream
from tests.model import pulls, pushes
from tests.small_tables import ITEM, RELATIONS, create_database, table
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_records,
    count_scanned_rows,
    collect_sorted_tuples,
)

START_TIME = datetime.datetime(2025, 1, 1)


def assert_outputs_match(children, out):
    for name in ("released", "expired"):
        expected = [
            child
            for child in children
            if (child["outcome"] == "expired") == (name == "expired")
        ]
        assert_same_rows(
            collect_records(out.spark.read.parquet(out.path(name)).drop("line_text")),
            expected,
        )


def create_streaming_log(spark, input_dir, *push_specs):
    """Create a streaming log from (table, mode, *match_columns) specs, with push IDs from 0 and one file per batch."""
    input_dir.mkdir()
    requests = [
        (push_id, START_TIME, *spec[:2], False, spec[2:] or None)
        for push_id, spec in enumerate(push_specs)
    ]
    lines_df = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    return PushLog(create_df(spark, requests, REQUESTS_SCHEMA), lines_df)


def write_input_batch(input_dir, *lines):
    rows = [
        (
            push_id,
            line_no,
            START_TIME + datetime.timedelta(hours=hour),
            json.dumps(payload),
        )
        for push_id, line_no, hour, payload in lines
    ]
    pq.write_table(
        create_arrow_table(rows, LINES_SCHEMA),
        input_dir / f"{len(list(input_dir.iterdir())):03}.parquet",
    )


def test_late_parent_releases_expired_child(spark, warehouse, out, tmp_path):
    log = create_streaming_log(
        spark, input_dir := tmp_path / "inbox", ("tag", "insert"), ("box", "insert")
    )

    def run_and_collect_outcomes():
        job = buffer_child_inserts(
            warehouse, log, RELATIONS[1], datetime.timedelta(hours=5), out
        )
        assert_outputs_match(
            children := collect_records(job.drain().orderBy("line_no")), out
        )
        return [
            (child["outcome"], child["released_at"] and child["released_at"].hour)
            for child in children
        ]

    write_input_batch(
        input_dir, (0, 1, 1, {"id": 5, "box_id": 7}), (0, 2, 2, {"id": 6, "box_id": 1})
    )
    write_input_batch(input_dir, (0, 3, 9, {"id": 7, "box_id": 8}))
    assert run_and_collect_outcomes() == [
        ("expired", None),
        ("ready", 2),
        ("expired", None),
    ]
    write_input_batch(input_dir, (1, 1, 3, {"id": 7}))
    assert run_and_collect_outcomes() == [
        ("waited", 3),
        ("ready", 2),
        ("expired", None),
    ]
    decisions_df = spark.read.parquet(out.path("decisions")).select(
        "_batch", "line_no", "outcome"
    )
    assert collect_sorted_tuples(decisions_df) == [
        (0, 2, "ready"),
        (1, 1, "expired"),
        (2, 1, "waited"),
    ]


def test_late_invalid_line_rolls_back_subsequent_inserts_and_deletes(
    spark, out, tmp_path
):
    database = create_database(spark, {table("tally", n="integer"): [(1,), (1,)]})
    requests = (
        ("tally", "insert"),
        ("tally", "delete", "n"),
        ("tally", "insert"),
        ("tally", "delete", "n"),
    )
    log = create_streaming_log(spark, input_dir := tmp_path / "inbox", *requests)

    def run_and_collect_lineage():
        return collect_sorted_tuples(
            apply_request_stream(database, log, "tally", out, lineage=True).drain()
        )

    write_input_batch(
        input_dir,
        (0, 1, 0, {"n": 2}),
        (0, 3, 0, {"n": 3}),
        (1, 2, 0, {"n": 1}),
        (1, 3, 0, {"n": 2}),
    )
    write_input_batch(
        input_dir, (2, 1, 0, {"n": 1}), (3, 1, 0, {"n": 2}), (0, 1, 0, {"n": 2})
    )
    assert run_and_collect_lineage() == [
        (1, 2, None),
        (1, None, 1),
        (1, None, 1),
        (2, 0, 1),
        (3, 0, None),
    ]
    write_input_batch(input_dir, (0, 2, 0, {"n": "bad"}), (1, 1, 0, {}))
    assert run_and_collect_lineage() == [
        (1, 2, None),
        (1, None, None),
        (1, None, None),
        (2, 0, 3),
    ]
    assert (
        collect_sorted_tuples(
            apply_request_stream(database, log, "tally", out).result()
        )
        == [(1,)] * 3
    )
    unapplied_df = spark.read.parquet(out.path("unapplied")).select(
        "push_id", "line_no"
    )
    assert collect_sorted_tuples(unapplied_df) == [
        (0, 2),
        (0, 3),
        (1, 1),
        (1, 2),
        (1, 3),
    ]


def test_delete_after_truncate_does_not_rewrite_existing_rows(spark, out, tmp_path):
    database = create_database(
        spark, {table("tally", n="integer"): [(1,), (2,), (2,), (None,)]}
    )
    requests = ("tally", "delete", "n"), ("tally", "truncate"), ("tally", "delete", "n")
    log = create_streaming_log(spark, input_dir := tmp_path / "inbox", *requests)

    def run_and_collect_lineage():
        return collect_sorted_tuples(
            apply_request_stream(database, log, "tally", out, lineage=True).drain()
        )

    write_input_batch(
        input_dir,
        (1, 1, 0, {"n": 2}),
        (2, 1, 0, {"n": 2}),
        (2, 1, 0, {"n": 2}),
        (2, 2, 0, {"n": None}),
    )
    assert run_and_collect_lineage() == [
        (1, None, 1),
        (2, 1, 2),
        (2, None, 1),
        (2, None, 1),
        (None, None, 1),
    ]
    assert spark.read.parquet(out.path("tally/_batch=0")).count() == 1
    write_input_batch(input_dir, (0, 2, 0, {"n": 2}))
    assert run_and_collect_lineage() == [
        (1, None, 1),
        (2, 1, 2),
        (2, None, 0),
        (2, None, 0),
        (None, None, 1),
    ]
    write_input_batch(input_dir, (0, 1, 0, {"n": "bad"}))
    assert run_and_collect_lineage() == [
        (1, None, 1),
        (2, 1, 2),
        (2, None, 1),
        (2, None, 1),
        (None, None, 1),
    ]


@pytest.mark.parametrize(
    ("options", "expected"), [({}, [(0,)]), ({"strays": True}, [(0,), (1,), (9,)])]
)
def test_batch_includes_unmatched_lines_only_when_enabled(
    spark, out, tmp_path, options, expected
):
    log, seen = (
        create_streaming_log(
            spark,
            input_dir := tmp_path / "inbox",
            ("item", "insert"),
            ("box", "insert"),
        ),
        [],
    )

    def process_batch(batch_log, batch_id):
        seen.extend(collect_sorted_tuples(batch_log.lines.select("push_id")))

    write_input_batch(
        input_dir, *((push_id, 1, 0, {"id": 5}) for push_id in (0, 0, 1, 9))
    )
    foreach_log_batch(log.to_tables(["item"]), out, process_batch, **options).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert seen == expected


def test_each_destination_reads_only_its_own_lines(
    spark, warehouse, out, tmp_path, monkeypatch
):
    log = create_streaming_log(
        spark,
        input_dir := tmp_path / "inbox",
        ("item", "insert"),
        ("box", "upsert"),
        ("item", None),
    )
    scan_counts = {}
    original_commit = BatchTable.commit

    def record_scan_and_commit(batch_table, df, batch_id):
        scan_counts[batch_table.name, batch_id] = count_scanned_rows(df)
        original_commit(batch_table, df, batch_id)

    monkeypatch.setattr(BatchTable, "commit", record_scan_and_commit)
    write_input_batch(
        input_dir,
        *((push_id, 1, 0, {"id": 5}) for push_id in (0, 0, 1, 2, 9)),
        (0, 2, 0, {"id": 6}),
        (1, 2, 0, None),
    )
    write_input_batch(input_dir)
    assert collect_sorted_tuples(route_lines(log, warehouse.catalog, out).drain()) == [
        ("box", "upsert", 1, 1),
        ("item", "insert", 2, 1),
        ("quarantine", "bad_request", 2, 2),
        ("quarantine", "malformed", 1, 1),
    ]
    assert {batch_id for _, batch_id in scan_counts} == {0, 1}
    counts_by_destination = {
        name: row_count for (name, _), row_count in scan_counts.items() if row_count
    }
    assert counts_by_destination == {
        "changes/item": 2,
        "changes/box": 1,
        "quarantine": 3,
    }


def test_applies_mixed_mode_requests_to_keyed_table(spark, out, tmp_path):
    requests = (
        ("item", "delete"),
        ("item", "insert"),
        ("item", "update", "qty"),
        ("item", "upsert"),
    )
    log = create_streaming_log(spark, input_dir := tmp_path / "inbox", *requests)

    def run_and_collect_results():
        result_df = apply_request_stream(
            create_database(spark, {ITEM: [(1, "a", 10)]}), log, "item", out
        ).drain()
        return collect_sorted_tuples(result_df), collect_sorted_tuples(
            spark.read.parquet(out.path("unapplied")).select("reason")
        )

    write_input_batch(
        input_dir,
        (1, 1, 0, {"id": 1}),
        (1, 2, 0, {"id": 2}),
        (2, 1, 0, {"qty": 1, "name": "z"}),
    )
    assert run_and_collect_results() == (
        [(1, "a", 10)],
        [("duplicate_key",), ("push_stopped",)],
    )
    write_input_batch(input_dir, (0, 1, 0, {"id": 1}), (3, 1, 0, {"id": 2, "qty": 7}))
    assert run_and_collect_results() == ([(1, "z", 1), (2, "z", 7)], [])


def test_replica_is_correct_after_compaction(spark, warehouse, out, tmp_path):
    log = create_streaming_log(
        spark, input_dir := tmp_path / "inbox", ("item", "upsert")
    )
    for line_no in range(18, 0, -1):
        write_input_batch(
            input_dir,
            (0, line_no, 0, {"id": 3 + line_no % 2, "qty": line_no}),
            (0, 99, 0, {"id": "bad"}),
        )
    assert collect_sorted_tuples(
        replicate(warehouse.read("item"), log, ITEM, out).drain()
    )[2:] == [(3, None, 18), (4, None, 17)]
    assert (
        len(out.names_in("item")) == 18
        and spark.read.parquet(out.path("item/_batch=17")).count() == 1
    )
    assert collect_sorted_tuples(
        spark.read.parquet(out.path("unapplied")).select("line_no")
    ) == [(99,)]


def test_keyed_table_reads_from_latest_snapshot(spark, out):
    batch_table = BatchTable(out, "item", ITEM.schema, keys=["id"], snapshot_every=3)
    for batch_id in range(5):
        batch_table.commit(
            create_df(
                spark, [(batch_id, "own", 1), (9, "shared", batch_id)], ITEM.schema
            ),
            batch_id,
        )
    assert collect_sorted_tuples(batch_table.read()) == [
        *((batch_id, "own", 1) for batch_id in range(5)),
        (9, "shared", 4),
    ]
    assert collect_sorted_tuples(batch_table.read(before=2)) == [
        (0, "own", 1),
        (1, "own", 1),
        (9, "shared", 1),
    ]
    assert {file.split("/")[-2] for file in batch_table.read().inputFiles()} == {
        "_batch=3",
        "_batch=4",
    }


def run_streaming_push(database, table_name, request, out, input_dir, *files):
    """Ingest files one at a time with descending filenames. Return the table rows and reasons for unapplied lines."""
    input_dir.mkdir()
    for file_index, lines in enumerate(files):
        (input_dir / f"{9 - file_index}").write_text(
            "".join(f"{line}\n" for line in lines)
        )
        result_df = push_arriving_files(
            database, table_name, str(input_dir), request, out
        ).drain()
    return collect_sorted_tuples(result_df), sorted(
        line["reason"]
        for line in collect_records(out.spark.read.parquet(out.path("unapplied")))
    )
