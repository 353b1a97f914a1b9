"""Streaming jobs: process stored logs in micro-batches. Rerun with the same ``output`` to resume an interrupted job."""

from __future__ import annotations

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowferry.operators.pull import Pull
from rowferry.operators.pull_log import PULLS_SCHEMA
from rowferry.operators.push_log import LINES_SCHEMA, PushLog
from rowferry.plans.film_hire import (
    MEMBERS,
    PAYMENT_RENTAL,
    PAYMENTS,
    RENTALS,
    database,
    read_push_log,
    stored,
)
from rowferry.sources.database import Database, table_path
from rowferry.sources.outputs import OutputFolder
from rowferry.streaming import holding, loads, monitors, pulls
from rowferry.streaming.batches import read_table_as_stream
from rowferry.streaming.requests import apply_request_stream

NUM_BATCHES = 3
PARENT_TIMEOUT = datetime.timedelta(hours=24)


def _read_table_stream(
    data_dir: str, name: str, schema: StructType | str, out: OutputFolder
) -> DataFrame:
    return read_table_as_stream(
        table_path(out.spark, data_dir, name), schema, out, NUM_BATCHES
    )


def _read_push_log_stream(data_dir: str, out: OutputFolder) -> PushLog:
    return replace(
        read_push_log(out.spark, data_dir),
        lines=_read_table_stream(data_dir, "push_lines", LINES_SCHEMA, out),
    )


def stream_push_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply streaming updates to members, handling out-of-order lines."""
    out = OutputFolder.reserved(spark, output, "stream_push_update", data_dir)
    log = _read_push_log_stream(data_dir, out).in_modes("update").by_primary_key()
    return loads.replicate(stored(spark, data_dir, MEMBERS), log, MEMBERS, out).drain()


def stream_mixed_modes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a replica of members from out-of-order upserts, updates and deletes."""
    out = OutputFolder.reserved(spark, output, "stream_mixed_modes", data_dir)
    log = (
        _read_push_log_stream(data_dir, out)
        .in_modes("upsert", "update", "delete")
        .by_primary_key()
    )
    return loads.replicate(stored(spark, data_dir, MEMBERS), log, MEMBERS, out).drain()


def stream_insert_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming lines to payments, which has no primary key, exactly once despite redelivery and restarts."""
    out = OutputFolder.reserved(spark, output, "stream_insert_once", data_dir)
    log = _read_push_log_stream(data_dir, out)
    return loads.append_lines(
        stored(spark, data_dir, PAYMENTS), log.in_modes("insert"), PAYMENTS, out
    ).drain()


def stream_truncate_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload payments from the latest truncate push, truncating only once across restarts."""
    out = OutputFolder.reserved(spark, output, "stream_truncate_reload", data_dir)
    log = _read_push_log_stream(data_dir, out)
    return loads.reload_table(
        stored(spark, data_dir, PAYMENTS), log, PAYMENTS, out
    ).drain()


def stream_push_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream inserts, deletes and truncates to payments. Each push stops at its first invalid line or orphan.

    Returns every existing or inserted payment with ``added_by`` and ``removed_by`` push lineage for auditing.
    """
    out = OutputFolder.reserved(spark, output, "stream_push_requests", data_dir)
    log = _read_push_log_stream(data_dir, out).in_modes("insert", "delete", "truncate")
    return apply_request_stream(
        database(spark, data_dir), log, "payments", out, lineage=True
    ).drain()


def stream_route_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw lines into typed changes, route them to per-table directories and quarantine invalid lines."""
    out = OutputFolder.reserved(spark, output, "stream_route_lines", data_dir)
    log = _read_push_log_stream(data_dir, out)
    return loads.route_lines(
        log, Database.in_folder(spark, data_dir).catalog, out
    ).drain()


def stream_hourly_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor push throughput by counting lines, bytes and invalid lines per table and hour."""
    out = OutputFolder.reserved(spark, output, "stream_hourly_rates", data_dir)
    log = _read_push_log_stream(data_dir, out)
    return monitors.track_hourly_rates(
        log, Database.in_folder(spark, data_dir).catalog, out
    ).drain()


def stream_push_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the contiguous lines received for each push, so an interrupted sender knows where to resume."""
    out = OutputFolder.reserved(spark, output, "stream_push_progress", data_dir)
    log = _read_push_log_stream(data_dir, out)
    return monitors.track_push_progress(log.lines, out).drain()


def stream_hold_children(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Buffer each payment insert until its parent rental arrives, with a 24-hour timeout."""
    out = OutputFolder.reserved(spark, output, "stream_hold_children", data_dir)
    log = _read_push_log_stream(data_dir, out)
    return holding.buffer_child_inserts(
        database(spark, data_dir), log, PAYMENT_RENTAL, PARENT_TIMEOUT, out
    ).drain()


def stream_pull_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a streaming pull that exports new rentals with a positive fee as NDJSON, partitioned by month."""
    out = OutputFolder.reserved(spark, output, "stream_pull_export", data_dir)
    request = Pull(
        columns=["rental_id", "member_id", "rented_at", "fee"], where="fee > 0"
    )
    rentals = _read_table_stream(data_dir, "rentals", RENTALS.schema, out)
    return pulls.export_by_month(rentals, RENTALS, request, "rented_at", out).drain()


def stream_serve_pulls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve incoming pulls on payments that have no limit or WHERE clause."""
    out = OutputFolder.reserved(spark, output, "stream_serve_pulls", data_dir)
    requests = _read_table_stream(data_dir, "pull_requests", PULLS_SCHEMA, out)
    return pulls.serve_requests(
        stored(spark, data_dir, PAYMENTS), PAYMENTS, requests, out, limited=False
    ).drain()
