"""Run a pull against a streaming table, or a stream of pull requests against a static table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from rowferry.functions.sql import quote_identifier
from rowferry.model import Catalog, TableSpec
from rowferry.operators.frames import extend, empty_dataframe
from rowferry.operators.pull import Pull, pull
from rowferry.operators.pull_log import blank_unselected, serve, typed_pulls
from rowferry.sources.database import Database
from rowferry.sources.ndjson import to_json_lines, read_rows
from rowferry.sources.outputs import OutputFolder
from rowferry.streaming.batches import (
    BatchTable,
    StreamJob,
    checkpointed_writer,
    foreach_batch,
)


def export_by_month(
    rows: DataFrame, table: TableSpec, request: Pull, date_col: str, out: OutputFolder
) -> StreamJob:
    """Export each new row matching ``request`` exactly once as NDJSON, partitioned by the month of ``date_col``."""
    pulled_rows = pull(
        Database(out.spark, Catalog((table,)), lambda _: rows), table.name, request
    )
    month_expr = f"substring_index(CAST(CAST({quote_identifier(date_col)} AS date) AS string), '-', 2)"
    export_rows = extend(pulled_rows, folder=f"coalesce({month_expr}, 'unknown')")
    writer = (
        checkpointed_writer(to_json_lines(export_rows, "folder"), out)
        .format("text")
        .partitionBy("folder")
    )

    def read_exported_rows() -> DataFrame:
        if not out.has(table.name):
            return empty_dataframe(out.spark, export_rows.schema)
        return read_rows(out.spark, out.path(table.name), export_rows.schema)

    return StreamJob(writer.option("path", out.path(table.name)), read_exported_rows)


def serve_requests(
    source: DataFrame,
    table: TableSpec,
    requests: DataFrame,
    out: OutputFolder,
    limited: bool = True,
) -> StreamJob:
    """Serve each valid pull request that has no raw WHERE clause exactly once, with one table scan per batch.

    Requests with a row limit are skipped unless ``limited`` is set.
    """
    valid_pulls = typed_pulls(requests, table).where(
        f"verdict = 'ok' AND ({limited} OR row_limit IS NULL)"
    )
    responses_table = BatchTable(
        out, "answers", StructType([StructField("pull_id", LongType()), *table.schema])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses_table.commit(
            blank_unselected(serve(source, table, batch_df), table), batch_id
        )

    return StreamJob(
        foreach_batch(valid_pulls, out, process_batch), responses_table.read
    )
