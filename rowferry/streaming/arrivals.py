"""Process a stream of raw lines in micro-batches, each paired with its stored push requests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowferry.operators.frames import (
    select_non_null_keys,
    empty_dataframe,
    prefilter_by_keys,
)
from rowferry.operators.lines import LINE_ID
from rowferry.operators.push_log import PushLog
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import materialize
from rowferry.streaming.batches import foreach_batch


def foreach_log_batch(
    log: PushLog,
    out: OutputFolder,
    handler: Callable[[PushLog, int], None],
    once: bool = True,
    strays: bool = False,
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch of a streaming log, as a materialized log of its lines and their requests.

    Lines are joined to requests per batch because a stream-static join would shuffle all requests for every
    batch and could not split a skewed push. If ``once`` is set, all line IDs seen are kept in state to
    deduplicate redeliveries; idempotent jobs can disable this. Unless ``strays`` is set, most lines that
    match no request in this log are filtered out at read time.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        push_ids = materialize(lines.select("push_id").distinct())
        handler(
            replace(
                log,
                requests=log.requests.join(push_ids, "push_id", "left_semi"),
                lines=lines,
            ),
            batch_id,
        )

    stream = (
        log.lines
        if strays
        else prefilter_by_keys(
            log.lines, "push_id", select_non_null_keys(log.requests, ["push_id"])
        )
    )
    return foreach_batch(
        stream.dropDuplicates(LINE_ID) if once else stream, out, process_batch
    )


def make_empty_log(log: PushLog) -> PushLog:
    """Return a copy of the log with no lines, for deriving a job's output schemas."""
    return replace(
        log, lines=empty_dataframe(log.requests.sparkSession, log.lines.schema)
    )
