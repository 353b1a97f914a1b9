"""Streaming metrics for incoming push lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowferry.functions.sql import string_array
from rowferry.model import Catalog
from rowferry.operators.frames import extend, aggregate_by, unpivot
from rowferry.operators.lines import validate_lines
from rowferry.operators.push_log import PushLog
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import materialize
from rowferry.streaming.arrivals import make_empty_log, foreach_log_batch
from rowferry.streaming.batches import BatchTable, StreamJob, foreach_batch

BITMAP_WORD_BITS = 60


def track_hourly_rates(log: PushLog, catalog: Catalog, out: OutputFolder) -> StreamJob:
    """Count lines, invalid lines and bytes per table and clock hour of ``read_at``."""
    keys = ["hour_start", "table_name"]
    metrics = {
        "line_count": "count(*)",
        "bad_lines": "count(fault)",
        "byte_count": "sum(octet_length(line_text))",
    }

    def compute_totals(batch_log: PushLog) -> DataFrame:
        lines = extend(
            validate_lines(batch_log.entries(keep_strays=True), catalog),
            # Avoid date_trunc: it converts through the session time zone and shifts hours that fall in a DST gap.
            hour_start="CAST(CAST(read_at AS date) AS timestamp_ntz) + make_dt_interval(0, hour(read_at))",
            table_name=f"IF(array_contains({string_array(catalog.names)}, table_name), table_name, 'unknown')",
        )
        return aggregate_by(lines, keys, **metrics)

    rates_table = BatchTable(
        out, "rates", compute_totals(make_empty_log(log)).schema, keys
    )

    def process_batch(batch_log: PushLog, batch_id: int) -> None:
        batch_totals = materialize(compute_totals(batch_log))
        combined_totals = batch_totals.unionByName(
            rates_table.read(batch_id, among=batch_totals.select(*keys))
        )
        rates_table.commit(
            aggregate_by(
                combined_totals, keys, **{name: f"sum({name})" for name in metrics}
            ),
            batch_id,
        )

    return StreamJob(
        foreach_log_batch(log, out, process_batch, strays=True), rates_table.read
    )


def track_push_progress(lines: DataFrame, out: OutputFolder) -> StreamJob:
    """Track the number of lines received and the first missing line for each push.

    The state is a bitmap of line numbers, split into fixed-width words. This is far smaller than one row
    per line, and it distributes the state of a very large push across all tasks.
    """
    bitmap_words = aggregate_by(
        extend(lines, word_no=f"(line_no - 1) DIV {BITMAP_WORD_BITS}"),
        ["push_id", "word_no"],
        bits=f"bit_or(shiftleft(1L, CAST((line_no - 1) % {BITMAP_WORD_BITS} AS int)))",
        log_rows="count(*)",
        highest_line="max(line_no)",
        last_read_at="max(read_at)",
    )
    bitmap_table = BatchTable(
        out, "_words", bitmap_words.schema, keys=["push_id", "word_no"]
    )
    progress_table = BatchTable(
        out,
        "progress",
        _summarize_progress(bitmap_table.read()).schema,
        keys=["push_id"],
    )

    def process_batch(updated_words: DataFrame, batch_id: int) -> None:
        bitmap_table.commit(updated_words, batch_id)
        progress_table.commit(
            _summarize_progress(
                bitmap_table.read(among=updated_words.select("push_id").distinct())
            ),
            batch_id,
        )

    return StreamJob(
        foreach_batch(bitmap_words, out, process_batch, "update"), progress_table.read
    )


def _summarize_progress(bitmap_words: DataFrame) -> DataFrame:
    # The first gap is in a partially filled word, or in a missing word that is word 0 or follows an existing one.
    candidate_exprs = [
        {"word_no": "word_no", "bits": "bits"},
        {"word_no": "word_no + 1", "bits": "0L"},
        {"word_no": "0L", "bits": "0L"},
    ]
    candidate_words = aggregate_by(
        unpivot(bitmap_words, ["push_id"], candidate_exprs),
        ["push_id", "word_no"],
        bits="bit_or(bits)",
    )
    first_missing_expr = f"word_no * {BITMAP_WORD_BITS} + bit_count(bits ^ (bits + 1))"
    gaps = aggregate_by(
        candidate_words.where(f"bit_count(bits) < {BITMAP_WORD_BITS}"),
        ["push_id"],
        resume_at=f"min({first_missing_expr})",
    )
    totals = aggregate_by(
        bitmap_words,
        ["push_id"],
        line_count="sum(bit_count(bits))",
        redelivered_rows="sum(log_rows - bit_count(bits))",
        highest_line="max(highest_line)",
        last_read_at="max(last_read_at)",
    )
    return totals.join(gaps, "push_id").select(
        "push_id",
        "line_count",
        "redelivered_rows",
        "highest_line",
        "resume_at",
        "last_read_at",
    )
