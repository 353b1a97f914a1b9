"""Micro-batch execution helpers and tables with exactly-once batch commits."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowferry.functions.sql import pack_struct
from rowferry.operators.frames import empty_dataframe, skew_join, aggregate_by
from rowferry.session import side_by_side
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import ScratchFolder, materialize

FILES_PER_BATCH = 1000
SNAPSHOT_INTERVAL = 16


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to start. Call ``result`` at any time to read the output committed so far."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        return self.writer.trigger(processingTime=interval).start()

    def drain(self) -> DataFrame:
        """Process all available data, then stop. The next run resumes from the checkpoint."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def checkpointed_writer(stream: DataFrame, out: OutputFolder) -> DataStreamWriter:
    """Return a stream writer that checkpoints its progress and state in the output directory."""
    return stream.writeStream.option("checkpointLocation", out.path("_checkpoint"))


def foreach_batch(
    stream: DataFrame,
    out: OutputFolder,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    store: Callable[[DataFrame, SparkSession], DataFrame] = materialize,
) -> DataStreamWriter:
    """Materialize each micro-batch, pass it to ``handler``, then delete the batch's scratch tables.

    Materializing runs the stateful operators exactly once per batch. It also lets ``handler`` use the caller's
    session, where adaptive query execution can handle skewed keys; a stateful stream's own session cannot.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with closing(ScratchFolder(out.spark)) as scratch, scratch.in_use():
            handler(store(batch_df, out.spark), batch_id)

    return (
        checkpointed_writer(stream, out)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )


def read_table_as_stream(
    path: str, schema: StructType | str, out: OutputFolder, num_batches: int
) -> DataFrame:
    """Read a Parquet table as a stream of roughly ``num_batches`` micro-batches, or more for a large table.

    The file source cannot split a file across batches, so a table with too few files is first copied into smaller ones.
    """

    def read_parquet(input_path: str) -> DataFrame:
        return out.spark.read.schema(schema).parquet(input_path)

    def split_files(output_path: str) -> None:
        read_parquet(path).write.option(
            "maxRecordsPerFile", math.ceil(read_parquet(path).count() / num_batches)
        ).parquet(output_path)

    needs_split = (
        out.has("backlog") or len(read_parquet(path).inputFiles()) < num_batches
    )
    source_path = out.publish("backlog", split_files) if needs_split else path
    files_per_trigger = min(
        math.ceil(len(read_parquet(source_path).inputFiles()) / num_batches),
        FILES_PER_BATCH,
    )
    return (
        out.spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_path)
    )


@dataclass(frozen=True, eq=False)
class BatchTable:
    """A table partitioned by batch ID. Commits are idempotent: a replayed batch skips its existing partition.

    Without ``keys``, the table is append-only. With ``keys``, each batch writes only the changed keys and the
    latest row per key wins. A full snapshot is written every ``snapshot_every`` batches, so a read
    never scans more than that many partitions.
    """

    out: OutputFolder
    name: str
    schema: StructType
    keys: Sequence[str] = ()
    snapshot_every: int = SNAPSHOT_INTERVAL

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        if self._is_snapshot(batch_id):
            rows = (
                self.read().join(rows, list(self.keys), "left_anti").unionByName(rows)
            )
        self.out.publish(f"{self.name}/_batch={batch_id}", rows.write.parquet)

    def read(
        self, before: float = math.inf, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the last batch with an ID below ``before``.

        ``among`` holds distinct values of some key columns. Rows are filtered to those values before deduplication.
        """
        batch_ids = self.batch_ids(before)
        snapshot_id = max(filter(self._is_snapshot, batch_ids), default=0)
        if not (
            batch_ids := [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
        ):
            return empty_dataframe(self.out.spark, self.schema)
        rows = self.read_batches(batch_ids)
        if among is not None:
            rows = skew_join(rows, among, among.columns, "left_semi")
        if not self.keys or len(batch_ids) == 1:
            return rows.drop("_batch")
        return aggregate_by(
            rows, self.keys, _newest=f"max_by({pack_struct(self.schema.names)}, _batch)"
        ).select("_newest.*")

    def batch_ids(self, before: float = math.inf) -> list[int]:
        committed_ids = (
            int(dir_name.partition("=")[2]) for dir_name in self.out.names_in(self.name)
        )
        return sorted(batch_id for batch_id in committed_ids if batch_id < before)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, with the batch ID in the ``_batch`` column."""
        reader = self.out.spark.read.schema(
            StructType([*self.schema, StructField("_batch", LongType())])
        )
        partition_paths = [
            self.out.path(f"{self.name}/_batch={batch_id}") for batch_id in batch_ids
        ]
        return reader.option("basePath", self.out.path(self.name)).parquet(
            *partition_paths
        )

    def _is_snapshot(self, batch_id: int) -> bool:
        return bool(self.keys) and batch_id > 0 and batch_id % self.snapshot_every == 0


def commit_all(batch_id: int, commits: dict[BatchTable, DataFrame]) -> None:
    """Commit one batch to several independent tables concurrently."""
    side_by_side(
        next(iter(commits)).out.spark,
        lambda table: table.commit(commits[table], batch_id),
        commits,
    )
