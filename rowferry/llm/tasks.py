"""Run vectorized code inside Spark tasks on chunks of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.sources.storage import ScratchFolder, SharedPath

CHUNK_BYTES = 1 << 20
# Per-row overhead on top of string and list data, so that empty rows also count towards the chunk size.
_ROW_BYTES = 64

Columns = Mapping[str, Any]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).resolve().parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{ScratchFolder(spark).path}/{package_dir.name}-modules.zip"
        SharedPath(spark, path).write_bytes(buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keep: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk and return the ``keep`` columns followed by the ``schema`` columns it computes.

    A chunk holds about ``chunk_bytes``, or more if a single row is larger. Without ``keep``, the row count may change.
    """

    def map_partition(chunks: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            yield {name: chunk[name] for name in keep} | dict(func(chunk))

    output_schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(schema)]
    )
    return aggregate_chunks(df, map_partition, output_schema, chunk_bytes)


def aggregate_chunks(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, but ``func`` iterates over all chunks in a partition and may aggregate across them."""
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(
            chunk for batch in batches for chunk in split_batch(batch, chunk_bytes)
        ):
            yield pa.record_batch(
                [pa.array(result[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    ship_package(df.sparkSession)
    return df.mapInArrow(process_batches, output_schema)


def sum_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the per-chunk arrays within and then across partitions, so only one array of ``shape`` reaches the driver."""

    def sum_partition(chunks: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        partial_sum = sum(map(func, chunks), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}

    totals = (
        aggregate_chunks(df, sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return result


def split_batch(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries. Spark sizes batches for transport, making intermediate arrays too large."""
    row_sizes = np.full(batch.num_rows, _ROW_BYTES, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += 8 * pc.list_value_length(column).fill_null(
                0
            ).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // chunk_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), batch.num_rows]
    ):
        yield batch.slice(start, end - start)
