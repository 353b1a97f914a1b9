"""Newline-delimited JSON files: one object per row, UTF-8 encoded, with explicit nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowferry.functions.render import json_object
from rowferry.functions.sql import column_refs_by_name, without_codegen, column_refs
from rowferry.functions.tokens import MAX_STRING_LENGTH
from rowferry.operators.frames import aggregate_by
from rowferry.operators.ordering import KeyedWindow
from rowferry.sources.storage import materialize


def to_json_lines(
    df: DataFrame, *partition_cols: str, only: str | None = None
) -> DataFrame:
    """Serialize each row as a JSON line in the ``value`` column. Supports streaming DataFrames.

    ``partition_cols`` are excluded from the JSON and kept as separate columns for partitioning.
    ``only`` names a struct column with one boolean per optional field, indicating whether to include it.
    """
    field_types = {
        field.name: field.dataType
        for field in df.schema
        if field.name not in (*partition_cols, only)
    }
    json_expr = json_object(
        field_types,
        only_if=(
            column_refs_by_name(df.schema[only].dataType.names, only) if only else None
        ),
    )
    return df.selectExpr(
        f"{without_codegen(json_expr)} AS value", *column_refs(partition_cols)
    )


def read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exported rows with the given schema. A malformed line fails the job instead of producing nulls.

    Intended for files in this library's output format. For other producers, use ``read_lines`` and the
    strict type conversions of a change set.
    """
    reader = spark.read.schema(schema).option("maxStringLen", MAX_STRING_LENGTH)
    return reader.json(path, mode="FAILFAST", allowSingleQuotes=False)


def read_lines(spark: SparkSession, path: str, across_files: bool = False) -> DataFrame:
    """Read text files as ``file_path``, ``line_no`` and ``line_text``, including blank lines.

    Line numbers start at 1 in each file. With ``across_files``, numbering continues across files in path order.
    """
    return number_lines(
        with_file_splits(spark.read.text(path, recursiveFileLookup=True)),
        spark,
        across_files,
    )


def with_file_splits(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and split offset."""
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(
    lines: DataFrame, spark: SparkSession, across_files: bool
) -> DataFrame:
    """Assign line numbers. ``lines`` must come directly from ``with_file_splits``.

    Large files are read in parallel splits. A line's number is its position within its split plus the line
    count of all preceding splits. This sorts only one row per split, never the lines themselves.
    """
    lines = materialize(
        lines.selectExpr("*", "monotonically_increasing_id() AS read_no"), spark
    )
    split_keys = ["file_path", "split_start"]
    partition_expr = "''" if across_files else "file_path"
    split_sizes = aggregate_by(
        lines,
        split_keys,
        counted_in=partition_expr,
        split_lines="count(*)",
        first_read="min(read_no)",
    )
    cumulative_sizes = (
        KeyedWindow.of(materialize(split_sizes), ["counted_in"], split_keys)
        .total_before(earlier="split_lines")
        .rows
    )
    offsets = materialize(
        cumulative_sizes.selectExpr(*split_keys, "earlier + 1 - first_read AS shift")
    )
    return lines.join(offsets, split_keys).selectExpr(
        "file_path", "read_no + shift AS line_no", "line_text"
    )
