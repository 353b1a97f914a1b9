"""Helpers for preparing document rows for an operator and joining its results back to them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.sql import quote_identifier
from rowferry.sources.storage import materialize

# Broadcast threshold for tables with a few fixed-width columns: about 30 MB.
MAX_BROADCAST_ROWS = 500_000
_MIN_PARTITION_BYTES = 256 << 10
_MAX_REPARTITION_BYTES_PER_TASK = 8 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, preserving the column name."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def with_passthrough_columns(
    df: DataFrame,
    keep: Sequence[str],
    input_cols: Sequence[Column],
    transform: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Run ``transform`` on ``input_cols``, giving it temporary aliases of the ``keep`` columns to pass through.

    The original names are restored afterwards. A computed column replaces a ``keep`` column of the same name.
    """
    alias_to_name = {f"_kept{index}": name for index, name in enumerate(keep)}
    aliased_cols = [
        df[quote_identifier(name)].alias(alias) for alias, name in alias_to_name.items()
    ]
    result_df = transform(
        spread(df.select(*aliased_cols, *input_cols)), list(alias_to_name)
    )
    shadowed_aliases = [
        alias for alias, name in alias_to_name.items() if name in result_df.columns
    ]
    return result_df.drop(*shadowed_aliases).withColumnsRenamed(alias_to_name)


def hash128(*cols: Column) -> Column:
    """Compute a 128-bit hash; 64-bit hashes would collide across the lines or documents of a large corpus."""
    return F.struct(
        F.xxhash64(F.lit(0), *cols).alias("high"),
        F.xxhash64(F.lit(1), *cols).alias("low"),
    )


def content_key(df: DataFrame, *col_names: str) -> Column:
    """Hash the named columns into a row key. Unlike an id, it is never null and matches only for equal content."""
    return hash128(
        *(part for name in col_names for part in (df[name].isNull(), df[name]))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input that has too few files to use all cores. Larger inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_partitions = min(parallelism, size_bytes // _MIN_PARTITION_BYTES)
    is_small = size_bytes < parallelism * _MAX_REPARTITION_BYTES_PER_TASK
    return (
        df.repartition(n_partitions)
        if is_small and 0 < len(df.inputFiles()) < n_partitions
        else df
    )


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the shuffle files that are no longer needed."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow lookup table and broadcast it if small, to avoid shuffling the text side of the join."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``key`` is in the single-column ``keys_df``, or exclude them if ``how`` is ``left_anti``."""
    lookup_df = broadcast_if_small(checkpoint_to_storage(keys_df.distinct()))
    return df.join(lookup_df, key == lookup_df[0], how)


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Keep one row per ``key``, preserving all columns. Only rows with duplicate keys are shuffled."""
    duplicate_keys_df = (
        df.groupBy(key.alias("key")).count().where("count > 1").select("key")
    )
    lookup_df = broadcast_if_small(checkpoint_to_storage(duplicate_keys_df))
    duplicates_df = df.join(lookup_df, key == lookup_df[0], "left_semi").select(
        key.alias("key"), F.struct("*").alias("row")
    )
    return df.join(lookup_df, key == lookup_df[0], "left_anti").union(
        duplicates_df.dropDuplicates(["key"]).select("row.*")
    )
