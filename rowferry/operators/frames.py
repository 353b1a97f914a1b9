"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.sql import (
    array_of,
    without_codegen,
    key_from_columns,
    alias_expressions,
    pack_struct,
    quote_identifier,
    column_refs,
    row_hash,
    struct_of,
)

# Maximum Bloom filter size in 64-bit words. Each key sets three bits in a single word.
PREFILTER_WORDS = 2**19


def extend(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_expensive_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns that are expensive to compute, evaluating each once per row."""
    return with_staged_columns(df, [expressions], keep=expressions)


def with_staged_columns(
    df: DataFrame, steps: Iterable[Mapping[str, str]], keep: Iterable[str]
) -> DataFrame:
    """Compute expensive columns in steps that may reference earlier steps, and add those listed in ``keep``.

    Predicate pushdown inlines a projected expression into the filter once per reference. The final
    generator acts as a pushdown barrier, so each value is computed once per row.
    """
    staged_df = df
    for step in steps:
        staged_df = staged_df.selectExpr(
            "*",
            *alias_expressions(
                {name: without_codegen(expression) for name, expression in step.items()}
            ),
        )
    return staged_df.selectExpr(
        *column_refs(df.columns), f"inline(array({pack_struct(keep)}))"
    )


def aggregate_by(
    df: DataFrame, group_columns: Iterable[str], /, **aggregates: str
) -> DataFrame:
    """Group by columns and compute named aggregates."""
    return df.groupBy(*column_refs(group_columns)).agg(
        *map(F.expr, alias_expressions(aggregates))
    )


def collect_scalar(df: DataFrame, aggregate: str) -> Any:
    """Compute a global aggregate and collect its value to the driver."""
    return df.selectExpr(aggregate).collect()[0][0]


def unpivot(
    df: DataFrame, keep: Iterable[str], records: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per record of expressions, retaining the ``keep`` columns."""
    return df.selectExpr(
        *column_refs(keep), f"inline({array_of(map(struct_of, records))})"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def skew_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an equi-join that tolerates hot keys in ``skewed_df``.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both inputs
    come directly from a shuffle and nothing downstream relies on the join's partitioning. An aggregation
    on the same keys just before or after the join silently disables this. Adding a join column derived
    from the keys forces dedicated shuffles, so skewed partitions are always split.
    A side that runtime statistics show to be small is still broadcast.
    """
    shuffle_key_expr = f"{quote_identifier(join_keys[0])} IS NULL AS _own_shuffle"
    joined_df = skewed_df.selectExpr("*", shuffle_key_expr).join(
        other_df.selectExpr("*", shuffle_key_expr), [*join_keys, "_own_shuffle"], how
    )
    left_columns = skewed_df.columns
    right_columns = [
        name
        for name in joined_df.columns
        if name not in left_columns and name != "_own_shuffle"
    ]
    return joined_df.selectExpr(*column_refs(left_columns + right_columns))


def select_non_null_keys(
    df: DataFrame, key_columns: Sequence[str], /, **extra_columns: str
) -> DataFrame:
    """Select ``key_columns`` as ``_key`` plus any extra columns, dropping rows with a null in any key column."""
    return df.selectExpr(
        f"{key_from_columns(key_columns)} AS _key", *alias_expressions(extra_columns)
    ).where("_key IS NOT NULL")


def look_up(
    df: DataFrame, key_expr: str, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` where ``key_expr`` equals its ``_key``, tolerating key skew."""
    probe_df = df.selectExpr("*", f"{key_expr} AS _probe")
    return skew_join(
        probe_df, lookup_df.withColumnRenamed("_key", "_probe"), ["_probe"], how
    ).drop("_probe")


def with_match_flag(
    df: DataFrame, key_expr: str, lookup_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column for whether ``key_expr`` matches a ``_key`` in ``lookup_df``, whose keys must be unique."""
    joined_df = look_up(df, key_expr, lookup_df.selectExpr("_key", "true AS _found"))
    return joined_df.selectExpr(
        *column_refs(df.columns),
        f"_found IS NOT NULL AS {quote_identifier(flag_column)}",
    )


def prefilter_by_keys(
    df: DataFrame, key_expr: str, lookup_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``key_expr`` may match a ``_key`` in ``lookup_df``, or the complement with ``left_anti``.

    Uses a broadcast Bloom filter of bounded size, so ``df`` is not shuffled and may be a stream. False positives
    are possible and become more frequent beyond a few million keys, so an exact match must follow.
    """
    sides = lookup_df.selectExpr("_key AS _screened"), extend(df, _screened=key_expr)
    # Cast both sides to a common type, since equal values of different types hash differently.
    common_schema = sides[0].union(sides[1].select("_screened")).schema
    cast_key = F.col("_screened").cast(common_schema[0].dataType)
    build_df, probe_df = (
        extend(
            side.withColumn("_screened", cast_key),
            _hash=f"{row_hash(common_schema)}.low",
        )
        for side in sides
    )
    word_index = f"pmod(_hash, {PREFILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
        for offset in (46, 52, 58)
    )
    bloom_filter = aggregate_by(
        extend(build_df, _word=word_index), ["_word"], _bits=f"bit_or({bitmask})"
    )
    might_contain = F.expr(f"{word_index} = _word AND ({bitmask}) & ~_bits = 0")
    return probe_df.join(F.broadcast(bloom_filter), might_contain, how).drop(
        "_screened", "_hash"
    )
