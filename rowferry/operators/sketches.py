"""Low-cost estimates from mergeable sketches, for planning a migration before running it."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from rowferry.functions.render import format_key
from rowferry.functions.sql import (
    all_of,
    array_of,
    literal,
    all_not_null,
    quote_identifier,
    column_refs,
    struct_of,
)
from rowferry.model import ColumnSpec, Relation, TableSpec
from rowferry.operators.frames import (
    extend,
    look_up,
    collect_scalar,
    aggregate_by,
    union_all,
)
from rowferry.operators.profile import aggregate_column_metrics
from rowferry.sources.database import Database

# Sketch sizes and their standard errors.
HLL_LOG_SIZE = 14  # 0.8% distinct count error
KLL_SIZE = 8192  # 0.02% rank error
THETA_LOG_SIZE = 15  # 0.003 Jaccard similarity error

# The Bloom filter has one block of four 64-bit words per 16 keys; each key sets two bits in every word.
# Including the block index, that is 2.5 bytes per key, with a false positive rate of about 0.2%.
BLOOM_WORDS_PER_BLOCK = 4
KEYS_PER_BLOCK = 16
BLOCKS_PER_FILE = 2_000_000


def estimate_distinct_counts(database: Database) -> DataFrame:
    """Compute the exact non-null count (``filled_rows``) and a HyperLogLog ``distinct_estimate`` per non-array column."""

    def build_metric_exprs(column: ColumnSpec) -> dict[str, str] | None:
        if isinstance(column.data_type, ArrayType):
            return None
        column_ref = quote_identifier(column.name)
        sketch_expr = f"hll_sketch_agg(IF({column_ref} IS NULL, NULL, xxhash64({column_ref})), {HLL_LOG_SIZE})"
        return {
            "filled_rows": f"count({column_ref})",
            "distinct_estimate": f"least(hll_sketch_estimate({sketch_expr}), count({column_ref}))",
        }

    return aggregate_column_metrics(database, build_metric_exprs)


def estimate_split_points(
    df: DataFrame, columns: Sequence[str], num_ranges: int
) -> DataFrame:
    """Estimate the boundaries that split each integer column into ``num_ranges`` ranges with equal row counts.

    A KLL sketch keeps 64-bit values exact, whereas ``percentile_approx`` loses precision by converting them to doubles.
    """
    ranks = array_of(f"{split / num_ranges}D" for split in range(1, num_ranges))

    def build_boundaries_expr(column: str) -> str:
        sketch_expr = f"kll_sketch_agg_bigint({quote_identifier(column)}, {KLL_SIZE})"
        quantiles_expr = f"IF(count({quote_identifier(column)}) > 0, kll_sketch_get_quantile_bigint({sketch_expr}, {ranks}), NULL)"
        return struct_of({"column_name": literal(column), "boundaries": quantiles_expr})

    boundaries_df = df.selectExpr(
        f"{array_of(map(build_boundaries_expr, columns))} AS columns"
    ).selectExpr("inline(columns)")
    splits_df = boundaries_df.selectExpr(
        "column_name", "posexplode(boundaries) AS (place, boundary)"
    )
    return splits_df.selectExpr("column_name", "place + 1 AS split_no", "boundary")


def find_hot_keys(database: Database, min_fraction: float) -> DataFrame:
    """Find the foreign key values that occur in about ``min_fraction`` or more of a relation's child rows.

    The frequent-items sketch is sized to keep the error below a tenth of that fraction for any data distribution.
    """
    max_items_tracked = math.ceil(30 / min_fraction)

    def find_relation_hot_keys(relation: Relation) -> DataFrame:
        child_df = database.read(relation.child).where(
            all_not_null(relation.child_keys)
        )
        top_k_expr = f"approx_top_k({format_key(column_refs(relation.child_keys))}, {math.ceil(2 / min_fraction)}, {max_items_tracked})"
        top_k_df = child_df.selectExpr(f"{top_k_expr} AS frequent", "count(*) AS total")
        key_counts_df = top_k_df.selectExpr("inline(frequent)", "total")
        return key_counts_df.where(f"count >= {min_fraction} * total").selectExpr(
            f"{literal(relation.name)} AS fk_name",
            "item AS parent_key",
            "count AS rows_estimate",
        )

    return union_all(map(find_relation_hot_keys, database.catalog.require_relations()))


def _block_index_expr(block_count: int) -> str:
    return f"pmod(xxhash64(_key), {block_count}L)"


def _bit_mask_expr(word_index: int) -> str:
    """Build the SQL mask for a key's two bits in one word. Each bit position comes from six bits of the key's hash."""
    bit_positions = (
        f"CAST(shiftright(_hash, {offset}) & 63 AS int)"
        for offset in (12 * word_index, 12 * word_index + 6)
    )
    return (
        "("
        + " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        + ")"
    )


def _with_key_hash(keys_df: DataFrame) -> DataFrame:
    return extend(keys_df, _hash="xxhash64('bits', _key)")


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter over ``_key``, with one row per block so that it need not fit on one machine.

    The last block always has a row, so readers can infer the filter's size.
    """
    block_count = max(1, math.ceil(keys_df.count() / KEYS_PER_BLOCK))
    mask_exprs = {f"word{i}": _bit_mask_expr(i) for i in range(BLOOM_WORDS_PER_BLOCK)}
    masks_df = extend(
        _with_key_hash(keys_df), block=_block_index_expr(block_count), **mask_exprs
    ).select("block", *mask_exprs)
    last_block_df = extend(
        keys_df.sparkSession.sql(f"SELECT {block_count - 1}L AS block"),
        **dict.fromkeys(mask_exprs, "0L"),
    )
    blocks_df = aggregate_by(
        masks_df.unionByName(last_block_df),
        ["block"],
        **{name: f"bit_or({name})" for name in mask_exprs},
    )
    # Avoid small files: one file footer per shuffle partition would take more space than a small filter itself.
    return blocks_df.repartition(math.ceil(block_count / BLOCKS_PER_FILE), "block")


def probe_bloom_filter(keys_df: DataFrame, bloom_filter_df: DataFrame) -> DataFrame:
    """Return each ``_key`` with ``may_exist``, using only the Bloom filter. May give false positives, never false negatives."""
    block_count = collect_scalar(bloom_filter_df, "max(block) + 1")
    joined_df = look_up(
        _with_key_hash(keys_df),
        _block_index_expr(block_count),
        bloom_filter_df.withColumnRenamed("block", "_key"),
    )
    all_bits_set = all_of(
        f"word{i} & {_bit_mask_expr(i)} = {_bit_mask_expr(i)}"
        for i in range(BLOOM_WORDS_PER_BLOCK)
    )
    return joined_df.selectExpr("_key", f"{all_bits_set} IS TRUE AS may_exist")


def build_theta_sketches(df: DataFrame, table: TableSpec) -> DataFrame:
    """Build a bounded-size theta ``sketch`` of each column's (key, value) pairs, treating null as a value."""

    def build_sketch_expr(column: str) -> str:
        hash_expr = f"xxhash64({', '.join(column_refs(table.keys))}, {quote_identifier(column)} IS NULL, {quote_identifier(column)})"
        return struct_of(
            {
                "column_name": literal(column),
                "sketch": f"theta_sketch_agg({hash_expr}, {THETA_LOG_SIZE})",
            }
        )

    return df.selectExpr(
        f"{array_of(map(build_sketch_expr, table.names))} AS columns"
    ).selectExpr("inline(columns)")


def estimate_jaccard_similarity(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Estimate the per-column Jaccard similarity from two ``build_theta_sketches`` results.

    The union size is the sum of the intersection and both differences, all from one sample, so equal sets give exactly 1.
    """
    cardinalities_df = left_df.join(
        right_df.withColumnRenamed("sketch", "other"), "column_name"
    ).selectExpr(
        "column_name",
        "theta_sketch_estimate(theta_intersection(sketch, other)) AS shared",
        "theta_sketch_estimate(theta_difference(sketch, other)) AS ours",
        "theta_sketch_estimate(theta_difference(other, sketch)) AS theirs",
    )
    similarity_expr = "IF(ours + theirs = 0, 1D, shared / (shared + ours + theirs))"
    return cardinalities_df.selectExpr(
        "column_name", f"{similarity_expr} AS similarity_estimate"
    )
