"""Skew-resistant window and ranking operations that avoid sending a whole key or table to one task.

A window partitioned by key sends all rows of a hot key to one task. Here rows are range-partitioned
by key *and* sort order into evenly sized blocks, so a hot key spans consecutive blocks. Windows run
within each block, and aggregates for each block's first and last key carry results across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.sql import (
    array_of,
    alias_expressions,
    pack_struct,
    quote_identifier,
    column_refs,
    struct_of,
)
from rowferry.operators.frames import extend, skew_join, aggregate_by
from rowferry.sources.storage import materialize

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
ROW_BITS = 33
_BLOCK_BOUNDARY_KEYS = ["_block", "_border"]


@dataclass(frozen=True)
class _PrefixScan:
    """SQL templates for a prefix scan.

    ``along`` aggregates over a window, ``whole`` aggregates over an entire block, and ``combined``
    merges a block's local result with the carry-in from other blocks.
    """

    along: str
    whole: str
    combined: str
    forward: bool = True


_PREVIOUS = _PrefixScan(
    "last({0}, true)", "max_by({0}, IF({0} IS NULL, NULL, {1}))", "coalesce({0}, {1})"
)
_FOLLOWING = _PrefixScan(
    "last({0}, true)",
    "min_by({0}, IF({0} IS NULL, NULL, {1}))",
    "coalesce({0}, {1})",
    forward=False,
)
_SUM = _PrefixScan("sum({0})", "sum({0})", "coalesce({0}, 0) + coalesce({1}, 0)")
_XOR = _PrefixScan(
    "bit_xor({0})", "bit_xor({0})", "coalesce({0}, 0) ^ coalesce({1}, 0)"
)


@dataclass(frozen=True)
class KeyedWindow:
    """An ordered window over each key's rows. Builder methods define window columns, and ``rows`` adds them."""

    blocks: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_borders: bool
    scans: Mapping[str, tuple[_PrefixScan, str]] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        **tie_aggregates: str,
    ) -> KeyedWindow:
        """Create a window. ``order_by`` must be unique within each key, unless ``tie_aggregates`` merge tied rows."""
        partitioned_df = df.repartitionByRange(*column_refs([*keys, *order_by]))
        if tie_aggregates:
            partitioned_df = aggregate_by(
                partitioned_df, [*keys, *order_by], **tie_aggregates
            )
        blocks_df = materialize(
            partitioned_df.selectExpr("*", "spark_partition_id() AS _block")
        )
        return cls(
            blocks_df,
            tuple(keys),
            tuple(order_by),
            has_borders=len(blocks_df.inputFiles()) > 1,
        )

    def previous(self, /, **values: str) -> KeyedWindow:
        """Add each expression's last non-null value over the preceding rows."""
        return self._with(_PREVIOUS, values)

    def following(self, /, **values: str) -> KeyedWindow:
        """Add each expression's first non-null value over the following rows."""
        return self._with(_FOLLOWING, values)

    def total_before(self, /, **values: str) -> KeyedWindow:
        """Add each expression's running sum over the preceding rows; 0 for the first row."""
        return self._with(_SUM, values)

    def xor_before(self, /, **values: str) -> KeyedWindow:
        """Add each expression's running bitwise XOR over the preceding rows; 0 for the first row."""
        return self._with(_XOR, values)

    @property
    def rows(self) -> DataFrame:
        return self._scanned().drop("_block")

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> KeyedWindow:
        """Filter the computed rows or add columns to them within their blocks.

        ``transform`` must preserve the key columns, the sort columns and ``_block``.
        """
        return replace(self, blocks=transform(self._scanned()), scans={})

    def _with(self, scan: _PrefixScan, values: Mapping[str, str]) -> KeyedWindow:
        return replace(
            self,
            scans={
                **self.scans,
                **{name: (scan, f"({expr})") for name, expr in values.items()},
            },
        )

    def _scanned(self) -> DataFrame:
        df, window_exprs = self.blocks, {}
        if self.has_borders and self.scans:
            df = extend(df, _border=pack_struct(self.keys)).join(
                F.broadcast(self._carried()), _BLOCK_BOUNDARY_KEYS, "left"
            )
        for name, (scan, expr) in self.scans.items():
            window = _preceding_window_spec(
                ["_block", *self.keys], self.order, scan.forward
            )
            local_expr = f"{scan.along.format(expr)} OVER {window}"
            window_exprs[name] = scan.combined.format(
                local_expr,
                f"_carried.{quote_identifier(name)}" if self.has_borders else "NULL",
            )
        return df.selectExpr(
            *column_refs(self.blocks.columns), *alias_expressions(window_exprs)
        )

    def _carried(self) -> DataFrame:
        """Compute the carry-in from other blocks for each block's first and last key (at most two rows per block)."""
        key = pack_struct(self.keys)
        bounds_df = aggregate_by(
            self.blocks, ["_block"], _lowest=f"min({key})", _highest=f"max({key})"
        )
        boundary_rows_df = self.blocks.join(F.broadcast(bounds_df), "_block").where(
            f"{key} = _lowest OR {key} = _highest"
        )
        block_aggregates, carry_in_exprs = {}, {}
        for name, (scan, expr) in self.scans.items():
            block_aggregates[name] = scan.whole.format(expr, pack_struct(self.order))
            window = _preceding_window_spec(["_border"], ["_block"], scan.forward)
            carry_in_exprs[name] = (
                f"{scan.along.format(quote_identifier(name))} OVER {window}"
            )
        block_summary_df = aggregate_by(
            extend(boundary_rows_df, _border=key),
            _BLOCK_BOUNDARY_KEYS,
            **block_aggregates,
        )
        return block_summary_df.selectExpr(
            *_BLOCK_BOUNDARY_KEYS, f"{struct_of(carry_in_exprs)} AS _carried"
        )


def _preceding_window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], ascending: bool
) -> str:
    order_clause = ", ".join(
        f"{column} {'ASC' if ascending else 'DESC'}" for column in column_refs(order_by)
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"(PARTITION BY {', '.join(column_refs(partition_by))} ORDER BY {order_clause} {frame})"


def sort_into_blocks(
    df: DataFrame, order_by: Sequence[Column | str], num_blocks: int | None = None
) -> DataFrame:
    """Sort rows into consecutive blocks, adding ``_block`` and an increasing but non-consecutive ``_place``.

    If ``order_by`` is empty, the existing partitions are used as blocks.
    """
    position_exprs = {
        "_block": "spark_partition_id()",
        "_place": "monotonically_increasing_id()",
    }
    if not order_by:
        return extend(df, **position_exprs)
    # Break ties by input partition ID so that large groups of equal rows still spread across blocks.
    partitioned_df = extend(df, _read_in="spark_partition_id()")
    partitioned_df = partitioned_df.repartitionByRange(
        *([num_blocks] if num_blocks else []), *order_by, "_read_in"
    ).drop("_read_in")
    return extend(partitioned_df.sortWithinPartitions(*order_by), **position_exprs)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> tuple[DataFrame, int]:
    """Add a global 0-based row number in the given order using one shuffle. Return the DataFrame and row count."""
    blocks_df = materialize(sort_into_blocks(df, order_by))
    block_sizes = dict(blocks_df.groupBy("_block").count().collect())
    offsets = list(
        accumulate(
            (
                block_sizes.get(block, 0)
                for block in range(max(block_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    row_number_expr = f"{array_of(f'{offset}L' for offset in offsets)}[_block] + _place % {1 << ROW_BITS}"
    return (
        blocks_df.selectExpr(
            *column_refs(df.columns),
            f"{row_number_expr} AS {quote_identifier(output_column)}",
        ),
        offsets[-1],
    )


def rank_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``_rank``, the 1-based row number within each ``_key``."""
    numbered_df, _ = number_rows(df, ["_key", *order_by], "_row_no")
    key_offsets_df = aggregate_by(numbered_df, ["_key"], _start="min(_row_no)")
    return extend(
        skew_join(numbered_df, key_offsets_df, ["_key"]), _rank="_row_no - _start + 1"
    ).drop("_row_no", "_start")


def top_n_per_key(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each ``_key``, with a 1-based ``_rank``.

    Up to Spark's window group limit threshold, each task keeps only ``limit`` rows per key before the
    shuffle, so a plain window is safe from skew.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "_rank", F.row_number().over(Window.partitionBy("_key").orderBy(*order_by))
        )
    else:
        ranked_df = rank_rows(df, order_by)
    return ranked_df.where(f"_rank <= {limit}")
