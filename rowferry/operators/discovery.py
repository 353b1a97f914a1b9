"""Discover candidate keys and foreign keys by profiling the data, regardless of declared constraints."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import IntegralType, LongType

from rowferry.errors import RequestError
from rowferry.functions.sql import array_of, join_with_commas, literal, quote_identifier
from rowferry.model import Catalog, TableSpec
from rowferry.operators.frames import extend, aggregate_by, union_all, unpivot
from rowferry.operators.lines import case_by_table
from rowferry.operators.matching import Matcher
from rowferry.sources.database import Database
from rowferry.sources.storage import materialize

# Target number of column-pair values per task when computing distinct counts.
VALUES_PER_TASK = 250_000
# A column is too skewed to partition by if one value accounts for more than this fraction of the rows.
SKEW_THRESHOLD = 0.01
# Uniqueness metrics for a column set, computed from the row count (``holders``) of each value.
_UNIQUENESS_AGGREGATES = {
    "null_rows": "sum(IF(_key IS NULL, holders, 0))",
    "distinct_values": "count(_key)",
    "shared_values": "count_if(_key IS NOT NULL AND holders > 1)",
    "max_rows": "max(IF(_key IS NULL, 0, holders))",
}


def _meets_min_ratio(count_expr: str, min_ratio: Fraction, total_expr: str) -> str:
    return f"{count_expr} > 0 AND {count_expr} * {min_ratio.denominator} >= {total_expr} * {min_ratio.numerator}"


def profile_uniqueness(
    df: DataFrame,
    table: TableSpec,
    column_sets: Sequence[Sequence[str]],
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute exact uniqueness metrics for each column set in one scan. An empty table returns no rows.

    If ``df`` is already partitioned by a value common to all sets, pass ``partition_columns`` to count values
    without reshuffling them.
    """
    matcher = Matcher(table, column_sets)
    key_records = [
        {"set_no": str(index), "_key": matcher.row_key(names)}
        for index, names in enumerate(column_sets)
    ]
    value_counts = aggregate_by(
        unpivot(df, partition_columns, key_records),
        [*partition_columns, "set_no", "_key"],
        holders="count(*)",
    )
    metrics = aggregate_by(
        value_counts, ["set_no"], row_count="sum(holders)", **_UNIQUENESS_AGGREGATES
    )
    labels = array_of(literal(",".join(names)) for names in column_sets)
    return extend(
        metrics, table_name=literal(table.name), columns=f"{labels}[set_no]"
    ).drop("set_no")


def audit_overrides(database: Database, requests: DataFrame) -> DataFrame:
    """Report the push count and uniqueness metrics for each valid key override."""
    columns = case_by_table(database.catalog.tables, lambda table: table.names)
    valid_requests = requests.where(
        f"array_size(key_override) > 0 AND array_size(array_except(key_override, {columns})) = 0"
    )
    in_table_order = extend(
        valid_requests, names=f"array_intersect({columns}, key_override)"
    )
    override_counts = materialize(
        aggregate_by(in_table_order, ["table_name", "names"], push_count="count(*)")
    )

    parts = [
        extend(
            override_counts,
            columns=join_with_commas("names"),
            **dict.fromkeys(_UNIQUENESS_AGGREGATES, "0L"),
        )
    ]
    # Safe to collect: the catalog bounds the number of column sets, regardless of the number of pushes.
    for name, column_sets in aggregate_by(
        override_counts, ["table_name"], sets="collect_list(names)"
    ).collect():
        parts.append(
            profile_uniqueness(
                database.read(name), database.catalog.table(name), column_sets
            )
        )
    totals = {
        metric: f"sum({metric})" for metric in ["push_count", *_UNIQUENESS_AGGREGATES]
    }
    return aggregate_by(
        union_all(parts), ["table_name", "columns"], **totals
    ).withColumnRenamed("columns", "match_columns")


def find_candidate_keys(
    df: DataFrame, table: TableSpec, min_ratio: Fraction
) -> DataFrame:
    """Find columns, and pairs of the remaining columns, whose distinct-to-row count ratio is at least ``min_ratio``.

    Exact single-column statistics are used to prune pairs that cannot reach the threshold.
    """

    def distinct_upper_bound(stats: Row, other_stats: Row) -> int:
        """Bound a pair's distinct count: rows with one column's most frequent value can only differ in the other."""
        return (
            stats.row_count
            - stats.null_rows
            - max(stats.max_rows - other_stats.distinct_values, 0)
        )

    def is_candidate_pair(first: Row, second: Row) -> bool:
        max_combinations = first.distinct_values * second.distinct_values
        upper_bound = min(
            max_combinations,
            distinct_upper_bound(first, second),
            distinct_upper_bound(second, first),
        )
        return (
            max(first.distinct_values, second.distinct_values)
            < min_ratio * first.row_count
            <= upper_bound
        )

    column_stats_df = materialize(
        profile_uniqueness(df, table, [[name] for name in table.names])
    )
    column_stats = sorted(
        column_stats_df.collect(), key=lambda row: table.names.index(row.columns)
    )
    pairs = [
        (first.columns, second.columns)
        for first, second in combinations(column_stats, 2)
        if is_candidate_pair(first, second)
    ]
    candidates = union_all(
        [column_stats_df, *_count_distinct_pairs(df, table, pairs, column_stats)]
    )
    return candidates.where(
        _meets_min_ratio("distinct_values", min_ratio, "row_count")
    ).selectExpr(
        "table_name",
        "columns AS key_columns",
        "row_count",
        "distinct_values",
        "distinct_values = row_count AS is_key",
    )


def _count_distinct_pairs(
    df: DataFrame,
    table: TableSpec,
    pairs: Sequence[Sequence[str]],
    column_stats: Sequence[Row],
) -> Iterator[DataFrame]:
    """Compute ``distinct_values`` for each column pair, batching pairs that share a column.

    Pair values are nearly unique, so map-side aggregation would buffer a task's whole input once per pair for
    little gain. Instead, rows are repartitioned by the shared column and only then expanded into pair values, in
    tasks of a known size. Only pairs of two skewed columns are pre-aggregated, so hot values cannot overload a task.
    """
    pair_counts = Counter(name for pair in pairs for name in pair)

    def is_skewed(stats: Row) -> bool:
        exceeds_task_size = (
            stats.max_rows * pair_counts[stats.columns] > VALUES_PER_TASK
        )
        return exceeds_task_size or stats.max_rows > SKEW_THRESHOLD * stats.row_count

    for stats in sorted(
        column_stats, key=lambda row: (is_skewed(row), -pair_counts[row.columns])
    ):
        batch = [pair for pair in pairs if stats.columns in pair]
        pairs = [pair for pair in pairs if stats.columns not in pair]
        if batch and is_skewed(stats):
            yield profile_uniqueness(df, table, batch)
        elif batch:
            non_null_df = extend(df, _shared=quote_identifier(stats.columns)).where(
                "_shared IS NOT NULL"
            )
            partitioned_df = non_null_df.repartition(
                math.ceil(stats.row_count * len(batch) / VALUES_PER_TASK), "_shared"
            )
            yield extend(
                profile_uniqueness(partitioned_df, table, batch, ["_shared"]),
                row_count=f"{stats.row_count}L",
            )


@dataclass(frozen=True)
class _IdColumn:
    """A candidate ID column. ``number`` is its bit position in the value occurrence bitmasks."""

    number: int
    table: str
    name: str
    is_key: bool

    @property
    def occurs(self) -> str:
        return f"getbit(mask{self.number // 64}, {self.number % 64})"


def _find_id_columns(catalog: Catalog) -> list[_IdColumn]:
    id_columns = []
    for table in catalog.tables:
        for name, data_type in table.types.items():
            is_key = table.keys == (name,)
            if isinstance(data_type, IntegralType if is_key else LongType):
                id_columns.append(_IdColumn(len(id_columns), table.name, name, is_key))
    return id_columns


def _occurrence_masks(database: Database, columns: Sequence[_IdColumn]) -> DataFrame:
    """Encode the columns each value occurs in as bitmasks, and count the distinct ``values`` per combination."""
    records_by_table = defaultdict(list)
    for column in columns:
        records_by_table[column.table].append(
            {
                "number": str(column.number),
                "value": f"CAST({quote_identifier(column.name)} AS bigint)",
            }
        )
    values = union_all(
        unpivot(database.read(name), [], records)
        for name, records in records_by_table.items()
    )
    word_indexes = range(len(columns) // 64 + 1)
    masks = {
        f"mask{index}": f"bit_or(IF(number DIV 64 = {index}, shiftleft(1L, number % 64), 0L))"
        for index in word_indexes
    }
    return aggregate_by(
        aggregate_by(values.where("value IS NOT NULL"), ["value"], **masks),
        masks,
        values="count(*)",
    )


def find_candidate_relations(database: Database, min_ratio: Fraction) -> DataFrame:
    """Find candidate foreign keys: bigint columns where at least ``min_ratio`` of distinct values match a table's key.

    All columns are shuffled once, by value, to determine which columns contain each value. Values with
    the same occurrence mask are aggregated together, which avoids a separate join per column pair.
    """
    columns = _find_id_columns(database.catalog)
    declared = {
        (relation.child, relation.child_keys, relation.parent)
        for relation in database.catalog.relations
    }
    pairs = [
        {
            "child_table": literal(child.table),
            "child_column": literal(child.name),
            "parent_table": literal(parent.table),
            "in_child": child.occurs,
            "in_parent": parent.occurs,
            "declared": str((child.table, (child.name,), parent.table) in declared),
        }
        for child in columns
        for parent in columns
        if parent.is_key and not child.is_key
    ]
    if not pairs:
        raise RequestError(
            "there must be a table with a one-column integer key, and a bigint column to refer to it"
        )
    overlaps = aggregate_by(
        unpivot(_occurrence_masks(database, columns), ["values"], pairs),
        ["child_table", "child_column", "parent_table"],
        child_values="sum(in_child * values)",
        found_values="sum(in_child * in_parent * values)",
        parent_rows="sum(in_parent * values)",
        is_declared="bool_or(declared)",
    )
    return overlaps.where(_meets_min_ratio("found_values", min_ratio, "child_values"))
