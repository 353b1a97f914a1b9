"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from rowferry.functions.render import to_plain_text
from rowferry.functions.sql import array_of, literal, quote_identifier, struct_of
from rowferry.model import ColumnSpec, TableSpec
from rowferry.operators.frames import union_all
from rowferry.sources.database import Database

_ORDERED_TYPES = (IntegralType, DecimalType, DateType, TimestampNTZType)
_LENGTH_FUNCTIONS = {
    StringType: "char_length",
    BinaryType: "octet_length",
    ArrayType: "array_size",
}


def aggregate_column_metrics(
    database: Database,
    build_metric_exprs: Callable[[ColumnSpec], Mapping[str, str] | None],
) -> DataFrame:
    """Return one row per column with the aggregates defined by ``build_metric_exprs``, scanning each table once."""

    def aggregate_table(table: TableSpec) -> DataFrame:
        metric_structs = [
            struct_of({"column_name": literal(column.name), **aggregates})
            for column in table.columns
            if (aggregates := build_metric_exprs(column))
        ]
        metrics_df = database.read(table.name).selectExpr(
            f"{array_of(metric_structs)} AS records"
        )
        return metrics_df.selectExpr(
            f"{literal(table.name)} AS table_name", "inline(records)"
        )

    return union_all(map(aggregate_table, database.catalog.tables))


def profile_columns(database: Database) -> DataFrame:
    """Compute each column's row count, null count, minimum and maximum value, and maximum length."""

    def build_metric_exprs(column: ColumnSpec) -> dict[str, str]:
        column_ref = quote_identifier(column.name)
        is_ordered = isinstance(column.data_type, _ORDERED_TYPES)
        length_function = _LENGTH_FUNCTIONS.get(type(column.data_type))
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column_ref})",
            "min_value": (
                to_plain_text(f"min({column_ref})", column.data_type)
                if is_ordered
                else literal(None)
            ),
            "max_value": (
                to_plain_text(f"max({column_ref})", column.data_type)
                if is_ordered
                else literal(None)
            ),
            "max_length": f"CAST({f'max({length_function}({column_ref}))' if length_function else 'NULL'} AS bigint)",
        }

    return aggregate_column_metrics(database, build_metric_exprs)
