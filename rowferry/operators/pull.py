"""Pull rows from one table with an optional projection, equality filters, SQL predicate and limit."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.errors import RequestError
from rowferry.functions.convert import typed_literal
from rowferry.functions.render import to_portable_value
from rowferry.functions.sql import (
    alias_expressions,
    names_where,
    quote_identifier,
    column_refs,
)
from rowferry.model import Catalog, TableSpec
from rowferry.operators.ordering import ROW_BITS, number_rows
from rowferry.sources.database import Database

# Spark applies a global limit in a single task. Larger limits use parallel row numbering instead.
SINGLE_TASK_LIMIT = 100_000

# Match string literals and quoted identifiers so that the rewrites skip their contents.
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_IN_SUBQUERY = re.compile(
    rf"{_QUOTED_PATTERN}|(?P<start>\bIN\s*\(\s*SELECT\b(?!\s+DISTINCT\b))",
    re.IGNORECASE | re.DOTALL,
)
_SIMPLE_EXISTS = re.compile(
    rf"{_QUOTED_PATTERN}|(?P<start>\bEXISTS\s*\(\s*SELECT\s+[\w.*`]+\s+FROM\s+)`?(?P<table>\w+)`?"
    r"(?P<alias>\s+(?:AS\s+)?[\w`]+)?(?=\s+WHERE\b)",
    re.IGNORECASE | re.DOTALL,
)
_DUPLICATE_SENSITIVE_SYNTAX = re.compile(
    r"""\b(?:ALL|LIMIT|OFFSET|BY)\b|--|/\*|\|>|\br['"]""", re.IGNORECASE
)
_PROJECTION_SENSITIVE_SYNTAX = re.compile(
    r"\b(?:HAVING|UNION|INTERSECT|EXCEPT|MINUS|WITH)\b|[.(,]\s*\*", re.IGNORECASE
)


@dataclass(frozen=True)
class Pull:
    """A request to read from a table. All fields are optional.

    - ``columns`` are deduplicated and returned in table order.
    - ``values`` are equality filters, converted like pushed values. All must match, and null never matches.
    - ``where`` is a SQL predicate from a trusted caller. It may use any column, and other tables in subqueries.
    - ``limit`` is applied last; 0 or less means no limit. It keeps the first rows by ``order_by`` (ascending,
      nulls last), or arbitrary rows if ``order_by`` is empty.
    """

    columns: Sequence[str] | None = None
    values: Mapping[str, object] = field(default_factory=dict)
    where: str | None = None
    limit: int = 0
    order_by: Sequence[str] = ()

    @property
    def has_where(self) -> bool:
        return bool(self.where and self.where.strip())

    def selected(self, table: TableSpec) -> list[str]:
        if self.columns is not None and not self.columns:
            raise RequestError("a pull must select at least one column")
        return table.in_table_order(self.columns or table.names)


def pull(database: Database, table_name: str, request: Pull | None = None) -> DataFrame:
    """Execute a pull. Unknown tables or columns and invalid values are rejected before any data is read."""
    request = request or Pull()
    table = database.catalog.table(table_name)
    selected_columns = request.selected(table)
    table.in_table_order(request.order_by)
    literals = to_typed_literals(database.spark, table, request.values)
    df = (
        select_from(database, table_name, condition=request.where)
        if request.has_where
        else database.read(table_name)
    )
    for column, value in literals.items():
        df = df.where(f"{quote_identifier(column)} = {value}")
    return _apply_limit(df, request).selectExpr(*column_refs(selected_columns))


def to_typed_literals(
    spark: SparkSession, table: TableSpec, values: Mapping[str, object]
) -> dict[str, str]:
    """Convert each value to a SQL literal of its column's type, rejecting unknown columns and failed conversions."""
    table.in_table_order(values)
    literals = {
        name: typed_literal(value, table.types[name]) for name, value in values.items()
    }
    if null_checks := {
        name: f"{literals[name]} IS NULL"
        for name, value in values.items()
        if value is not None
    }:
        if invalid_columns := spark.sql(
            f"SELECT {names_where(null_checks)} FROM VALUES (0)"
        ).first()[0]:
            raise RequestError(f"bad value for {', '.join(invalid_columns)}")
    return literals


def _apply_limit(df: DataFrame, request: Pull) -> DataFrame:
    """Apply the request's limit. Without ``order_by``, rows are taken in partition order with no sort."""
    if request.limit <= 0:
        return df
    sort_columns = [
        F.asc_nulls_last(column) for column in column_refs(request.order_by)
    ]
    if request.limit <= SINGLE_TASK_LIMIT:
        return (df.orderBy(*sort_columns) if sort_columns else df).limit(request.limit)
    if not sort_columns:
        df = df.where(
            f"monotonically_increasing_id() % {1 << ROW_BITS} < {request.limit}"
        )
    numbered_df, _ = number_rows(df, sort_columns, "_row_no")
    return numbered_df.where(f"_row_no < {request.limit}")


def select_from(
    database: Database,
    table_name: str,
    added: Sequence[str] = (),
    condition: str = "true",
) -> DataFrame:
    """Filter a table by ``condition`` and append the ``added`` select expressions; both may reference other tables.

    Tables are bound as CTEs, so the query neither leaves temp views in the session nor uses existing ones.
    """
    # Without an explicit table alias, Spark would parse "WHERE (active)" as one.
    query = f"SELECT {', '.join(['*', *added])} FROM {quote_identifier(table_name)} AS {quote_identifier(table_name)} WHERE ({condition}\n)"
    query = _with_distinct_subqueries(query, database.catalog)
    referenced_tables = [
        name
        for name in database.catalog.names
        if re.search(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", query)
    ]
    placeholders = {
        name: f"table{index}" for index, name in enumerate(referenced_tables)
    }
    ctes = ", ".join(
        f"{quote_identifier(name)} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in placeholders.items()
    )
    dfs_by_placeholder = {
        placeholder: database.read(name) for name, placeholder in placeholders.items()
    }
    try:
        return database.spark.sql(
            f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}"),
            **dfs_by_placeholder,
        )
    except AnalysisException as error:
        raise RequestError(
            f"the condition does not compile: {error.getCondition()}"
        ) from error


def _with_distinct_subqueries(query: str, catalog: Catalog) -> str:
    """Add DISTINCT to IN and EXISTS subqueries, which Spark does not deduplicate automatically.

    Otherwise every occurrence of a hot value, such as one in a third of a table's rows, goes to one task.
    The query is unchanged if duplicates could affect its result, or comments or raw strings could break quote matching.
    """

    def rewrite_exists(match: re.Match[str]) -> str:
        table = next(
            (
                table
                for table in catalog.tables
                if table.name.lower() == (match["table"] or "").lower()
            ),
            None,
        )
        remaining_sql = query[match.start() :].lower()
        referenced_columns = (
            [
                name
                for name in table.names
                if quote_identifier(name)[1:-1].lower() in remaining_sql
            ]
            if table
            else []
        )
        if not referenced_columns or any(
            "map<" in table.types[name].simpleString() for name in referenced_columns
        ):
            return match[0]
        distinct_subquery = f"(SELECT DISTINCT {', '.join(column_refs(referenced_columns))} FROM {quote_identifier(table.name)})"
        return f"{match['start']}{distinct_subquery} {match['alias'] or quote_identifier(match['table'])}"

    if _DUPLICATE_SENSITIVE_SYNTAX.search(query):
        return query
    if not _PROJECTION_SENSITIVE_SYNTAX.search(query):
        query = _SIMPLE_EXISTS.sub(rewrite_exists, query)
    return _IN_SUBQUERY.sub(
        lambda match: match[0] + (" DISTINCT" if match["start"] else ""), query
    )


def to_portable_columns(df: DataFrame) -> DataFrame:
    """Convert every column to a scalar or an array of strings so that any NDJSON consumer can read it."""
    column_exprs = {
        column.name: to_portable_value(quote_identifier(column.name), column.dataType)
        for column in df.schema
    }
    return df.selectExpr(*alias_expressions(column_exprs))
