"""Serve logged pulls that have a custom SQL WHERE clause."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import batched, groupby, zip_longest

import pyarrow as pa
from pyspark.errors import (
    ArithmeticException,
    DateTimeException,
    NumberFormatException,
    SparkRuntimeException,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.errors import RequestError
from rowferry.functions.render import json_object
from rowferry.functions.sql import (
    array_of,
    column_refs_by_name,
    without_codegen,
    literal,
    quote_identifier,
    column_refs,
)
from rowferry.functions.vendor_sql import SortKey, translate_where
from rowferry.model import TableSpec
from rowferry.operators.frames import extend, empty_dataframe, union_all
from rowferry.operators.matching import Matcher
from rowferry.operators.pull import select_from
from rowferry.operators.pull_log import answer, typed_pulls
from rowferry.session import side_by_side
from rowferry.sources.database import Database
from rowferry.sources.storage import materialize

CONDITIONS_PER_SCAN = 64
TEXTS_PER_TEMPLATE_SCAN = 20_000
RESPONSE_SCHEMA = "pull_id bigint, table_name string, row_json string, refusal string"
_VALUE_ERRORS = (
    ArithmeticException,
    DateTimeException,
    NumberFormatException,
    SparkRuntimeException,
)
_VENDOR_LITERAL = r"'(?:[^']++|'')*+'|\b\d++\b"
# Quoted identifiers are matched only so that their contents are not mistaken for literals.
_SPARK_LITERAL = re.compile(
    r"(`[^`]*`|'(?:[^'\\]|\\.)*'|(?<![\w.])\d+(?:\.\d+)?(?![\w.]))", re.DOTALL
)


def serve_filtered_pulls(database: Database, requests: DataFrame) -> DataFrame:
    """Serve valid pulls with a WHERE clause, returning one ``row_json`` per pull and row, or one ``refusal`` per pull.

    Each table scan evaluates a batch of distinct clauses. A large group of clauses that differ only in
    their literals is compiled once as a *template*, with the literals as data. A clause that fails to
    compile or run rejects only the pulls that use it.
    """

    def serve_table(table: TableSpec) -> DataFrame:
        pulls = materialize(typed_pulls(requests, table).where("verdict = 'has_where'"))
        results = [empty_dataframe(database.spark, RESPONSE_SCHEMA)]
        for batch in _batch_where_clauses(pulls):
            results += _run_where_clauses(database, table, pulls, batch)
        return extend(union_all(results), table_name=literal(table.name))

    return union_all(
        side_by_side(database.spark, serve_table, database.catalog.tables).values()
    )


def _batch_where_clauses(pulls: DataFrame) -> Iterator[Sequence[str]]:
    """Yield distinct WHERE clauses in bounded batches. Frequent templates get their own; rare ones are combined."""
    template_expr = (
        f"regexp_replace(where_text, {literal(_VENDOR_LITERAL)}, '?') AS shape"
    )
    clauses = (
        pulls.select("where_text")
        .distinct()
        .selectExpr(template_expr, "where_text")
        .orderBy("shape", "where_text")
    )
    mixed_batch: list[str] = []
    for _, rows in groupby(clauses.toLocalIterator(), lambda row: row.shape):
        for batch in batched((row.where_text for row in rows), TEXTS_PER_TEMPLATE_SCAN):
            if len(batch) > CONDITIONS_PER_SCAN:
                yield batch
            elif len(mixed_batch) + len(batch) > CONDITIONS_PER_SCAN:
                yield mixed_batch
                mixed_batch = list(batch)
            else:
                mixed_batch += batch
    yield mixed_batch


def _run_where_clauses(
    database: Database, table: TableSpec, pulls: DataFrame, clauses: Sequence[str]
) -> Iterator[DataFrame]:
    errors = {}
    conditions_by_ordering = defaultdict(dict)
    for clause in clauses:
        try:
            condition, ordering = translate_where(clause)
            table.in_table_order(key.column for key in ordering)
            conditions_by_ordering[ordering][clause] = condition
        except RequestError as error:
            errors[clause] = str(error)

    pending_batches = [
        (ordering, batch)
        for ordering, conditions in conditions_by_ordering.items()
        for batch in _batch_valid_conditions(database, table, conditions, errors)
    ]
    while pending_batches:
        ordering, conditions = pending_batches.pop()
        try:
            yield materialize(
                _join_pulls_on_conditions(database, table, pulls, conditions, ordering)
            )
        except _VALUE_ERRORS as error:
            # A condition failed on at least one row. Bisect the batch to isolate it.
            items = list(conditions.items())
            if len(items) == 1:
                errors[items[0][0]] = error.getCondition()
            else:
                pending_batches += [
                    (ordering, dict(items[::2])),
                    (ordering, dict(items[1::2])),
                ]
    if errors:
        errors_df = database.spark.createDataFrame(
            pa.table({"where_text": [*errors], "refusal": [*errors.values()]})
        )
        yield pulls.join(F.broadcast(errors_df), "where_text").select(
            "pull_id", "refusal"
        )


def _batch_valid_conditions(
    database: Database,
    table: TableSpec,
    conditions: Mapping[str, str],
    errors: dict[str, str],
) -> list[Mapping[str, str]]:
    """Batch the conditions that pass Spark analysis, as one template or individually. Record failures in ``errors``."""
    if len(conditions) > CONDITIONS_PER_SCAN:
        with suppress(RequestError):
            select_from(database, table.name, condition=next(iter(conditions.values())))
            select_from(
                database,
                table.name,
                added=[_matching_condition_ids(list(conditions.values()))],
            )
            return [conditions]
    for clause, condition in conditions.items():
        try:
            select_from(database, table.name, condition=condition)
        except RequestError as error:
            errors[clause] = str(error)
    valid_conditions = (item for item in conditions.items() if item[0] not in errors)
    return list(map(dict, batched(valid_conditions, CONDITIONS_PER_SCAN)))


def _matching_condition_ids(conditions: Sequence[str]) -> str:
    """Build a SQL array of the 1-based IDs of the conditions a row satisfies. Large batches must share a template."""
    if len(conditions) <= CONDITIONS_PER_SCAN:
        return array_of(
            f"IF(({condition}), {condition_id}L, NULL)"
            for condition_id, condition in enumerate(conditions, 1)
        )
    split_conditions = [_SPARK_LITERAL.split(condition) for condition in conditions]
    template_parts = []
    for index, variants in enumerate(zip_longest(*split_conditions, fillvalue="`")):
        token_types = {
            "0" if variant[:1].isdigit() else variant[:1] for variant in variants
        }
        if len(set(variants)) == 1:
            template_parts.append(variants[0])
        elif index % 2 and token_types in ({"0"}, {"'"}):
            template_parts.append(f" element_at({array_of(variants)}, int(_variant)) ")
        else:
            raise RequestError("the conditions differ in more than their literals")
    return f"filter(sequence(1L, {len(conditions)}L), _variant -> ({''.join(template_parts)}))"


def _join_pulls_on_conditions(
    database: Database,
    table: TableSpec,
    pulls: DataFrame,
    conditions: Mapping[str, str],
    ordering: Sequence[SortKey],
) -> DataFrame:
    """Join pulls to matching rows, adding the condition ID to the join key to reuse the standard equi-join."""
    df = select_from(
        database,
        table.name,
        added=[f"{_matching_condition_ids(list(conditions.values()))} AS _met"],
    )
    df = df.selectExpr(
        *column_refs(table.names), "explode_outer(_met) AS _number"
    ).where("_number IS NOT NULL")
    condition_ids = pa.table(
        {"where_text": list(conditions), "_number": range(1, len(conditions) + 1)}
    )
    pulls = pulls.join(
        F.broadcast(database.spark.createDataFrame(condition_ids)), "where_text"
    )
    matcher = Matcher.for_probes(table, pulls)
    responses = answer(
        extend(matcher.spread(df), _key="struct(_key, _number)"),
        extend(pulls, _key=f"struct({matcher.probe_key()} AS _key, _number)"),
        [*map(_sort_column, ordering), *column_refs(table.keys or table.names)],
    )
    row_json = json_object(
        table.types, only_if=column_refs_by_name(table.names, "selected")
    )
    return responses.selectExpr("pull_id", f"{without_codegen(row_json)} AS row_json")


def _sort_column(key: SortKey) -> Column:
    column = F.col(quote_identifier(key.column))
    if key.descending:
        return (
            column.desc_nulls_first() if key.nulls_first else column.desc_nulls_last()
        )
    return column.asc_nulls_first() if key.nulls_first else column.asc_nulls_last()
