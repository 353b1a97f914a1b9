"""Change sets: the typed, ordered lines of pushes to one table, with push-level error handling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rowferry.functions.convert import typed_literal
from rowferry.functions.sql import (
    key_from_columns,
    literal,
    alias_expressions,
    quote_identifier,
    string_array,
)
from rowferry.model import TableSpec
from rowferry.operators.frames import extend, skew_join, aggregate_by
from rowferry.operators.lines import mode_in
from rowferry.sources.storage import materialize

# Pushes are ordered by arrival time, with ties broken by lowest id. Lines within a push keep their request body order.
LINE_ORDER = (
    "named_struct('received_at', received_at, 'push_id', push_id, 'line_no', line_no)"
)


def supplies(name: str) -> str:
    """Return a SQL predicate that is true if a line supplies the column, even as an explicit null."""
    return f"array_contains(supplied, {literal(name)})"


def column_write(name: str, seq_expr: str = "seq") -> str:
    """Return SQL for a line's write to a column as a ``(seq, value)`` struct, or null if the column is omitted.

    The struct wrapper distinguishes "set to null" from "not supplied".
    """
    return f"IF({supplies(name)}, struct({seq_expr} AS seq, data.{quote_identifier(name)} AS value), NULL)"


def not_matched_by_primary_key(table: TableSpec) -> str:
    """Return a SQL predicate for updates and deletes that match on anything other than the full primary key."""
    return f"({mode_in('update', 'delete')} AND match_on <> {string_array(table.in_table_order(table.keys))})"


def inserted_values(table: TableSpec) -> dict[str, str]:
    """Return the insert expression for each column. Omitted fields use the default; explicit nulls stay null."""
    column_exprs = {}
    for column in table.columns:
        expr = f"data.{quote_identifier(column.name)}"
        if column.default is not None:
            expr = f"IF({supplies(column.name)}, {expr}, {typed_literal(column.default, column.data_type)})"
        column_exprs[column.name] = expr
    return column_exprs


@dataclass(frozen=True)
class ChangeSet:
    """A batch of pushes to one table, together with their lines.

    ``pushes`` has one row per request, including pushes without lines. ``lines`` has these columns:

    - ``push_id``, ``line_no``, ``push_mode``, ``read_at`` and the raw ``line_text``
    - ``seq``, the sort key for lines across all pushes
    - ``data``, the converted values as a struct, and ``supplied``, the columns present in the line
    - ``match_on``, the supplied columns used to match rows to update or delete
    - ``enforced``, false if the push disables foreign key constraints
    - ``fault``, the rejection reason, or null if the line is applied

    ``match_columns`` holds the match columns shared by all pushes, if known without scanning them.
    """

    table: TableSpec
    pushes: DataFrame
    lines: DataFrame
    match_columns: Sequence[str] | None = None

    @classmethod
    def of(
        cls,
        table: TableSpec,
        pushes: DataFrame,
        typed_df: DataFrame,
        match_columns: Sequence[str] | None,
    ) -> ChangeSet:
        """Build a change set from the output of ``convert_lines``."""
        columns = [
            "push_id",
            "line_no",
            "push_mode",
            "read_at",
            "line_text",
            "data",
            "supplied",
            "match_on",
            "fault",
        ]
        derived_columns = {
            "seq": LINE_ORDER,
            "enforced": "disable_constraints IS NOT TRUE",
        }
        return cls(
            table,
            pushes,
            typed_df.selectExpr(*columns, *alias_expressions(derived_columns)),
            match_columns,
        )

    def with_lines(self, lines: DataFrame) -> ChangeSet:
        return replace(self, lines=lines)

    def materialized(self) -> ChangeSet:
        """Materialize the lines so that parsing and validation run only once across multiple outputs."""
        return self.with_lines(materialize(self.lines))

    def in_modes(self, *modes: str) -> ChangeSet:
        return replace(
            self,
            pushes=self.pushes.where(mode_in(*modes)),
            lines=self.lines.where(mode_in(*modes)),
        )

    def failing(
        self, reason: str, condition: str, lines: DataFrame | None = None
    ) -> ChangeSet:
        """Set ``fault`` to ``reason`` on lines that satisfy ``condition`` and are not already rejected.

        Pass ``lines`` to provide extra columns referenced by the condition.
        """
        fault_expr = (
            f"coalesce(fault, IF({condition}, {literal(reason)}, NULL)) AS fault"
        )
        columns = [
            fault_expr if name == "fault" else name for name in self.lines.columns
        ]
        return self.with_lines(
            (self.lines if lines is None else lines).selectExpr(*columns)
        )

    def first_faults(self) -> DataFrame:
        """Return ``push_id``, ``first_bad_line`` and ``first_fault`` for each push with a failed line."""
        failed_df = self.lines.where("fault NOT IN ('push_stopped', 'push_refused')")
        return aggregate_by(
            failed_df,
            ["push_id"],
            first_bad_line="min(line_no)",
            first_fault="min_by(fault, line_no)",
        )

    def stop_at_first_fault(self) -> ChangeSet:
        """Stop each push at its first failure. Earlier lines are applied; later valid lines get ``push_stopped``."""
        return self.materialized().spread_faults(atomic=False)

    def all_or_nothing(self) -> ChangeSet:
        """Make each push atomic: if any line fails, its valid lines are rejected as ``push_refused``."""
        return self.materialized().spread_faults(atomic=True)

    def spread_faults(self, atomic: bool) -> ChangeSet:
        """Propagate failures as in ``all_or_nothing`` if ``atomic``, otherwise as in ``stop_at_first_fault``.

        The lines are scanned twice, so they should already be materialized or cheap to recompute.
        """
        first_failures = materialize(self.first_faults().drop("first_fault"))
        lines = skew_join(self.lines, first_failures, ["push_id"], "left")
        if atomic:
            return self.failing("push_refused", "first_bad_line IS NOT NULL", lines)
        return self.failing("push_stopped", "line_no > first_bad_line", lines)

    def applied(self) -> DataFrame:
        return self.lines.where("fault IS NULL").drop("line_text", "fault")

    def unapplied(self) -> DataFrame:
        """Return the rejected lines with their raw text so that they can be corrected and resubmitted."""
        return self.lines.where("fault IS NOT NULL").selectExpr(
            "push_id", "line_no", "fault AS reason", "line_text"
        )

    def new_rows(self) -> DataFrame:
        """Return the applied lines as complete table rows."""
        return self.applied().selectExpr(
            *alias_expressions(inserted_values(self.table))
        )

    def keyed(self) -> DataFrame:
        """Return the applied lines with their primary key as ``_key``.

        Lines with a null key column cannot match any row and are dropped. The job fails if an update or delete
        matches on anything other than the full primary key.
        """
        error_message = literal(
            f"lines for {self.table.name} must match on the whole primary key here"
        )
        is_non_pk_match = f"fault IS NULL AND {not_matched_by_primary_key(self.table)}"
        key = f"IF({is_non_pk_match}, raise_error({error_message}), {key_from_columns(self.table.keys, 'data')})"
        return (
            extend(self.lines, _key=key)
            .where("fault IS NULL AND _key IS NOT NULL")
            .drop("line_text", "fault")
        )

    def match_sets(self) -> list[list[str]]:
        """Return the distinct ``match_on`` lists of the applied lines. The column count bounds the result size."""
        if self.match_columns is not None and len(self.match_columns) == 1:
            return [list(self.match_columns)]
        return sorted(
            row.match_on
            for row in self.applied().select("match_on").distinct().collect()
        )

    def matching_on(self, columns: list[str]) -> DataFrame:
        """Return the applied lines that match on exactly ``columns``, with the join key as ``_key``.

        Lines with a null in any of these columns are dropped.
        """
        lines = self.applied().where(f"match_on = {string_array(columns)}")
        return extend(lines, _key=key_from_columns(columns, "data")).where(
            "_key IS NOT NULL"
        )
