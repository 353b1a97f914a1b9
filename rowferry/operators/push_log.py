"""A log of push requests and their raw lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rowferry.functions.sql import literal, column_refs, string_array
from rowferry.model import Catalog, TableSpec
from rowferry.operators.changes import ChangeSet
from rowferry.operators.frames import skew_join, aggregate_by
from rowferry.operators.lines import is_supported_request, mode_in, convert_lines

REQUESTS_SCHEMA = (
    "push_id bigint, received_at timestamp_ntz, table_name string, push_mode string, "
    "disable_constraints boolean, key_override array<string>"
)
LINES_SCHEMA = "push_id bigint, line_no bigint, read_at timestamp_ntz, line_text string"


@dataclass(frozen=True)
class PushLog:
    """Push ``requests`` (one row per push) and their ``lines``, which may include duplicates and orphans.

    Filter the log first so that only the lines of the selected pushes are shuffled and parsed.
    """

    requests: DataFrame
    lines: DataFrame
    may_override_keys: bool = True

    def where(self, condition: str) -> PushLog:
        return replace(self, requests=self.requests.where(condition))

    def to_tables(self, table_names: Sequence[str]) -> PushLog:
        return self.where(f"table_name IN ({', '.join(map(literal, table_names))})")

    def in_modes(self, *modes: str) -> PushLog:
        return self.where(mode_in(*modes))

    def by_primary_key(self) -> PushLog:
        return replace(self.where("key_override IS NULL"), may_override_keys=False)

    def by_override(self, *key_columns: str) -> PushLog:
        """Filter to pushes whose ``key_override`` equals ``key_columns``, or is non-null if none are given."""
        return self.where(
            f"key_override = {string_array(key_columns)}"
            if key_columns
            else "key_override IS NOT NULL"
        )

    def entries(self, keep_strays: bool = False) -> DataFrame:
        """Join lines to their requests and deduplicate. ``keep_strays`` keeps lines with no matching request.

        Deduplication shuffles by line, which also spreads a very large push across all tasks before parsing.
        """
        return skew_join(
            self.lines, self.requests, ["push_id"], "left" if keep_strays else "inner"
        ).distinct()

    def changes(self, table: TableSpec) -> ChangeSet:
        """Build a change set from one table's pushes, with ``fault`` set only on lines that fail validation."""
        table_log = self.to_tables([table.name])
        match_columns = None if self.may_override_keys else table.keys
        return ChangeSet.of(
            table,
            table_log.requests,
            convert_lines(table_log.entries(), table),
            match_columns,
        )

    def last_truncate(self, table_name: str) -> PushLog:
        """Filter to the table's latest truncate push, if any, which supersedes all earlier pushes."""
        return (
            self.to_tables([table_name])
            .in_modes("truncate")
            .where(f"NOT {self.precedes_last_truncate(table_name)}")
        )

    def precedes_last_truncate(self, table_name: str, within: str | None = None) -> str:
        """Build a predicate that is true if (``received_at``, ``push_id``) precedes the table's latest truncate."""
        truncates_df = self.to_tables([table_name]).in_modes("truncate").requests
        latest_df = truncates_df.selectExpr("max(struct(received_at, push_id)) AS push")
        truncate_timestamp, truncate_push_id = latest_df.selectExpr(
            "CAST(push.received_at AS string)", "push.push_id"
        ).collect()[0]
        if truncate_push_id is None:
            return "false"
        received_at, push_id = column_refs(["received_at", "push_id"], within)
        truncate_timestamp = f"TIMESTAMP_NTZ {literal(truncate_timestamp)}"
        return f"({received_at} < {truncate_timestamp} OR {received_at} = {truncate_timestamp} AND {push_id} < {truncate_push_id})"


def predict_push_outcomes(
    requests_df: DataFrame, validated_df: DataFrame, catalog: Catalog
) -> DataFrame:
    """Predict whether each push would be rejected, stop at an invalid line or succeed, and how many lines would apply.

    ``validated_df`` must contain one row per line with its ``fault``, and is scanned twice.
    """
    fault_summary_df = aggregate_by(
        validated_df.where("fault IS NOT NULL"),
        ["push_id"],
        bad_lines="count(*)",
        first_bad_line="min(line_no)",
        first_fault="min_by(fault, line_no)",
    )
    line_counts_df = aggregate_by(
        skew_join(validated_df, fault_summary_df, ["push_id"], "left"),
        ["push_id"],
        line_count="count(*)",
        applied_lines="count_if(first_bad_line IS NULL OR line_no < first_bad_line)",
    )
    outcome_expr = f"IF({is_supported_request(catalog.tables)}, IF(bad_lines > 0, 'stopped', 'ok'), 'refused')"
    return (
        requests_df.join(line_counts_df, "push_id", "left")
        .join(fault_summary_df, "push_id", "left")
        .selectExpr(
            "push_id",
            f"{outcome_expr} AS verdict",
            "coalesce(line_count, 0) AS line_count",
            "coalesce(bad_lines, 0) AS bad_lines",
            "first_bad_line",
            "first_fault",
            "coalesce(applied_lines, 0) AS applied_lines",
        )
    )
