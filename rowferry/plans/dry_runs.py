"""Dry-run jobs that inspect logged pushes and predict their effects without modifying any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.model import Catalog
from rowferry.operators import conflicts, conform, constraints, matching
from rowferry.operators.frames import extend
from rowferry.operators.lines import validate_lines
from rowferry.operators.push_log import predict_push_outcomes
from rowferry.plans.film_hire import (
    COPIES,
    MEMBERS,
    RENTALS,
    read_push_log,
    read_primary_key_pushes,
    stored,
)
from rowferry.sources.database import Database
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import materialize


def _lines_for_known_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog]:
    catalog = Database.in_folder(spark, data_dir).catalog
    return read_push_log(spark, data_dir).to_tables(catalog.names).entries(), catalog


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the insert and upsert lines for films to the table schema, and report the fields that fail to convert."""
    films_spec = Database.in_folder(spark, data_dir).catalog.table("films")
    return conform.conform(
        read_push_log(spark, data_dir)
        .to_tables(["films"])
        .in_modes("insert", "upsert")
        .entries(),
        films_spec,
    )


def conform_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every pushed 16-, 32- and 64-bit integer from decimal, hexadecimal or octal notation."""
    return conform.decoded_integers(*_lines_for_known_tables(spark, data_dir))


def conform_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every pushed timestamp as local time, dropping UTC offsets and time zones."""
    return conform.parsed_timestamps(*_lines_for_known_tables(spark, data_dir))


def conform_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every value pushed to a date column, truncating timestamps to dates."""
    return conform.parsed_dates(*_lines_for_known_tables(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pushed fields that are not in the table schema, with the closest matching column for each."""
    return conform.unknown_fields(*_lines_for_known_tables(spark, data_dir))


def oversize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pushed strings that exceed their column's maximum length, before a database rejects them."""
    lines_df, catalog = _lines_for_known_tables(spark, data_dir)
    return conform.oversize_strings(
        validate_lines(lines_df.where("push_mode <> 'delete'"), catalog), catalog
    )


def push_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every logged push against the schema, report where it would fail and write invalid lines separately."""
    output_folder = OutputFolder.reserved(spark, output, "push_validate", data_dir)
    catalog = Database.in_folder(spark, data_dir).catalog
    push_log = read_push_log(spark, data_dir)
    validated_df = validate_lines(push_log.entries(keep_strays=True), catalog).select(
        "push_id", "line_no", "fault", "line_text"
    )
    validated_df = materialize(
        extend(validated_df, line_text="IF(fault IS NULL, NULL, line_text)")
    )
    results = {
        "verdicts": predict_push_outcomes(push_log.requests, validated_df, catalog),
        "bad_lines": validated_df.where("fault IS NOT NULL"),
    }
    return output_folder.tables(results)["verdicts"]


def row_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line pushed to members with the stored rows, to detect new rows and no-op changes."""
    changes = read_primary_key_pushes(
        spark, data_dir, MEMBERS, "insert", "update", "upsert"
    )
    return matching.rows_exist(stored(spark, data_dir, MEMBERS), changes)


def push_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in copies that each update and delete push would affect if executed line by line."""
    changes = read_primary_key_pushes(
        spark, data_dir, COPIES, "update", "delete"
    ).stop_at_first_fault()
    return matching.push_counts(stored(spark, data_dir, COPIES), changes)


def push_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the insert lines that violate a foreign key when applied in order, and whether the parent arrives later."""
    database = Database.in_folder(spark, data_dir)
    inserts_df = validate_lines(
        read_push_log(spark, data_dir).in_modes("insert").entries(), database.catalog
    )
    return constraints.find_insert_order_violations(
        inserts_df.where("fault IS NULL"), database
    )


def push_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule the pushes to rentals in batches of parallel pushes, preserving the order of those that share a key."""
    return conflicts.waves(
        read_primary_key_pushes(
            spark, data_dir, RENTALS, "insert", "update", "delete"
        ).stop_at_first_fault()
    )
