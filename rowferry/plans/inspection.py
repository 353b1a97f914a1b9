"""Inspection jobs for data profiling, key integrity checks and migration planning."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.sql import literal
from rowferry.operators import discovery, integrity, profile, sketches
from rowferry.operators.frames import select_non_null_keys, union_all
from rowferry.plans.film_hire import (
    COPIES,
    MEMBERS,
    PAYMENTS,
    RENTALS,
    read_push_log,
    stored,
)
from rowferry.session import side_by_side
from rowferry.sources.catalog import build_relations_document, build_tables_document
from rowferry.sources.database import Database, read_table
from rowferry.sources.outputs import OutputFolder

MIN_UNIQUENESS_RATIO = Fraction(9, 10)
MIN_INCLUSION_RATIO = Fraction(4, 5)
NUM_PULL_RANGES = 32
HOT_KEY_THRESHOLD = 0.015


def describe_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a JSON description of every table, and validate each declared key against the data."""
    output_folder = OutputFolder.reserved(spark, output, "describe_tables", data_dir)
    database = Database.in_folder(spark, data_dir)
    output_folder.document("tables.json", build_tables_document(database.catalog))
    return integrity.audit_tables(database)


def describe_relations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a JSON description of every foreign key, and count the rows that violate it."""
    output_folder = OutputFolder.reserved(spark, output, "describe_relations", data_dir)
    database = Database.in_folder(spark, data_dir)
    output_folder.document("relations.json", build_relations_document(database.catalog))
    return integrity.audit_relations(database)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing parent keys that cause foreign key violations, so that the parents can be pulled or created."""
    return integrity.find_orphan_keys(Database.in_folder(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys in the file-based lineitem table that would violate a primary key constraint."""
    return integrity.find_duplicate_keys(
        read_table(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"]
    )


def relation_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the number of child rows per parent, to predict the size and skew of nested pulls and cascades."""
    return integrity.compute_fanout_stats(Database.in_folder(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column, to choose target types and sizes before a migration and to compare results afterwards."""
    return profile.profile_columns(Database.in_folder(spark, data_dir))


def override_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of caller-specified match columns, and how many rows a single line could match."""
    return discovery.audit_overrides(
        Database.in_folder(spark, data_dir), read_push_log(spark, data_dir).requests
    )


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique or nearly unique columns and column pairs as candidates for a key override."""
    candidates_by_table = side_by_side(
        spark,
        lambda table: discovery.find_candidate_keys(
            stored(spark, data_dir, table), table, MIN_UNIQUENESS_RATIO
        ),
        [COPIES, MEMBERS, RENTALS, PAYMENTS],
    )
    return union_all(candidates_by_table.values())


def discover_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate foreign keys from the data, and flag those that are already declared."""
    return discovery.find_candidate_relations(
        Database.in_folder(spark, data_dir), MIN_INCLUSION_RATIO
    )


def approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every column's distinct count, to shortlist candidate keys and partition columns for a pull."""
    return sketches.estimate_distinct_counts(Database.in_folder(spark, data_dir))


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate boundaries that split rentals and payments into 32 balanced ranges, despite ID gaps and hot keys."""
    partition_columns = {RENTALS: ["rental_id", "member_id"], PAYMENTS: ["rental_id"]}
    return union_all(
        sketches.estimate_split_points(
            stored(spark, data_dir, table), columns, NUM_PULL_RANGES
        ).selectExpr(f"{literal(table.name)} AS table_name", "*")
        for table, columns in partition_columns.items()
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the parent keys referenced by at least 2% of a relation's child rows. Keys below 1% are never reported."""
    return sketches.find_hot_keys(
        Database.in_folder(spark, data_dir), HOT_KEY_THRESHOLD
    )


def approx_row_exists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check pushed rental IDs against a Bloom filter of the stored IDs, so that definitely new rows need no lookup."""
    output_folder = OutputFolder.reserved(spark, output, "approx_row_exists", data_dir)
    stored_keys_df = select_non_null_keys(
        stored(spark, data_dir, RENTALS), RENTALS.keys
    )
    bloom_filter_df = output_folder.table(
        "key_filter", sketches.build_bloom_filter(stored_keys_df)
    )
    lines_df = (
        read_push_log(spark, data_dir)
        .in_modes("insert", "update")
        .changes(RENTALS)
        .applied()
    )
    pushed_keys_df = select_non_null_keys(
        lines_df.select("data.*"), RENTALS.keys
    ).distinct()
    return sketches.probe_bloom_filter(
        pushed_keys_df, bloom_filter_df
    ).withColumnRenamed("_key", "rental_id")
