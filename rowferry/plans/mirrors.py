"""Replication jobs that create mirrors, compare them with their source and synchronize them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.sql import join_with_commas
from rowferry.operators import compare, sketches
from rowferry.plans.film_hire import MEMBERS, read_mirror_members, stored
from rowferry.sources.database import Database
from rowferry.sources.outputs import OutputFolder
from rowferry.workflows.mirroring import refresh_incrementally, synchronize
from rowferry.workflows.transfer import copy_tables

KEYS_PER_RANGE = 100


def _load_source_and_mirror(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stored(spark, data_dir, MEMBERS), read_mirror_members(spark, data_dir)


def copy_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Describe the database, pull every table as NDJSON, load it into an empty target and verify the copy."""
    output_folder = OutputFolder.reserved(spark, output, "copy_database", data_dir)
    return copy_tables(Database.in_folder(spark, data_dir), output_folder)


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the members table with its mirror, cell by cell."""
    return compare.cell_differences(*_load_source_and_mirror(spark, data_dir), MEMBERS)


def sync_mirror(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build, push and verify the minimal change sets that sync the mirror with members, and return their lines."""
    output_folder = OutputFolder.reserved(spark, output, "sync_mirror", data_dir)
    changes = synchronize(
        *_load_source_and_mirror(spark, data_dir), MEMBERS, output_folder
    )
    return changes.lines.selectExpr(
        "data.*", "push_mode", f"{join_with_commas('supplied')} AS supplied"
    )


def reconcile_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts and digests per range of 100 member IDs, so that only differing ranges need to be pulled again."""
    source_and_mirror = _load_source_and_mirror(spark, data_dir)
    source_digests_df, mirror_digests_df = (
        compare.range_digests(df, MEMBERS, KEYS_PER_RANGE) for df in source_and_mirror
    )
    return compare.compare_digests(source_digests_df, mirror_digests_df)


def approx_mirror_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-column Jaccard similarity to measure mirror drift, exchanging only small theta sketches."""
    source_sketches_df, mirror_sketches_df = (
        sketches.build_theta_sketches(df, MEMBERS)
        for df in _load_source_and_mirror(spark, data_dir)
    )
    return sketches.estimate_jaccard_similarity(source_sketches_df, mirror_sketches_df)


def pull_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the mirror by pulling only the members that changed since its ``last_update`` high-water mark."""
    output_folder = OutputFolder.reserved(spark, output, "pull_incremental", data_dir)
    return refresh_incrementally(
        *_load_source_and_mirror(spark, data_dir), MEMBERS, "last_update", output_folder
    )


def merge_newest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the members table and its mirror after both were modified, keeping the latest version of each row."""
    output_folder = OutputFolder.reserved(spark, output, "merge_newest", data_dir)
    merged_df = compare.merge_newest(
        *_load_source_and_mirror(spark, data_dir), MEMBERS, "last_update"
    )
    return output_folder.table("members", merged_df)
