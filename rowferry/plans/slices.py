"""Subsetting jobs: extract independently loadable database subsets and compute row load order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.render import format_key
from rowferry.functions.sql import literal, column_refs
from rowferry.operators import hierarchy, subset
from rowferry.operators.frames import (
    extend,
    with_match_flag,
    select_non_null_keys,
    look_up,
    aggregate_by,
    union_all,
)
from rowferry.plans import film_hire
from rowferry.plans.film_hire import MEMBERS, PAYMENT_RENTAL, RENTAL_MEMBER, stored
from rowferry.session import side_by_side
from rowferry.sources.database import Database
from rowferry.sources.outputs import OutputFolder

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 7


def _referral_edges(members: DataFrame) -> DataFrame:
    return select_non_null_keys(members, MEMBERS.keys, parent="referred_by")


def subset_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract lost rentals, their payments and all ancestor rows as an independently loadable subset."""
    out = OutputFolder.reserved(spark, output, "subset_extract", data_dir)
    database = Database.in_folder(spark, data_dir)
    lost_rentals = database.read("rentals").where("rental_status = 'lost'")
    seed_tables = {
        "rentals": lost_rentals,
        "payments": subset.children(database, PAYMENT_RENTAL, lost_rentals),
    }
    subset_tables = subset.include_ancestors(database, seed_tables)
    side_by_side(
        spark, lambda name: out.lines(name, subset_tables[name]), subset_tables
    )
    keys = [
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{format_key(column_refs(database.catalog.table(name).keys or PAYMENT_RENTAL.child_keys))} AS row_key",
        )
        for name, df in subset_tables.items()
    ]
    return aggregate_by(
        union_all(keys), ["table_name", "row_key"], row_count="count(*)"
    )


def subset_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a test database from a deterministic 10% sample of members, their rentals and those rentals' payments."""
    out = OutputFolder.reserved(spark, output, "subset_sample", data_dir)
    database = film_hire.database(spark, data_dir)
    members = out.table(
        "members",
        subset.sample_by_key(
            database.read("members"), MEMBERS, SAMPLE_FRACTION, SAMPLE_SEED
        ),
    )
    rentals = out.table("rentals", subset.children(database, RENTAL_MEMBER, members))
    payments = out.table("payments", subset.children(database, PAYMENT_RENTAL, rentals))
    rental_payment_counts = rentals.join(
        aggregate_by(payments, ["rental_id"], payments="count(*)"), "rental_id", "left"
    )
    member_activity = union_all(
        [
            members.select("member_id"),
            rental_payment_counts.select("member_id", "rental_id", "payments"),
        ]
    )
    return aggregate_by(
        member_activity,
        ["member_id"],
        rental_count="count(rental_id)",
        payment_count="coalesce(sum(payments), 0)",
    )


def row_load_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Topologically sort members into load levels, so referrers are inserted before the members they referred."""
    out = OutputFolder.reserved(spark, output, "row_load_order", data_dir)
    members = stored(spark, data_dir, MEMBERS)
    depths = hierarchy.load_levels(_referral_edges(members))
    levels = depths.selectExpr(
        "_key", "CAST(depth AS int) AS load_level", "origin AS root_id"
    )
    # load_level can have high cardinality, so sort by it instead of using it as a partition column.
    members_with_levels = extend(
        look_up(members, "member_id", levels, "inner"),
        has_level="load_level IS NOT NULL",
    )
    sorted_members = members_with_levels.orderBy("has_level", "load_level", "member_id")
    written = out.table("members", sorted_members, "has_level")
    return written.select("member_id", "load_level", "root_id")


def reference_cycles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect cycles in member referrals and break each one by deferring one referral to a later update."""
    out = OutputFolder.reserved(spark, output, "reference_cycles", data_dir)
    members = stored(spark, data_dir, MEMBERS)
    cycles = extend(
        hierarchy.rings(_referral_edges(members)), is_deferred="_key = ring_id"
    )
    flagged_members = with_match_flag(
        members, "member_id", cycles.where("is_deferred"), "is_deferred"
    )
    out.table(
        "members",
        extend(flagged_members, referred_by="IF(is_deferred, NULL, referred_by)").drop(
            "is_deferred"
        ),
    )
    out.lines(
        "deferred_updates",
        flagged_members.where("is_deferred").select("member_id", "referred_by"),
    )
    return look_up(
        members.select("member_id", "referred_by"), "member_id", cycles, "inner"
    )


def linked_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of members linked by referrals or payments, so each can be migrated independently."""
    members, rentals, payments = map(
        film_hire.database(spark, data_dir).read, ["members", "rentals", "payments"]
    )
    renters = select_non_null_keys(rentals, ["rental_id"], b="member_id")
    payment_edges = look_up(
        payments.selectExpr("rental_id", "member_id AS a"),
        "rental_id",
        renters,
        "inner",
    )
    edges = union_all(
        [
            payment_edges.select("a", "b"),
            members.selectExpr("member_id AS a", "referred_by AS b"),
        ]
    )
    rental_counts = aggregate_by(
        select_non_null_keys(rentals, ["member_id"]), ["_key"], weight="count(*)"
    )
    nodes = (
        select_non_null_keys(members, MEMBERS.keys)
        .join(rental_counts, "_key", "left")
        .fillna(0, ["weight"])
    )
    return subset.find_connected_components(nodes, edges).toDF(
        "member_id", "group_id", "group_members", "group_rentals"
    )
