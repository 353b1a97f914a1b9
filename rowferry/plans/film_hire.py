"""Schema definitions and readers for the film-hire database, its mirror and its request logs.

Table-specific jobs use these definitions, which are versioned with the jobs. Jobs that process every
table in a database read its catalog tables instead, through ``Database.in_folder``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rowferry.model import Catalog, ColumnSpec, Relation, TableSpec
from rowferry.operators.changes import ChangeSet
from rowferry.operators.pull_log import PULLS_SCHEMA
from rowferry.operators.push_log import LINES_SCHEMA, REQUESTS_SCHEMA, PushLog
from rowferry.sources.database import Database, read_table

_column = ColumnSpec.of

STORES = TableSpec(
    "stores",
    (
        _column("store_id", "bigint"),
        _column("store_name", "varchar", 40),
        _column("opens_at", "time"),
        _column("last_update", "timestamp"),
    ),
    keys=("store_id",),
)
FILMS = TableSpec(
    "films",
    (
        _column("film_id", "bigint"),
        _column("title", "varchar", 80),
        _column("synopsis", "varchar", 65535),
        _column("release_year", "smallint"),
        _column("rental_days", "tinyint", default=5),
        _column("rental_rate", "decimal(10,2)", default=Decimal("2.50")),
        _column("takings", "decimal(38,9)"),
        _column("score", "real"),
        _column("popularity", "double"),
        _column("in_colour", "boolean", default=True),
        _column("licensed_on", "date"),
        _column("master_crc", "bigint"),
        _column("thumbnail", "varbinary", 4096),
        _column("special_features", "varchar[]"),
        _column("chapter_secs", "integer[]"),
        _column("fulltext", "tsvector"),
        _column("last_update", "timestamp"),
    ),
    keys=("film_id",),
)
COPIES = TableSpec(
    "copies",
    (
        _column("film_id", "bigint"),
        _column("copy_no", "smallint"),
        _column("store_id", "bigint"),
        _column("shelf", "varchar", 8),
        _column("wear", "varchar", 10, default="new"),
        _column("last_update", "timestamp"),
    ),
    keys=("film_id", "copy_no"),
)
MEMBERS = TableSpec(
    "members",
    (
        _column("member_id", "bigint"),
        _column("store_id", "bigint"),
        _column("referred_by", "bigint"),
        _column("full_name", "varchar", 40),
        _column("email", "varchar", 60),
        _column("tier", "varchar", 10, default="basic"),
        _column("points", "integer", default=0),
        _column("active", "boolean", default=True),
        _column("joined_on", "date"),
        _column("remarks", "varchar", 65535),
        _column("last_update", "timestamp"),
    ),
    keys=("member_id",),
)
RENTALS = TableSpec(
    "rentals",
    (
        _column("rental_id", "bigint"),
        _column("member_id", "bigint"),
        _column("film_id", "bigint"),
        _column("copy_no", "smallint"),
        _column("store_id", "bigint"),
        _column("rented_at", "timestamp"),
        _column("due_on", "date"),
        _column("returned_at", "timestamp"),
        _column("fee", "decimal(10,2)", default=Decimal("0.00")),
        _column("rental_status", "varchar", 10, default="open"),
    ),
    keys=("rental_id",),
)
PAYMENTS = TableSpec(
    "payments",
    (
        _column("rental_id", "bigint"),
        _column("member_id", "bigint"),
        _column("amount", "decimal(10,2)"),
        _column("tender", "varchar", 10, default="cash"),
        _column("paid_at", "timestamp"),
    ),
)

COPY_FILM = Relation("copies_film_fk", "films", ("film_id",), "copies", ("film_id",))
COPY_STORE = Relation(
    "copies_store_fk", "stores", ("store_id",), "copies", ("store_id",)
)
MEMBER_REFERRER = Relation(
    "members_referrer_fk", "members", ("member_id",), "members", ("referred_by",)
)
MEMBER_STORE = Relation(
    "members_store_fk", "stores", ("store_id",), "members", ("store_id",)
)
PAYMENT_MEMBER = Relation(
    "payments_member_fk", "members", ("member_id",), "payments", ("member_id",)
)
PAYMENT_RENTAL = Relation(
    "payments_rental_fk", "rentals", ("rental_id",), "payments", ("rental_id",)
)
RENTAL_COPY = Relation(
    "rentals_copy_fk",
    "copies",
    ("film_id", "copy_no"),
    "rentals",
    ("film_id", "copy_no"),
)
RENTAL_MEMBER = Relation(
    "rentals_member_fk", "members", ("member_id",), "rentals", ("member_id",)
)

CATALOG = Catalog(
    (STORES, FILMS, COPIES, MEMBERS, RENTALS, PAYMENTS),
    (
        COPY_FILM,
        COPY_STORE,
        MEMBER_REFERRER,
        MEMBER_STORE,
        PAYMENT_MEMBER,
        PAYMENT_RENTAL,
        RENTAL_COPY,
        RENTAL_MEMBER,
    ),
)


def database(spark: SparkSession, data_dir: str) -> Database:
    return Database.in_folder(spark, data_dir, CATALOG)


def stored(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table's base snapshot, before any logged push is applied."""
    return read_table(spark, data_dir, table.name, table.schema)


def read_mirror_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mirror database's copy of the members table."""
    return read_table(spark, data_dir, "mirror_members", MEMBERS.schema)


def read_push_log(spark: SparkSession, data_dir: str) -> PushLog:
    requests_df = read_table(spark, data_dir, "push_requests", REQUESTS_SCHEMA)
    return PushLog(requests_df, read_table(spark, data_dir, "push_lines", LINES_SCHEMA))


def read_primary_key_pushes(
    spark: SparkSession, data_dir: str, table: TableSpec, *modes: str
) -> ChangeSet:
    """Read a table's logged pushes in the given modes, excluding those that override its primary key."""
    return (
        read_push_log(spark, data_dir).in_modes(*modes).by_primary_key().changes(table)
    )


def pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pull_requests", PULLS_SCHEMA)
