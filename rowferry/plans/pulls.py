"""Pull jobs that extract rows from tables, for a single request or a batch of logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import free_sql, nested, pull_log
from rowferry.operators.pull import Pull, to_portable_columns, pull
from rowferry.plans import film_hire
from rowferry.plans.film_hire import CATALOG, RENTALS, database, pull_requests, stored
from rowferry.sources.database import Database
from rowferry.sources.outputs import OutputFolder
from rowferry.sources.storage import materialize
from rowferry.workflows.transfer import export_in_chunks, pull_to_files

EXPORT_CHUNKS = 32

RENTAL_DOCUMENT = nested.DocumentLayout(
    "rentals",
    parents=(
        nested.Parent("member", film_hire.RENTAL_MEMBER),
        nested.Parent(
            "copy", film_hire.RENTAL_COPY, (nested.Parent("film", film_hire.COPY_FILM),)
        ),
    ),
    lists=(nested.Children("payments", film_hire.PAYMENT_RENTAL),),
)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments, including duplicate rows, using a pull with no options."""
    return pull(database(spark, data_dir), "payments")


def pull_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member contact details. Only the selected columns are read, and they are returned in schema order."""
    return pull(
        database(spark, data_dir),
        "members",
        Pull(columns=["email", "full_name", "member_id"]),
    )


def pull_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open rentals of copy number 1, using equality filters that are type-converted and pushed down to the scan."""
    return pull(
        database(spark, data_dir),
        "rentals",
        Pull(values={"rental_status": "open", "copy_no": "1"}),
    )


def pull_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals whose return time precedes their rental time, using a SQL predicate."""
    return pull(
        database(spark, data_dir), "rentals", Pull(where="returned_at < rented_at")
    )


def pull_late_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals returned late, combining a projection, an equality filter and a predicate on unselected columns."""
    request = Pull(
        columns=["rental_id", "member_id", "fee"],
        values={"rental_status": "returned"},
        where="CAST(returned_at AS date) > due_on",
    )
    return pull(database(spark, data_dir), "rentals", request)


def pull_to_ndjson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export returned rentals of copy number 1 with a fee over 3 or a null return time as NDJSON."""
    request = Pull(
        columns=["fee", "rental_id", "returned_at", "member_id", "fee"],
        values={"copy_no": "0x1", "rental_status": "returned"},
        where="(fee > 3 OR returned_at IS NULL)",
        limit=0,
    )
    return pull_to_files(
        spark, data_dir, "rentals", request, catalog=CATALOG, output=output
    )


def pull_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 overdue rentals with the earliest due dates, breaking ties by ID for a deterministic result."""
    request = Pull(
        columns=["rental_id", "member_id", "due_on", "fee"],
        values={"rental_status": "overdue"},
        limit=100,
        order_by=["due_on", "rental_id"],
    )
    return pull(database(spark, data_dir), "rentals", request)


def pull_where_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active members who have an unpaid rental with a fee over 5, using subqueries on other tables."""
    request = Pull(
        columns=["member_id", "full_name", "email"],
        values={"active": True},
        where="member_id IN (SELECT r.member_id FROM rentals r WHERE r.fee > 5 "
        "AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.rental_id = r.rental_id))",
    )
    return pull(database(spark, data_dir), "members", request)


def ndjson_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the films table, which covers every supported type, as NDJSON and read it back losslessly."""
    return pull_to_files(spark, data_dir, "films", catalog=CATALOG, output=output)


def export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the array, vendor-specific and binary columns of films to portable strings and string arrays."""
    columns = ["film_id", "thumbnail", "special_features", "chapter_secs", "fulltext"]
    return to_portable_columns(pull(database(spark, data_dir), "films", Pull(columns)))


def pull_chunked_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export rentals as 32 evenly sized, key-ordered NDJSON chunks, so that an interrupted export or load can resume."""
    output_folder = OutputFolder.reserved(
        spark, output, "pull_chunked_export", data_dir
    )
    return export_in_chunks(
        stored(spark, data_dir, RENTALS), RENTALS, EXPORT_CHUNKS, output_folder
    )


def pull_nested_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one JSON document per rental with its member, copy, film and payments, and return a summary of each.

    Denormalizing the parent rows makes the documents many times larger than the tables, so the files are compressed.
    """
    output_folder = OutputFolder.reserved(
        spark, output, "pull_nested_documents", data_dir
    )
    documents_df = output_folder.ndjson(
        "documents",
        nested.build_documents(database(spark, data_dir), RENTAL_DOCUMENT),
        gzip=True,
    )
    sum_expr = "CAST(total + coalesce(payment.amount, 0) AS decimal(20, 2))"
    return documents_df.selectExpr(
        "rental_id",
        "member.member_id IS NOT NULL AS has_member",
        "copy.film_id IS NOT NULL AS has_copy",
        "member.email",
        "copy.shelf",
        "copy.film.title",
        "bigint(size(payments)) AS payment_count",
        f"aggregate(payments, CAST(0 AS decimal(20, 2)), (total, payment) -> {sum_expr}) AS paid_total",
    )


def pull_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every logged pull and compute its result size before executing it."""
    return pull_log.size_up(
        Database.in_folder(spark, data_dir), pull_requests(spark, data_dir)
    )


def pull_batch_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Execute the logged pulls on rentals with no WHERE clause as one batch, each with its own filters, columns and limit."""
    output_folder = OutputFolder.reserved(spark, output, "pull_batch_rows", data_dir)
    valid_pulls_df = materialize(
        pull_log.typed_pulls(pull_requests(spark, data_dir), RENTALS).where(
            "verdict = 'ok'"
        )
    )
    results_df = materialize(
        pull_log.serve(stored(spark, data_dir, RENTALS), RENTALS, valid_pulls_df)
    )
    output_folder.lines("answers", results_df, only="selected")
    return pull_log.blank_unselected(results_df, RENTALS, always=RENTALS.keys)


def pull_batch_free_sql(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Execute the logged pulls that have SQL predicates, including subqueries and PostgreSQL operators."""
    output_folder = OutputFolder.reserved(
        spark, output, "pull_batch_free_sql", data_dir
    )
    results_df = free_sql.serve_filtered_pulls(
        database(spark, data_dir), pull_requests(spark, data_dir)
    )
    return output_folder.table("answers", results_df)
