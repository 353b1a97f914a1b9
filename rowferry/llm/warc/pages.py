"""Write pages to WARC archives with payload deduplication, and read the archives back."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.rows import spread, checkpoint_to_storage, sanitize_text
from rowferry.llm.tasks import ship_package
from rowferry.llm.warc.source import COLUMNS, WarcSource
from rowferry.operators.frames import skew_join, aggregate_by

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base-32 alphabets used by conv() and RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")`` in the session and enable filter pushdown."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, path: str, schema: str = COLUMNS, where: Column | str = "true"
) -> DataFrame:
    """Read the ``schema`` columns of the records under ``path`` that satisfy ``where``; see ``WarcSource``.

    Header predicates in ``where`` are pushed down to the reader and run before any payload is decompressed. Later
    filters are not pushed down: Spark reuses one reader for all queries on a DataFrame, so a filter pushed down for one
    query would also apply to the others.
    """
    register_warc(spark)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    records_df = (
        spark.read.format("warc")
        .schema(schema)
        .option("split_bytes", split_bytes)
        .load(path)
    )
    return records_df.where(where).selectExpr("inline(array(struct(*)))")


def archive_pages(
    pages: DataFrame,
    path: str,
    min_payload_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Append one WARC record per row to the directory ``path``, with the full UTF-8 ``html`` as its payload.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the smallest ``page_id`` gets a ``response``, and the
    others get ``revisit`` records that refer to it and store no payload. Smaller payloads are always responses.

    Null ``html`` is treated as empty. A null ``url`` becomes ``about:blank``, and spaces and control characters in URLs
    are percent-encoded. Null ids sort last. Rows that tie for the smallest id are all responses, so duplicate rows
    produce duplicate records. Other columns are ignored. Empty input produces an empty directory.
    """
    register_warc(pages.sparkSession)
    df = spread(
        pages.select(
            "page_id",
            _sanitize_uri("url"),
            sanitize_text("html").cast("binary").alias("payload"),
        )
    )
    df = df.withColumn("sha1", F.sha1("payload"))
    originals_df = aggregate_by(
        df.where(F.length("payload") >= min_payload_bytes),
        ["sha1"],
        original="min(struct(page_id IS NULL AS lacks_id, page_id, url))",
        copies="count(*)",
    )
    df = skew_join(
        df,
        checkpoint_to_storage(originals_df.where("copies > 1").drop("copies")),
        ["sha1"],
        "left",
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    _to_warc_records(df, F.lit(date)).write.format("warc").mode("append").save(path)


def build_page_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archived page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``url``.

    Size and digest (base-32 SHA-1) are computed from the stored payloads. A revisit inherits both from the response it
    refers to, with that response's page id as ``refers_to``; all three are null if the response is missing.
    """
    base_schema = "page_id long, target_uri string, record_type string"
    raw_df = read_warc(
        spark,
        path,
        f"{base_schema}, record_id string, payload binary",
        "record_type = 'response'",
    )
    hashed_df = raw_df.withColumns(
        {"payload_bytes": F.length("payload").cast("long"), "sha1": F.sha1("payload")}
    )
    responses_df = checkpoint_to_storage(hashed_df.drop("payload"))
    revisits_df = read_warc(
        spark, path, f"{base_schema}, refers_to string", "record_type = 'revisit'"
    )
    targets_df = responses_df.selectExpr(
        "record_id", "page_id AS refers_to", "payload_bytes", "sha1"
    ).distinct()
    resolved_df = skew_join(
        revisits_df.withColumnRenamed("refers_to", "record_id"),
        targets_df,
        ["record_id"],
        "left",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        _hex_to_base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
        F.col("target_uri").alias("url"),
    )


def _to_warc_records(df: DataFrame, date: Column) -> DataFrame:
    is_revisit = F.expr("original IS NOT NULL AND NOT original.page_id <=> page_id")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    return df.select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )


def _sanitize_uri(col_name: str) -> Column:
    escaped = F.transform(
        F.split(col_name, ""),
        lambda char: F.when(
            char <= " ", F.format_string("%%%02X", F.ascii(char))
        ).otherwise(char),
    )
    uri = F.when(
        F.col(col_name).rlike(r"[\x00-\x20]"), F.array_join(escaped, "")
    ).otherwise(F.col(col_name))
    return F.coalesce(uri, F.lit("about:blank")).alias(col_name)


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Derive a UUID from the record's content, so revisits can reference responses and task retries get the same id."""
    digest = F.sha1(F.concat_ws(" ", "sha1", url_col, page_id_col))
    return F.regexp_replace(
        digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base 32, mapping every ten hex digits to eight base-32 digits."""
    parts = [
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)
