"""Deduplicate lines across documents using only built-in Spark functions.

Lines are shuffled only as hashes and positions. Hot keys (very common lines) are pre-aggregated before the shuffle and
split by adaptive query execution in the join. Full texts are shuffled at most once, to join the positions to drop.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.rows import (
    content_key,
    spread,
    checkpoint_to_storage,
    sanitize_text,
    hash128,
)
from rowferry.operators.frames import skew_join, aggregate_by

_WHITESPACE = " \t\n\v\f\r"


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Deduplicate lines, returning ``doc_id``, the original ``n_lines``, ``n_dropped`` and the remaining ``text``.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least
    ``min_length`` code points and appears in at least ``min_documents`` documents, the document with the smallest id
    keeps all its occurrences and the others drop theirs. Line order is preserved.

    Null or empty text counts as one empty line, and long text is not truncated. Rows with the same id count as one
    document but are returned individually. The same applies to null ids, which sort last. Other columns are ignored,
    and empty input produces empty output.
    """
    deduplicated = _with_deduplicated_text(
        docs.select("doc_id", "text"), min_documents, min_length
    )
    return deduplicated.select("row.doc_id", "n_lines", "n_dropped", "text")


def drop_duplicate_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, preserving all rows and columns. Null text stays null."""
    row = F.col("row")
    deduplicated_text = F.when(F.col("n_dropped") > 0, F.col("text")).otherwise(
        row["text"]
    )
    columns = [
        (deduplicated_text if name == "text" else row[name]).alias(name)
        for name in docs.columns
    ]
    return _with_deduplicated_text(docs, min_documents, min_length).select(columns)


def _with_deduplicated_text(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Add line counts and deduplicated text, nesting the input columns in a ``row`` struct to avoid name collisions."""
    docs = spread(docs)
    rows = docs.select(
        F.struct("*").alias("row"), content_key(docs, "doc_id", "text").alias("row_key")
    )
    lines = F.split(sanitize_text("row.text"), "\n").alias("lines")
    drop_positions = _positions_to_drop(
        rows.select("row.doc_id", "row_key", lines), min_documents, min_length
    )
    joined = skew_join(rows, drop_positions, ["row_key"], "left").select(
        "row", lines, "positions"
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), positions), position -> lines[position])"
    return joined.selectExpr(
        "row",
        "bigint(size(lines)) AS n_lines",
        "bigint(coalesce(array_size(positions), 0)) AS n_dropped",
        f"array_join(IF(positions IS NULL, lines, {remaining_lines_expr}), chr(10)) AS text",
    )


def _positions_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    exploded = docs.select(
        "doc_id", "row_key", F.posexplode_outer("lines").alias("position", "line")
    )
    stripped = exploded.withColumn("line", F.btrim("line", F.lit(_WHITESPACE))).where(
        F.length("line") >= min_length
    )
    normalized = stripped.withColumn("line", _ascii_lower(F.col("line")))
    lines = checkpoint_to_storage(
        normalized.select(
            "doc_id", "row_key", "position", hash128(F.col("line")).alias("line_key")
        )
    )
    line_stats = aggregate_by(
        lines.select("line_key", "doc_id").distinct(),
        ["line_key"],
        documents="count(*)",
        keeper="min(doc_id)",
    )
    duplicate_keys = line_stats.where(F.col("documents") >= min_documents).drop(
        "documents"
    )
    dropped_lines = skew_join(lines, duplicate_keys, ["line_key"]).where(
        "NOT doc_id <=> keeper"
    )
    return checkpoint_to_storage(
        aggregate_by(dropped_lines, ["row_key"], positions="collect_set(position)")
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
