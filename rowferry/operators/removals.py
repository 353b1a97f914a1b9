"""Match rows to the deletes that remove them, for tables that receive inserts and deletes but no updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowferry.operators.frames import (
    look_up,
    prefilter_by_keys,
    aggregate_by,
    union_all,
)
from rowferry.operators.matching import Matcher
from rowferry.operators.ordering import KeyedWindow
from rowferry.sources.storage import materialize


def find_rows_matching_deletes(
    df: DataFrame, deletes_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the rows that match any delete (``data``, ``match_on``), deduplicated by ``_born``."""
    delete_keys_df = deletes_df.selectExpr(f"{matcher.probe_key()} AS _key")
    candidates_df = prefilter_by_keys(matcher.spread(df), "_key", delete_keys_df)
    return (
        look_up(candidates_df, "_key", delete_keys_df.distinct(), "left_semi")
        .drop("_key")
        .dropDuplicates(["_born"])
    )


def with_removed_at(
    df: DataFrame, deletes_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Add ``_removed_at``: the ``seq`` of the first matching delete after the row's ``_born`` sequence number, or null.

    A delete without match columns matches every row. To avoid a pairwise join, rows and deletes are sorted into one
    event sequence per match key, and a window finds each row's next delete. Only keys present on both sides are sorted.
    ``df`` is read three times and ``deletes_df`` twice.
    """
    row_events_df = matcher.spread(df).selectExpr("_key", "_born AS seq")
    delete_events_df = deletes_df.selectExpr(
        f"{matcher.probe_key()} AS _key", "seq", "seq AS removal"
    )
    events_df = materialize(
        union_all(
            [
                _semi_join_on_key(row_events_df, delete_events_df),
                _semi_join_on_key(delete_events_df, row_events_df),
            ]
        )
    )
    next_deletes_df = (
        KeyedWindow.of(events_df, ["_key"], ["seq"])
        .following(_removed_at="removal")
        .rows.where("removal IS NULL")
    )
    first_deletes_df = aggregate_by(
        next_deletes_df.selectExpr("seq AS _key", "_removed_at"),
        ["_key"],
        _removed_at="min(_removed_at)",
    )
    return look_up(df, "_born", first_deletes_df)


def _semi_join_on_key(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return look_up(left_df, "_key", right_df.select("_key").distinct(), "left_semi")
