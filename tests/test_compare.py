"""Tests for hash-based row comparison."""

import datetime

from rowferry.functions.sql import row_hash
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "a string, item string, lists array<array<int>>, pair struct<x int, y int>, tags map<string, int>, at timestamp_ntz"
BASE_TIMESTAMP = datetime.datetime(2025, 1, 1)
NEAR_DUPLICATE_ROWS = [
    {},
    *({name: text} for name in ("a", "item") for text in ("", "x", "X", "x ")),
    *(
        {"lists": lists}
        for lists in (
            [],
            [None],
            [[]],
            [[None]],
            [[1, None]],
            [[None, 1]],
            [[1], [2]],
            [[1, 2]],
        )
    ),
    *({"pair": pair} for pair in ({}, {"x": 1}, {"y": 1})),
    *(
        {"tags": tags}
        for tags in ([], [("k", None)], [("k", 1), ("l", 2)], [("k", 2), ("l", 1)])
    ),
    *(
        {"at": BASE_TIMESTAMP.replace(microsecond=microsecond)}
        for microsecond in (0, 1)
    ),
]


def test_row_hash_distinguishes_near_duplicates_and_null_positions(spark):
    df = create_df(spark, NEAR_DUPLICATE_ROWS * 2, SCHEMA)
    assert df.selectExpr(row_hash(df.schema)).distinct().count() == len(
        NEAR_DUPLICATE_ROWS
    )
