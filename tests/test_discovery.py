"""Tests for candidate key discovery: exact counts on edge-case rows, and shuffle volume."""

from fractions import Fraction

import pytest

from rowferry.operators.discovery import find_candidate_keys
from tests.small_tables import table
from tests.support import (
    get_executed_plan,
    create_df,
    count_shuffled_rows,
    collect_sorted_tuples,
)

MIN_MATCH_RATIO = Fraction(9, 10)
GRID = table("grid", a="bigint", b="bigint", c="bigint", d="bigint")
LABELS = table("labels", n="integer", text="varchar")


def test_pairs_that_share_a_column_shuffle_each_row_once(spark, scattered, monkeypatch):
    df = spark.range(2000).selectExpr(
        "id DIV 2 AS a", "id % 2 AS b", "id % 3 AS c", "id % 5 AS d"
    )
    assert count_shuffled_rows(find_candidate_keys(df, GRID, MIN_MATCH_RATIO)) < 2100

    monkeypatch.setattr("rowferry.operators.discovery.VALUES_PER_TASK", 500)
    candidates_df = find_candidate_keys(df, GRID, MIN_MATCH_RATIO)
    assert ", 12), REPARTITION_BY_NUM" in get_executed_plan(candidates_df)
    assert collect_sorted_tuples(candidates_df) == [
        ("grid", pair, 2000, 2000, True) for pair in ("a,b", "a,c", "a,d")
    ]


@pytest.mark.parametrize(
    ("frequent", "expected"),
    [(240, [("labels", "n,text", 2000, 1800, False)]), (241, [])],
)
def test_frequent_value_prunes_column_pair_before_counting(spark, frequent, expected):
    df = spark.range(2000).selectExpr(
        f"int(IF(id < {frequent}, 0, id DIV 2)) AS n", "string(id % 40) AS text"
    )
    candidates_df = find_candidate_keys(df, LABELS, MIN_MATCH_RATIO)
    assert (count_shuffled_rows(candidates_df) > 0) == bool(expected)
    assert collect_sorted_tuples(candidates_df) == expected


def test_frequent_pair_value_does_not_skew_shuffle(spark, scattered):
    ids_df = spark.range(2000).selectExpr("IF(id < 150, 0, id) AS id")
    df = ids_df.selectExpr("int(id DIV 2) AS n", "string(id % 40) AS text")
    candidates_df = find_candidate_keys(df, LABELS, MIN_MATCH_RATIO)
    assert count_shuffled_rows(candidates_df) < 1900
    assert collect_sorted_tuples(candidates_df) == [
        ("labels", "n,text", 2000, 1851, False)
    ]


@pytest.mark.parametrize(
    ("odd_rows", "expected"),
    [
        ([(None, "a"), (3, None)], [("labels", "n,text", 2002, 2000, False)]),
        ([(0, "a"), (0, "a")], [("labels", "n,text", 2002, 2000, False)]),
        ([(0, "A"), (0, "")], [("labels", "n,text", 2002, 2002, True)]),
        ([(None, None), *((n, "a") for n in range(250))], []),
    ],
)
def test_nulls_and_duplicates_increase_row_count_but_not_distinct_count(
    spark, odd_rows, expected
):
    df = create_df(
        spark,
        [(n, text) for n in range(1000) for text in "ab"] + odd_rows,
        LABELS.schema,
    )
    assert (
        collect_sorted_tuples(find_candidate_keys(df, LABELS, MIN_MATCH_RATIO))
        == expected
    )


def test_empty_table_has_no_candidate_keys(spark):
    assert (
        collect_sorted_tuples(
            find_candidate_keys(
                create_df(spark, [], LABELS.schema), LABELS, MIN_MATCH_RATIO
            )
        )
        == []
    )
