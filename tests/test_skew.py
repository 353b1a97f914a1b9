"""Tests for data skew: one hot key has a third of all rows, which must be split across tasks."""

import pytest
from pyspark.sql import functions as F

from rowferry.operators import mutate
from rowferry.operators.frames import look_up, prefilter_by_keys, aggregate_by
from rowferry.operators.ordering import (
    KeyedWindow,
    top_n_per_key,
    sort_into_blocks,
    number_rows,
)
from tests.support import get_executed_plan, create_df, collect_sorted_tuples

NUM_ROWS = 30_000
NUM_PARTITIONS = 12


@pytest.fixture
def skewed(spark, scattered, configure):
    configure({"spark.sql.shuffle.partitions": str(NUM_PARTITIONS)})
    key_expr = "CASE WHEN id % 3 = 0 THEN 500 WHEN id % 10 > 0 THEN id % 1000 END"
    return spark.range(0, NUM_ROWS, 1, NUM_PARTITIONS).selectExpr(
        "id", f"{key_expr} AS _key", "IF(id % 9001 < 4, id, NULL) AS rare"
    )


def get_max_block_size(df):
    return df.groupBy("_block").count().agg(F.max("count")).first()[0]


def test_skew_join_applies_between_aggregations_on_join_key(skewed, configure):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        {f"spark.sql.adaptive.{setting}": "1KB" for setting in size_settings}
        | {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    )
    min_ids_df = aggregate_by(skewed, ["_key"], first="min(id)")
    baseline_df, skew_join_df = (
        aggregate_by(joined_df, ["_key"], later="count_if(id > first)")
        for joined_df in (
            skewed.join(min_ids_df, "_key", "left"),
            look_up(skewed, "_key", min_ids_df),
        )
    )
    assert "skew=true" not in get_executed_plan(baseline_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert collect_sorted_tuples(skew_join_df) == collect_sorted_tuples(baseline_df)


def test_prefilter_keeps_all_matches_with_narrower_key_type(spark, skewed):
    keys_df = spark.range(100).selectExpr("int(id) AS _key")
    candidates_df, unmatched_df = (
        prefilter_by_keys(skewed, "id", keys_df, how)
        for how in ("left_semi", "left_anti")
    )
    assert candidates_df.columns == skewed.columns
    assert candidates_df.where("id < 100").count() == 100
    assert candidates_df.count() == NUM_ROWS - unmatched_df.count() < 110


def test_keyed_window_matches_native_windows_and_splits_hot_key(skewed):
    keyed_window = KeyedWindow.of(skewed, ["_key"], ["id"])
    assert get_max_block_size(keyed_window.blocks) < NUM_ROWS / 6
    preceding_window, following_window = (
        f"OVER (PARTITION BY _key ORDER BY id {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        for direction in ("ASC", "DESC")
    )
    expected_df = skewed.selectExpr(
        "*",
        f"last(rare, true) {preceding_window} AS a",
        f"last(rare, true) {following_window} AS b",
        f"coalesce(sum(rare) {preceding_window}, 0) AS c",
    )
    assert collect_sorted_tuples(
        keyed_window.previous(a="rare").following(b="rare").total_before(c="rare").rows
    ) == collect_sorted_tuples(expected_df)


def test_rows_are_numbered_in_parallel(skewed):
    numbered_df, count = number_rows(skewed, [F.desc("id")], "place")
    assert (
        count == numbered_df.where(f"id + place = {NUM_ROWS - 1}").count() == NUM_ROWS
    )


def test_duplicate_rows_are_distributed_across_blocks(skewed):
    assert (
        get_max_block_size(sort_into_blocks(skewed.select("_key"), ["_key"]))
        < NUM_ROWS / 6
    )


@pytest.mark.parametrize("limit", [5, 5000])
def test_top_n_per_key(skewed, limit):
    df = skewed.where("_key IS NOT NULL")
    top_n_df = top_n_per_key(df, ["id"], limit)
    ranked_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY _key ORDER BY id) AS rank"
    )
    assert collect_sorted_tuples(top_n_df) == collect_sorted_tuples(
        ranked_df.where(f"rank <= {limit}")
    )
    plan = get_executed_plan(top_n_df)
    assert "Window" not in plan or f"{limit}, Partial" in plan


def test_row_replication_is_distributed_across_tasks(spark, scattered):
    missing_df = create_df(
        spark, [("a", 1005), (None, 1), ("c", 0)], "name string, added_count bigint"
    )
    result_df = mutate.append_missing_copies(
        create_df(spark, [("c",)], "name string"), missing_df, copies_per_task=100
    )
    assert collect_sorted_tuples(result_df.groupBy("name").count()) == [
        ("a", 1005),
        ("c", 1),
        (None, 1),
    ]
    assert (
        get_max_block_size(result_df.selectExpr("spark_partition_id() AS _block")) < 700
    )
