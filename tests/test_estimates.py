"""Tests for jobs that return approximate results within stated error bounds."""

import bisect
import math
from pathlib import Path

import pytest

from rowferry.operators import sketches
from rowferry.plans.film_hire import stored
from tests.small_tables import table
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("count", [100, 200_000])
def test_bloom_filter_size_and_false_positive_rate_are_bounded(
    spark, scattered, out, count
):
    bloom_filter_df = out.table(
        "filter", sketches.build_bloom_filter(spark.range(count).toDF("_key"))
    )
    assert (
        sum(file.stat().st_size for file in Path(out.path("filter")).iterdir())
        <= 4 * count + 4096
    )
    positives_df = sketches.probe_bloom_filter(
        spark.range(count + 100_000).toDF("_key"), bloom_filter_df
    ).where("may_exist")
    assert (
        positives_df.where(f"_key < {count}").count()
        == count
        > positives_df.count() - 500
    )


def test_estimates_jaccard_similarity_of_tables_much_larger_than_sketches(spark):
    spec = table("big", ["id"], id="bigint", note="varchar")
    left_df = spark.range(0, 600_000, 1, 3).selectExpr("id", "'' AS note")
    right_df = spark.range(0, 600_000, 1, 7).selectExpr(
        "id", "IF(id % 3 = 0, NULL, '') AS note"
    )
    similarity_df = sketches.estimate_jaccard_similarity(
        *(sketches.build_theta_sketches(df, spec) for df in (left_df, right_df))
    )
    assert collect_sorted_tuples(similarity_df) == [
        ("id", 1.0),
        ("note", pytest.approx(0.5, abs=0.02)),
    ]
