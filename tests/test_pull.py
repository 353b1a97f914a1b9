import datetime
import json

import pytest

from rowferry import Database, Pull, pull
from rowferry.plans import film_hire
from rowferry.plans.pulls import (
    pull_batch_free_sql,
    pull_batch_rows,
    pull_where_subquery,
)
from tests.support import get_executed_plan, collect_sorted_tuples


@pytest.mark.parametrize(
    ("request_", "ids"),
    [
        (Pull(values={"qty": "0x14"}), [2, 3]),
        (Pull(values={"name": None}), []),
        (Pull(values={"qty": 20}, where="id = 2 OR id = 1"), [2]),
        (Pull(where=" \n", limit=0), [1, 2, 3]),
        (Pull(where="true", limit=-1), [1, 2, 3]),
        (Pull(limit=2, order_by=["name"]), [1, 2]),
        (Pull(where="name RLIKE '^[a-b]{1}$' -- a comment"), [1, 2]),
        (
            Pull(where="id IN (SELECT box_id FROM tag) AND length('IN (SELECT') = 10"),
            [1],
        ),
        (Pull(where="qty IN (SELECT qty FROM item ORDER BY qty DESC LIMIT 2)"), [2, 3]),
        (Pull(where="EXISTS (SELECT 1 FROM Tag WHERE tag.parent_id = item.id)"), [1]),
        (
            Pull(
                where="EXISTS (SELECT 1 FROM tag t WHERE t.box_id = item.id HAVING count(1) = 2)"
            ),
            [1],
        ),
        (
            Pull(where="NOT EXISTS (SELECT * FROM tag AS t WHERE box_id = item.id)"),
            [2, 3],
        ),
    ],
)
def test_filters_and_limits(warehouse, request_, ids):
    assert [
        row[0] for row in collect_sorted_tuples(pull(warehouse, "item", request_))
    ] == ids


def test_selected_columns_are_deduplicated_and_in_schema_order(warehouse):
    assert pull(
        warehouse, "item", Pull(["qty", "id", "qty"], where="name = 'a'")
    ).columns == ["id", "qty"]


def test_pull_ignores_existing_temp_views_and_leaks_none(spark, warehouse):
    spark.range(1, 4).createTempView("tag")
    try:
        assert (
            pull(warehouse, "item", Pull(where="id IN (SELECT id FROM tag)")).count()
            == 2
        )
        assert [
            view.name for view in spark.catalog.listTables() if view.isTemporary
        ] == ["tag"]
    finally:
        spark.catalog.dropTempView("tag")


def test_predicate_pushdown_and_column_pruning(spark, configure, sample):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    request = Pull(
        ["rental_id"],
        {"copy_no": "0x1", "due_on": datetime.date(2023, 1, 2)},
        "fee > 3",
    )
    plan = get_executed_plan(
        pull(film_hire.database(spark, sample.folder), "rentals", request)
    )
    for pushed_filter in (
        "EqualTo(copy_no,1)",
        "EqualTo(due_on,2023-01-02)",
        "GreaterThan(fee,3.00)",
    ):
        assert pushed_filter in plan
    assert (
        "ReadSchema: struct<rental_id:bigint,copy_no:smallint,due_on:date,fee:decimal(10,2)>"
        in plan
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize("limit", [100_000, 100_001, 300_000])
def test_limit_without_order_by_does_not_sort(spark, warehouse, limit):
    df = spark.range(200_000, 0, -1, 4).selectExpr(
        "int(id) AS id", "'' AS name", "1S AS qty"
    )
    limited_df = pull(warehouse.with_tables({"item": df}), "item", Pull(limit=limit))
    assert collect_sorted_tuples(
        limited_df.selectExpr("count(*)", "count(DISTINCT id)")
    ) == [(min(limit, 200_000),) * 2]
    assert limited_df.toArrow()["id"].to_numpy().max() == 200_000


def test_exists_subquery_is_deduplicated_before_join(spark, scattered, sample):
    plan = get_executed_plan(pull_where_subquery(spark, sample.folder))
    assert "HashAggregate(keys=[rental_id" in plan.partition("LeftAnti")[2]


def test_reads_tables_from_subfolder_and_spark_catalog(spark, warehouse, tmp_path):
    warehouse.read("item").write.parquet(str(tmp_path / "shop" / "item.parquet"))
    spark.sql(f"CREATE SCHEMA shop LOCATION '{tmp_path / 'managed'}'")
    warehouse.read("item").write.saveAsTable("shop.item")
    for database in (
        Database.in_folder(spark, str(tmp_path), schema="shop"),
        Database.in_spark_catalog(spark, warehouse.catalog, "shop"),
    ):
        assert collect_sorted_tuples(
            pull(database, "item", Pull(values={"id": "#2"}))
        ) == [(2, "b", 20)]


# Each case is (table, caller's WHERE clause, DuckDB equivalent if needed, ending before the tie-breaker key).
CONDITIONS = [
    ("rentals", "returned_at::date > due_on", None),
    ("rentals", "fee >= 3 OR rental_status = 'lost'", None),
    (
        "rentals",
        "rented_at = TIMESTAMP '2024-03-10 02:30:00' AND fee::text = '2.50'",
        None,
    ),
    (
        "rentals",
        "rental_id = ANY (SELECT rental_id FROM payments WHERE amount < 0)",
        None,
    ),
    (
        "rentals",
        "NOT EXISTS (SELECT 1 FROM payments p WHERE p.rental_id = rentals.rental_id)",
        None,
    ),
    ("members", "email ILIKE '%NONE%' AND \"tier\" <> 'it''s ~ ORDER BY x'", None),
    (
        "members",
        "active ORDER BY joined_on DESC",
        "active ORDER BY joined_on DESC NULLS FIRST,",
    ),
    (
        "members",
        "true ORDER BY points, tier DESC NULLS LAST",
        "true ORDER BY points, tier DESC,",
    ),
    (
        "members",
        r"remarks ~* '^p\w+' AND remarks !~ ' $'",
        "remarks IN ('plain', 'Plain') ORDER BY",
    ),
    ("films", "'Set tour' = ANY (special_features)", None),
    ("stores", "opens_at <= TIME '09:15'", "opens_at::time <= TIME '09:15' ORDER BY"),
]
REJECTED_CONDITIONS = [
    "colour = 'red'",
    "fee >",
    "rental_status::int > 0",
    "rental_status = 'open",
    "reflect('java.lang.System', 'getenv', 'HOME') IS NOT NULL",
    'EXISTS (SELECT 1 FROM text."/etc/hostname")',
    "true ORDER BY colour",
]
