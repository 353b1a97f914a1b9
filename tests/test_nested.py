import gzip
import json
from pathlib import Path

import pytest

from rowferry import RequestError
from rowferry.operators.nested import (
    Children,
    DocumentLayout,
    build_documents,
    deduplicate_by_key,
)
from rowferry.plans.film_hire import database
from rowferry.plans.pulls import pull_nested_documents
from tests.small_tables import ITEM, RELATIONS
from tests.support import (
    read_json_lines,
    collect_records,
    count_shuffled_rows,
    collect_sorted_tuples,
)

EMBEDDED_ROW_QUERIES = {
    "rentals": "FROM rentals",
    "members": "FROM members SEMI JOIN rentals USING (member_id)",
    "copies": "FROM copies SEMI JOIN rentals USING (film_id, copy_no)",
    "films": "FROM films SEMI JOIN (FROM copies SEMI JOIN rentals USING (film_id, copy_no)) USING (film_id)",
    "payments": "FROM payments SEMI JOIN rentals USING (rental_id)",
}


def test_large_child_array_stays_in_one_document_or_raises_over_size_limit(
    spark, warehouse, out
):
    tags_df = spark.range(100_001).selectExpr(
        "int(id) AS id", "1 AS box_id", "int(NULL) AS parent_id"
    )
    skewed_db = warehouse.with_tables({"tag": tags_df})
    layout = DocumentLayout("box", lists=(Children("tags", RELATIONS[1]),))
    documents = read_json_lines(
        out.lines("documents", build_documents(skewed_db, layout))
    )
    assert sorted(
        (document["id"], len(document["tags"])) for document in documents
    ) == [(1, 100_001), (2, 0), (3, 0)]
    with pytest.raises(RequestError, match="the tags of 1 take"):
        build_documents(skewed_db, layout, longest_list_bytes=1_000_000)


def test_orphan_rows_are_excluded_without_triggering_size_limit(spark, warehouse):
    tags_df = spark.range(100_001).selectExpr(
        "int(id) AS id", "IF(id = 0, 1, 9) AS box_id", "int(NULL) AS parent_id"
    )
    skewed_db = warehouse.with_tables({"tag": tags_df})
    layout = DocumentLayout("box", lists=(Children("tags", RELATIONS[1]),))
    documents = collect_records(
        build_documents(skewed_db, layout, longest_list_bytes=1_000_000)
    )
    assert sorted(
        (document["id"], len(document["tags"])) for document in documents
    ) == [(1, 1), (2, 0), (3, 0)]


def test_deduplication_shuffles_only_rows_with_duplicate_keys(spark, scattered):
    id_expr = "CASE WHEN id < 10 THEN NULL WHEN id < 20 THEN 10 ELSE int(id) END"
    df = spark.range(0, 5000, 1, 4).selectExpr(
        f"{id_expr} AS id", "'a' AS name", "1S AS qty"
    )
    deduplicated_df = deduplicate_by_key(df, ITEM)
    assert count_shuffled_rows(deduplicated_df) < 50
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        df.distinct()
    )
