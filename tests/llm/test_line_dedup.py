import random
from collections import defaultdict

import pytest

from rowferry.llm.jobs import line_dedup_digests
from rowferry.llm.line_dedup import dedup_lines, drop_duplicate_lines
from rowferry.plans.sql import load_statements
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents,
    min_id,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_duckdb_query,
    collect_records,
    get_sample_dir,
)

LINES = [
    "ten  chars",
    " TEN  CHARS\r",
    "nine char",
    "École libre",
    "éCOLE LIBRE",
    "ÉCOLE libre\v",
    "ten  chars ",
    "😀" * 9,
    "",
]


def reference_line_dedup(rows, min_documents=2):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_key = defaultdict(set)
    for doc_id, text, *_ in rows:
        for key in map(normalize_line, (text or "").split("\n")):
            doc_ids_by_key[key].add(doc_id)
    canonical_doc_ids = {
        key: min_id(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 10 and len(ids) >= min_documents
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        yield {
            "doc_id": doc_id,
            "n_lines": len(lines),
            "n_dropped": len(lines) - len(retained_lines),
            "text": "\n".join(retained_lines),
        }


@pytest.mark.parametrize("min_documents", [2, 3])
def test_matches_reference_on_edge_cases(spark, scattered, min_documents):
    rng = random.Random(min_documents)
    rows = [
        *EDGE_CASE_ROWS,
        (50, LONG_TEXT[90_000:]),
        *((doc_id, "\n".join(rng.choices(LINES, k=6))) for doc_id in range(60, 90)),
    ]
    assert_same_rows(
        collect_records(dedup_lines(make_documents(spark, rows), min_documents)),
        reference_line_dedup(rows, min_documents),
    )


def test_drop_duplicate_lines_preserves_other_columns_and_null_texts(odd_docs):
    pairs = zip(
        collect_records(odd_docs), reference_line_dedup(EDGE_CASE_ROWS), strict=True
    )
    expected = [
        row | {"text": row["text"] and deduped["text"]} for row, deduped in pairs
    ]
    assert_same_rows(collect_records(drop_duplicate_lines(odd_docs)), expected)


def test_empty_input(no_docs):
    assert dedup_lines(no_docs).count() == 0


def test_job_matches_reference_sql_without_python_udfs(spark):
    sample_dir = get_sample_dir("sf0.01")
    digests = line_dedup_digests(spark, sample_dir)
    assert_same_rows(
        collect_records(digests),
        run_duckdb_query(
            sample_dir, load_statements("rowferry.llm.sql")["line_dedup_digests"]
        ),
    )
    assert not any(
        node in get_executed_plan(digests) for node in ("Python", "Arrow", "Pandas")
    )
