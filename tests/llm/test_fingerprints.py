import struct
from hashlib import shake_128

import pytest
from pyspark.sql import functions as F

from rowferry.llm.fingerprints import (
    LANES,
    combine,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_similarity,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, create_df, collect_records


def reference_fingerprint(text):
    totals = [0] * LANES
    for paragraph in filter(None, (text or "").split("\n")):
        uniform = struct.unpack("<1024H", shake_128(paragraph.encode()).digest(2048))
        vector = [*uniform, *(1 if lane >= 2**15 else -1 for lane in uniform[:256])]
        totals = [
            (total + lane) % 2**16 for total, lane in zip(totals, vector, strict=True)
        ]
    return struct.pack(f"<{LANES}H", *totals)


def compute_similarities(spark, pairs):
    similarities = create_df(spark, pairs, "a string, b string").select(
        estimate_similarity(fingerprint("a"), fingerprint("b"))
    )
    return [value for (value,) in similarities.collect()]


def test_fingerprint_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    fingerprints = odd_docs.select("doc_id", fingerprint("text").alias("print"))
    assert_same_rows(
        collect_records(fingerprints),
        [
            {"doc_id": doc_id, "print": reference_fingerprint(text)}
            for doc_id, text, _ in EDGE_CASE_ROWS
        ],
    )
    assert no_docs.select(fingerprint("text")).collect() == []


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    pairs = [
        ("a\nb\nc", "c\n\na\nb\n"),
        (None, ""),
        ("a\nb", "a\nb\nb"),
        ("a\na", ""),
        ("ab", "a\nb"),
    ]
    assert [value == 1 for value in compute_similarities(spark, pairs)] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_incremental_updates_match_full_recomputation(spark):
    first, _, rest = LONG_TEXT.partition("\n")
    df = create_df(
        spark,
        [(LONG_TEXT, first, "new\nnew", f"new\n{rest}\nnew")],
        "a string, b string, c string, d string",
    )
    updated = insert_paragraphs(delete_paragraphs(fingerprint("a"), "b"), "c")
    sum_with_inverse = combine(
        delete_paragraphs(F.lit(None).cast("binary"), "b"), fingerprint("b")
    )
    assert tuple(df.select(updated == fingerprint("d"), sum_with_inverse).first()) == (
        True,
        bytes(2 * LANES),
    )


def test_similarity_approximates_paragraph_jaccard_index(spark):
    paragraphs = [generate_text(seed, 9) for seed in range(200)]
    shifts = [1, 10, 25, 50, 75, 100]
    pairs = [
        ("\n".join(paragraphs[:100]), "\n".join(paragraphs[shift : shift + 100]))
        for shift in shifts
    ]
    assert compute_similarities(spark, pairs) == pytest.approx(
        [(100 - shift) / (100 + shift) for shift in shifts], abs=0.1
    )
