import os
import random
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowferry.llm.jobs import paragraph_token_counts
from rowferry.llm.token_counts import (
    ATTRIBUTION_RULES,
    SpanTokenizer,
    attribute_tokens,
    sections_by_field,
    sections_by_paragraph,
)
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import (
    assert_same_rows,
    create_df,
    run_duckdb_query,
    collect_records,
    get_sample_dir,
)


@pytest.fixture(scope="module")
def tokenizer():
    return SpanTokenizer.load()


@pytest.fixture(scope="module")
def spans_of():
    """Return a function that computes token offsets using an independent tokenizer with the same vocabulary."""
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens, reference_tokenizer.post_processor = (
        True,
        None,
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).offsets


def allocate(spans, boundaries, rule):
    totals = [0] * (len(boundaries) - 1)
    for start, end in spans:
        overlaps = {
            index: min(end, high) - max(start, low)
            for index, (low, high) in enumerate(pairwise(boundaries))
        }
        overlaps = {index: size for index, size in overlaps.items() if size > 0}
        for index, size in overlaps.items():
            section_by_rule = {
                "first": min(overlaps),
                "last": max(overlaps),
                "majority": max(overlaps, key=overlaps.get),
            }
            totals[index] += (
                index == section_by_rule[rule]
                if rule in section_by_rule
                else size / sum(overlaps.values())
            )
    return totals


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rules_match_brute_force(spark, tokenizer, spans_of, rule):
    rng = random.Random(1)
    fragments = [
        " information",
        "😀",
        "é",
        "\n\n",
        "  ",
        "日本語",
        " the",
        "n't",
        "2025",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(150)]
    lengths = [rng.choices(range(9), k=rng.randint(0, 10)) for _ in texts]
    rows = [
        (doc_id, text, [("s", length) for length in lengths[doc_id]])
        for doc_id, text in enumerate(texts)
    ]
    docs_df = create_df(
        spark,
        rows,
        "doc_id long, text string, sections array<struct<name: string, length: int>>",
    )
    for row in collect_records(attribute_tokens(docs_df, tokenizer, rule)):
        spans = spans_of(texts[row["doc_id"]])
        boundaries = list(accumulate(lengths[row["doc_id"]], initial=0))
        counts = [section["n_tokens"] for section in row["sections"]]
        assert counts == pytest.approx(allocate(spans, boundaries, rule))
        assert (
            row["n_tokens"]
            == len(spans)
            == pytest.approx(sum(counts) + row["n_unassigned"])
        )


def test_token_spanning_two_fields_is_counted_once(spark, tokenizer):
    docs_df = create_df(
        spark,
        [(1, "in", "formation", None)],
        "doc_id long, title string, body string, text string",
    )
    (row,) = collect_records(
        attribute_tokens(
            sections_by_field(docs_df, "title", "body", "text", separator=""), tokenizer
        )
    )
    assert [tuple(section.values()) for section in row["sections"]] == [
        ("title", 0, 2, 0, 1),
        ("body", 2, 11, 1, 1),
        ("text", 11, 11, 0, 0),
    ]


def test_handles_null_sections_and_lengths(spark, tokenizer):
    rows = [(1, "a b", None), (2, "a b", [None, ("x", None), (None, -3), ("y", 99)])]
    docs_df = create_df(
        spark,
        rows,
        "doc_id long, text string, sections array<struct<name: string, length: int>>",
    )
    counts_df = (
        attribute_tokens(docs_df, tokenizer)
        .orderBy("doc_id")
        .select("n_unassigned", "sections.n_tokens")
    )
    assert [tuple(row) for row in counts_df.collect()] == [(2, []), (0, [0, 0, 0, 2])]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tokenizer, spans_of):
    counts_df = attribute_tokens(sections_by_paragraph(odd_docs), tokenizer).drop(
        "sections"
    )
    expected = [
        {"doc_id": doc_id, "n_tokens": len(spans_of(text)), "n_unassigned": 0}
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_records(counts_df), expected)
    assert attribute_tokens(sections_by_paragraph(no_docs), tokenizer).count() == 0


def test_handles_over_a_million_consecutive_newlines(tokenizer, spans_of):
    text = "Naïve start," + "\n" * 1_100_001 + " and it's the end 😀"
    starts, ends = tokenizer.spans(tokenizer.encode(pa.array([text])).values)
    assert list(zip(starts.tolist(), ends.tolist(), strict=True)) == spans_of(text)


def test_paragraph_counts_sum_to_document_totals(spark, spans_of):
    totals_df = (
        paragraph_token_counts(spark, get_sample_dir())
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    docs = run_duckdb_query(get_sample_dir(), "FROM documents")
    assert dict(totals_df.collect()) == {
        doc["doc_id"]: len(spans_of(doc["text"])) for doc in docs
    }
