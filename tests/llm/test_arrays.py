import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rowferry.llm.arrays import (
    RaggedArray,
    code_points,
    intersection_sizes,
    xxhash64,
    window_hashes,
    word_hashes,
)
from rowferry.llm.tasks import split_batch
from tests.llm.corpus import split_words
from tests.support import create_df

ROWS = st.lists(st.lists(st.integers(0, 3), max_size=7), min_size=1, max_size=5)


def make_ragged(rows):
    return RaggedArray.of_lists(pa.array(rows, pa.list_(pa.uint64())))


def test_xxhash64_matches_spark(spark):
    values = np.array([0, 1, -1, 2**63 - 1, -(2**63)])
    expected = (
        create_df(spark, [(int(value),) for value in values], "a long")
        .selectExpr("xxhash64(a, a)")
        .toArrow()[0]
    )
    assert (
        xxhash64(values, xxhash64(values, np.full(1, 42, np.uint64)))
        .view(np.int64)
        .tolist()
        == expected.to_pylist()
    )


@given(st.lists(st.text(" \t\n\x1c\x85\xa0aé😀", max_size=12), min_size=2, max_size=5))
def test_splits_texts_into_words_and_code_points(texts):
    sliced = pa.array(texts).slice(1)
    assert word_hashes(sliced).sizes.tolist() == [
        len(split_words(text)) for text in texts[1:]
    ]
    assert ["".join(map(chr, row)) for row in code_points(sliced)] == texts[1:]


@given(ROWS, st.integers(1, 4))
def test_window_hashes_match_iff_windows_are_equal(rows, width):
    windows = [
        tuple(row[start : start + width])
        for row in rows
        for start in range(len(row) - width + 1)
    ]
    hashes = window_hashes(make_ragged(rows), width).values.tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(ROWS, ROWS)
def test_intersection_sizes_match_python_sets(left, right):
    sizes = intersection_sizes(
        make_ragged(left).distinct(), make_ragged(right).distinct()
    )
    assert sizes.tolist() == [[len(set(a) & set(b)) for b in right] for a in left]


def test_intersection_sizes_accumulate_across_tiles():
    assert intersection_sizes(
        make_ragged([list(range(20_000))]), make_ragged([list(range(5_000, 30_000, 2))])
    ).tolist() == [[7_500]]


def test_split_batch_bounds_chunk_size_and_preserves_rows():
    texts = ["a" * 900, None, "b" * 5000, "", *["c" * 300] * 10]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batch(pa.record_batch({"text": texts}), 1000)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) < 1000 for chunk in chunks)
