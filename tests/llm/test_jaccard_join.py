import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowferry.llm.arrays import RaggedArray
from rowferry.llm.jaccard import verify
from rowferry.llm.jaccard.candidates import build_candidate_groups
from rowferry.llm.jaccard.join import deduplicate_by_similarity, near_duplicate_groups
from rowferry.llm.jaccard.segments import SimilarityConfig
from rowferry.llm.jobs import near_duplicate_components
from rowferry.plans.sql import load_statements
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents,
    min_id,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    create_df,
    run_duckdb_query,
    collect_records,
    get_sample_dir,
)


def brute_force_clusters(rows, similarity, count_links=False):
    def make_shingles(words):
        starts = (
            range(max(len(words) - similarity.shingle_words, 0) + 1) if words else ()
        )
        return {
            tuple(words[start : start + similarity.shingle_words]) for start in starts
        }

    shingle_sets = [
        make_shingles(split_words(ascii_lower(row[1] or ""))) for row in rows
    ]
    labels, link_counts = list(range(len(rows))), np.zeros(len(rows), int)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
            link_counts[[i, j]] += 1
    for row, shingles, label, n_links in zip(
        rows, shingle_sets, labels, link_counts.tolist(), strict=True
    ):
        member_ids = [
            other_row[0]
            for other_row, other_label in zip(rows, labels, strict=True)
            if other_label == label
        ]
        link_fields = {"n_links": n_links} if count_links else {}
        yield {
            "doc_id": row[0],
            "n_shingles": len(shingles),
            "component_id": min_id(member_ids),
            **link_fields,
        }


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = rng.choices(
            ["the", "of", generate_text(rng.random(), 1)], k=rng.randint(0, 2)
        )
    return " ".join(words)


def generate_borderline_texts(seed):
    """Yield independent edits, chained edits and prefixes of texts of varying length.

    Their similarities fall on both sides of typical thresholds.
    """
    rng = random.Random(seed)
    for text_seed, length in enumerate([2, 5, 12, 20, 33, 60, 90, 150, 400]):
        base = chained = generate_text(text_seed, length)
        for _ in range(14):
            yield apply_random_edits(rng, base, rng.randint(0, 1 + length // 20))
            yield (
                chained := apply_random_edits(
                    rng, chained, rng.randint(1, 1 + length // 40)
                )
            )
            yield " ".join(base.split()[: rng.randint(length // 2, length)]).upper()


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80),
        SimilarityConfig(1, 50),
        SimilarityConfig(2, 100),
    ],
    ids=str,
)
def test_groups_match_brute_force(spark, monkeypatch, scattered, similarity):
    monkeypatch.setattr(verify, "BLOCK_SETS", 8)
    texts = [*generate_borderline_texts(similarity.percent), LONG_TEXT[5000:]]
    rows = [
        *EDGE_CASE_ROWS,
        *zip(random.Random(0).sample(range(20, 10**6), len(texts)), texts, strict=True),
    ]
    assert_same_rows(
        collect_records(near_duplicate_groups(make_documents(spark, rows), similarity)),
        brute_force_clusters(rows, similarity),
    )


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(verify, "BLOCK_SETS", 8)
    texts = list(generate_borderline_texts(7))
    similarity = SimilarityConfig(2, 70)
    rows = [*EDGE_CASE_ROWS, *enumerate(texts + texts[::5], 20)]
    result = near_duplicate_groups(
        make_documents(spark, rows), similarity, count_links=True
    )
    assert_same_rows(
        collect_records(result),
        brute_force_clusters(rows, similarity, count_links=True),
    )


@given(st.integers(1, 10**7), st.integers(1, 100), st.floats(0, 1))
def test_compatible_set_sizes_share_a_band_with_enough_segments(
    size, percent, gap_fraction
):
    other_size = size + int(gap_fraction * (100 * size // percent - size))
    min_overlap = -(-percent * (size + other_size) // (100 + percent))
    placement = SimilarityConfig(1, percent).place(
        RaggedArray.of_sizes(np.empty(0), [size, other_size])
    )
    assert placement.band[0] in placement.band[placement.rows == 1]
    assert (
        placement.differences[placement.band == placement.band[0]]
        >= size + other_size - 2 * min_overlap
    ).all()
    assert (placement.segments > placement.differences).all()


def test_threshold_pairs_share_a_candidate_group_despite_common_segments(spark):
    """About half of each set is common to all, so the low-cost units use rare segments and their deletion variants."""
    rng = random.Random(1)
    similarity = SimilarityConfig(1, 80)
    random_hashes = iter(lambda: rng.getrandbits(64) - 2**63, None)
    common = [next(random_hashes) for _ in range(50)]
    rows = []
    for pair in range(300):
        shared = common + [next(random_hashes) for _ in range(30)]
        rows += [
            (2 * pair + side, shared + [next(random_hashes) for _ in range(10)])
            for side in (0, 1)
        ]
    groups = build_candidate_groups(
        create_df(spark, rows, "set_id long, shingles array<long>"), similarity
    ).collect()
    centres = [
        {centre for centre, member in groups if set_id in (centre, member)}
        for set_id in range(600)
    ]
    assert all(centres[set_id] & centres[set_id + 1] for set_id in range(0, 600, 2))
    assert len(groups) < 5 * len(rows)


def test_candidate_count_is_linear_in_cluster_size(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) - 2**63 for _ in range(150)]
    rows = [
        (set_id, [*rng.sample(base, 148), rng.getrandbits(63)])
        for set_id in range(3000)
    ]
    shingle_sets = create_df(spark, rows, "set_id long, shingles array<long>")
    assert build_candidate_groups(shingle_sets, SimilarityConfig()).count() < 3 * len(
        rows
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    rows = collect_records(odd_docs)
    duplicates = [row for row in rows if row["text"] == generate_text(4, 60)]
    assert_same_rows(
        collect_records(deduplicate_by_similarity(odd_docs)),
        [duplicates[0], *(row for row in rows if row not in duplicates)],
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input(no_docs, count_links):
    assert near_duplicate_groups(no_docs, count_links=count_links).count() == 0


def test_job_matches_reference_sql(spark):
    sample_dir = get_sample_dir("sf0.01")
    expected = run_duckdb_query(
        sample_dir, load_statements("rowferry.llm.sql")["near_duplicate_components"]
    )
    assert_same_rows(
        collect_records(near_duplicate_components(spark, sample_dir)), expected
    )
