import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rowferry.llm import pieces
from rowferry.llm.jobs import best_segmentations
from rowferry.llm.pieces import decode_pieces, encode_nbest, explode_segmentations
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support import (
    assert_same_rows,
    create_df,
    run_duckdb_query,
    collect_records,
    get_sample_dir,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )


def enumerate_segmentations(processor, normalized):
    if not normalized:
        yield []
    for end in range(1, len(normalized) + 1):
        prefix_ids = [processor.piece_to_id(normalized[:end])]
        if prefix_ids == [processor.unk_id()]:
            prefix_ids = (
                [
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in normalized[0].encode()
                ]
                if end == 1
                else None
            )
        if prefix_ids:
            yield from (
                prefix_ids + suffix_ids
                for suffix_ids in enumerate_segmentations(processor, normalized[end:])
            )


@pytest.mark.parametrize("n_best", [1, 3, 10])
def test_nbest_matches_exhaustive_search(spark, piece_model, library, n_best):
    rng = random.Random(n_best)
    fragments = [
        " the",
        "in",
        "  ",
        " a",
        "\n",
        "é",
        "𠀀",
        "aa",
        ".\r",
        " on",
        "日本",
        "ст",
        "7,",
    ]
    texts = [
        "a",
        "on on on on",
        *("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(80)),
    ]
    ranked_rows = collect_records(
        explode_segmentations(
            encode_nbest(make_documents(spark, enumerate(texts)), piece_model, n_best)
        ).orderBy("rank")
    )
    for doc_id, text in enumerate(texts):
        paths = enumerate_segmentations(library, f" {text}".replace(" ", "▁"))
        all_scores = {tuple(path): sum(library.get_score(path)) for path in paths}
        nbest_scores = {
            tuple(row["piece_ids"]): row["score"]
            for row in ranked_rows
            if row["doc_id"] == doc_id
        }
        assert (
            list(nbest_scores.values())
            == sorted(all_scores.values(), reverse=True)[:n_best]
        )
        assert nbest_scores.items() <= all_scores.items()


def test_edge_case_segmentations_round_trip(odd_docs, piece_model):
    encoded_df = encode_nbest(odd_docs, piece_model, n_best=2)
    assert [
        row.decodes_exactly for row in encoded_df.select("decodes_exactly").collect()
    ] == [True] * len(EDGE_CASE_ROWS)
    expected = [
        {"doc_id": doc_id, "text": text or ""}
        for doc_id, text, _ in EDGE_CASE_ROWS
        for _ in range(2 if text else 1)
    ]
    assert_same_rows(
        collect_records(decode_pieces(explode_segmentations(encoded_df), piece_model)),
        expected,
    )


def test_long_text_without_spaces_uses_small_lattice(piece_model):
    text = "".join(random.Random(0).choices("日本語のテキスト。", k=100_000))
    _, spellings = pieces._split_words(pa.array([text]), piece_model)
    assert len(spellings.values) < 1000


@pytest.mark.parametrize("unit", ["x", " ", "ab", "theinon"])
def test_long_word_scores_match_reference_viterbi(piece_model, library, unit):
    for text in (unit * (size // len(unit)) for size in (62, 63, 64, 65, 1500)):
        normalized, best_scores = f" {text}".replace(" ", "▁"), [[0.0]]
        for end in range(1, len(normalized) + 1):
            piece_ids = {
                start: library.piece_to_id(normalized[start:end])
                for start in range(max(end - 20, 0), end)
            }
            piece_scores = {
                start: library.get_score(piece_id)
                for start, piece_id in piece_ids.items()
                if piece_id != library.unk_id()
            }
            best_scores.append(
                sorted(
                    (
                        score + piece_scores[start]
                        for start in piece_scores
                        for score in best_scores[start]
                    ),
                    reverse=True,
                )[:4]
            )
        encoded = pieces._encode(pa.array([text]), piece_model, 4)
        assert [
            encoded["score"][0],
            *(score for score, _ in encoded["alternatives"][0]),
        ] == best_scores[-1]
        assert library.decode(encoded["piece_ids"][0].as_py()) == text


def test_passthrough_columns_can_share_input_and_output_names(spark, piece_model):
    encoded_df = encode_nbest(
        make_documents(spark, [(1, "two words"), (2, None)]),
        piece_model,
        keep=["text", "score"],
    )
    assert encoded_df.columns == [
        "text",
        "n_pieces",
        "piece_ids",
        "score",
        "decodes_exactly",
        "alternatives",
    ]
    assert collect_sorted_tuples(encoded_df.selectExpr("text", "score < 0")) == [
        ("two words", True),
        (None, False),
    ]
    decoded_df = decode_pieces(encoded_df, piece_model, keep=["piece_ids", "text"])
    assert collect_sorted_tuples(
        decoded_df.selectExpr("text", "size(piece_ids) > 0")
    ) == [("", False), ("two words", True)]


def test_decodes_edge_case_piece_ids(spark, piece_model, library):
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, [1, *library.encode("two  words"), 2]),
        (3, [lead_byte_id]),
        (4, [261, None, -1, 10**6]),
    ]
    decoded_df = decode_pieces(
        create_df(spark, rows, "doc_id long, piece_ids array<int>"), piece_model
    )
    assert collect_sorted_tuples(decoded_df) == [
        (1, ""),
        (2, "two  words"),
        (3, "�"),
        (4, "t ⁇  ⁇  ⁇ "),
    ]


def test_handles_empty_input_and_all_null_text(spark, no_docs, piece_model):
    assert encode_nbest(no_docs, piece_model).count() == 0
    assert tuple(
        encode_nbest(make_documents(spark, [(1, None)]), piece_model).first()
    ) == (1, 0, [], 0.0, True, [])


def test_sentencepiece_decodes_job_output(spark, library):
    decoded = {
        row["doc_id"]: library.decode(row["piece_ids"])
        for row in collect_records(best_segmentations(spark, get_sample_dir()))
    }
    assert decoded == {
        doc["doc_id"]: doc["text"]
        for doc in run_duckdb_query(get_sample_dir(), "FROM documents")
    }
