"""N-best SentencePiece segmentation and decoding of whole documents.

A segmentation's score is the sum of its piece scores in the model file. For a unigram model, this is its log
probability. A BPE model's scores are negated merge ranks, so its best path favours early merges; it decodes to the same
text as greedy merging but may use different pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import RaggedArray, utf8_bytes
from rowferry.llm.lattice import SPACE, Lattice, PieceModel
from rowferry.llm.rows import with_passthrough_columns, sanitize_text
from rowferry.llm.tasks import Columns, map_chunks

# Each word's lattice is built once per chunk, so larger chunks save work, but memory use is about 60x the chunk size.
_CHUNK_BYTES = 2 << 20
_ENCODED_SCHEMA = (
    "n_pieces long, piece_ids array<int>, score double, decodes_exactly boolean, "
    "alternatives array<struct<score: double, edits: array<struct<start: int, end: int, piece_ids: array<int>>>>>"
)


def encode_nbest(
    docs: DataFrame,
    model: PieceModel,
    n_best: int = 4,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute the exact ``n_best`` segmentations of each ``text``, without truncation.

    Returns one row per input row, including duplicates and null ids: the ``keep`` columns; the best segmentation's
    ``n_pieces``, ``piece_ids`` and ``score``; ``decodes_exactly``, whether those ids round-trip to the text; and the
    other segmentations as ``alternatives``, best first. Alternatives differ from the best in only a few words, so they
    are stored as edits that each replace ``piece_ids[start:end]``. Use ``explode_segmentations`` to apply them.

    Null text is treated as empty and has a single segmentation with no pieces. Ties are broken in favour of the path
    with longer pieces towards the end. A result column replaces a ``keep`` column of the same name, and other columns
    are ignored. Empty input produces empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def encode(df: DataFrame, keep_cols: list[str]) -> DataFrame:
        return map_chunks(
            df,
            lambda chunk: _encode(chunk["text"], model_bc.value, n_best),
            _ENCODED_SCHEMA,
            keep_cols,
            _CHUNK_BYTES,
        )

    return with_passthrough_columns(docs, keep, [sanitize_text()], encode)


def explode_segmentations(
    encoded_df: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per ``encode_nbest`` segmentation: ``keep``, 1-based ``rank``, ``score`` and ``piece_ids``."""
    candidates_sql = (
        "concat(array(named_struct('score', score, 'edits', array())), alternatives)"
    )
    ranked_df = encoded_df.select(
        *keep,
        "piece_ids",
        F.posexplode(F.expr(candidates_sql)).alias("place", "choice"),
    )
    edits_sql = """aggregate(reverse(choice.edits), piece_ids, (ids, edit) ->
        concat(slice(ids, 1, edit.start), edit.piece_ids, slice(ids, edit.end + 1, size(ids))))"""
    return ranked_df.select(
        *keep,
        F.expr("place + 1 AS rank"),
        "choice.score",
        F.expr(edits_sql).alias("piece_ids"),
    )


def decode_pieces(
    encoded_df: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``piece_ids`` into ``text``, passing through the ``keep`` columns.

    A null list is treated as empty, and control pieces produce no text. Null and out-of-vocabulary ids map to the
    unknown piece. Byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(model)
    ids = F.transform(
        "piece_ids", lambda piece_id: F.coalesce(piece_id, F.lit(model.unknown_id))
    )

    def decode(chunk: pa.RecordBatch) -> Columns:
        return {"text": model_bc.value.decode(RaggedArray.of_lists(chunk["ids"]))}

    return with_passthrough_columns(
        encoded_df,
        keep,
        [ids.alias("ids")],
        lambda df, keep_cols: map_chunks(df, decode, "text string", keep_cols),
    )


def _encode(texts: pa.Array, model: PieceModel, n_best: int) -> Columns:
    word_ids, word_bytes = _split_words(texts, model)
    lattice = Lattice(word_bytes, model)
    word_pieces = lattice.best_pieces.take(word_ids.values)
    doc_pieces = RaggedArray(word_pieces.values, word_pieces.offsets[word_ids.offsets])
    scores = word_ids.holding(lattice.best_scores[word_ids.values]).sums(np.float64)
    piece_starts = word_ids.holding(
        word_pieces.offsets[:-1] - np.repeat(doc_pieces.offsets[:-1], word_ids.sizes)
    )
    documents = zip(word_ids, piece_starts, scores.tolist(), strict=True)
    return {
        "n_pieces": doc_pieces.sizes,
        "piece_ids": doc_pieces.to_lists(),
        "score": scores,
        "decodes_exactly": pc.equal(
            pa.array(model.decode(doc_pieces), texts.type), texts
        ),
        "alternatives": [
            _nbest_alternatives(lattice, *document, n_best) for document in documents
        ],
    }


def _split_words(texts: pa.Array, model: PieceModel) -> tuple[RaggedArray, RaggedArray]:
    """Split texts into dictionary-encoded words, returning each text's word ids and each distinct word's bytes.

    A word boundary is any position that no piece can span, so scripts without spaces also split into short words.
    """
    data = utf8_bytes(texts)
    data = data.prefixed(SPACE, np.minimum(data.sizes, 1))
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[1:-1] = model.separable[
        256 * data.values[:-1].astype(np.uint16) + data.values[1:]
    ]
    is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = RaggedArray(data.values, boundaries).to_binary().dictionary_encode()
    return RaggedArray(
        words.indices.to_numpy(), np.searchsorted(boundaries, data.offsets)
    ), utf8_bytes(words.dictionary)


def _nbest_alternatives(
    lattice: Lattice,
    word_ids: np.ndarray,
    piece_starts: np.ndarray,
    best_score: float,
    n_best: int,
) -> list:
    """Return a document's next-best segmentations as ``(score, edits)`` pairs.

    All paths converge at word boundaries. Changing just one of the ``n_best - 1`` words with the smallest margins
    already gives that many paths, each at least as good as any that changes another word, so only those are searched.
    """
    candidate_positions = np.sort(
        np.argsort(lattice.margins[word_ids], kind="stable")[: n_best - 1]
    )
    if not len(candidate_positions):
        return []
    (_, best_path), *alternatives = lattice.search(
        word_ids[candidate_positions], n_best
    )
    starts = piece_starts[candidate_positions].tolist()

    def compute_edits(path: list[list[int]]) -> list[tuple]:
        return [
            (start, start + len(old), new)
            for start, old, new in zip(starts, best_path, path, strict=True)
            if new != old
        ]

    return [(best_score - loss, compute_edits(path)) for loss, path in alternatives]
