"""SentencePiece vocabulary and the lattice of all possible segmentations of the words in a chunk."""

from __future__ import annotations

import os
from bisect import insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from rowferry.llm.arrays import RaggedArray, is_utf8_start_byte, utf8_bytes

SPACE = ord(" ")
# SentencePiece's markers for a space inside a piece and for an unknown piece in decoded text.
_SPACE_MARK, _UNKNOWN_MARK = "▁", " ⁇ "
# This sentinel byte never occurs in valid UTF-8, so no piece can span it.
_WORD_END = 0xFF
# Number of steps vectorized across all words. The few longer words finish in a scalar loop, which is faster than
# operating on tiny arrays.
_SHARED_STEPS = 64


@dataclass(frozen=True)
class PieceModel:
    """Pieces indexed by id, and a byte trie in which node ``i + 1`` has ``branches[i] == 256 * parent + byte``.

    ``separable[256 * a + b]`` indicates that every segmentation has a token boundary between bytes ``a`` and ``b``.
    """

    spellings: pa.Array
    scores: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    branches: pd.Index
    piece_at_node: np.ndarray
    separable: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Read a ``.model`` file; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.

        The model must be lossless (byte fallback, no normalization), and no piece may span two words.
        """
        model = SentencePieceProcessor(
            model_file=str(
                path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
            )
        )
        ids = list(range(len(model)))
        piece_texts = [
            text.replace(_SPACE_MARK, " ") for text in model.id_to_piece(ids)
        ]
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_pieces = {
            piece: b""
            for piece in ids
            if model.is_control(piece) or model.is_unused(piece)
        }
        special_pieces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        special_pieces[model.unk_id()] = _UNKNOWN_MARK.encode()
        probe = "ﬁ  A\n"
        if (
            model.unk_id() in byte_ids
            or model.normalize(probe).replace(_SPACE_MARK, " ") != f" {probe}"
        ):
            raise ValueError(
                "the model must fall back on bytes, put a space first and change nothing else"
            )
        if any(" " in text.lstrip(" ") for text in piece_texts):
            raise ValueError("the model has pieces that span two words")

        piece_bytes = [
            special_pieces.get(piece, text.encode())
            for piece, text in enumerate(piece_texts)
        ]
        branches = {}
        node_to_piece = {}
        separable = np.tile(is_utf8_start_byte(np.arange(256)), 256)
        for piece in (piece for piece in ids if piece not in special_pieces):
            node = 0
            for byte in piece_bytes[piece]:
                node = branches.setdefault(256 * node + byte, len(branches) + 1)
            node_to_piece[node] = piece
            separable[[256 * a + b for a, b in pairwise(piece_bytes[piece])]] = False
        return cls(
            spellings=pa.array(piece_bytes, pa.large_binary()),
            scores=np.array(model.get_score(ids)),
            is_character=np.array([len(text) == 1 for text in piece_texts]),
            byte_ids=np.array(byte_ids, np.int32),
            unknown_id=model.unk_id(),
            branches=pd.Index(list(branches)),
            piece_at_node=np.array(
                [node_to_piece.get(node, -1) for node in range(len(branches) + 1)],
                np.int32,
            ),
            separable=separable,
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        in_vocabulary = (ids.values >= 0) & (ids.values < len(self.scores))
        piece_bytes = utf8_bytes(
            self.spellings.take(np.where(in_vocabulary, ids.values, self.unknown_id))
        )
        texts = RaggedArray(piece_bytes.values, piece_bytes.offsets[ids.offsets])
        return [
            text.tobytes().removeprefix(b" ").decode(errors="replace") for text in texts
        ]

    def occurrences(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece in ``data``, with byte fallback for out-of-vocabulary characters."""
        positions = np.arange(len(data), dtype=np.int32)
        matches = []
        starts = positions
        nodes = np.zeros(len(data), np.int64)
        for length in count(1):
            nodes = (
                self.branches.get_indexer(256 * nodes + data[starts + (length - 1)]) + 1
            )
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            pieces = self.piece_at_node[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append(
                (starts[terminal], starts[terminal] + length, pieces[terminal])
            )
            if not len(starts):
                break
        is_piece = data == _WORD_END
        for starts, _, pieces in matches:
            is_piece[starts[self.is_character[pieces]]] = True
        fallback_positions = positions[
            ~is_piece[
                np.maximum.accumulate(np.where(is_utf8_start_byte(data), positions, 0))
            ]
        ]
        matches.append(
            (
                fallback_positions,
                fallback_positions + 1,
                self.byte_ids[data[fallback_positions]],
            )
        )
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class Lattice:
    """Segmentation lattices for a batch of words, scored in a single forward Viterbi pass.

    Nodes are byte boundaries and edges are pieces. If ``forward`` is the best score from a word's start to a node, an
    edge's ``loss`` is ``forward[end] - forward[start] - score``, the score lost by reaching its end node through it.
    ``best_pieces`` and ``best_scores`` describe each word's best path, and ``margins`` its score gap to the second best.
    """

    def __init__(self, words: RaggedArray, model: PieceModel):
        nodes = words.suffixed(_WORD_END)
        self._first_node = nodes.offsets[:-1]
        self._last_node = nodes.offsets[1:] - 1
        starts, ends, pieces = model.occurrences(nodes.values)
        by_end = np.argsort(ends, kind="stable")
        self._starts = starts[by_end]
        ends = ends[by_end]
        self._pieces = pieces[by_end]
        self._first_edge_into = np.concatenate(
            [[0], np.cumsum(np.bincount(ends, minlength=len(nodes.values)))]
        )
        edges = RaggedArray(self._pieces, self._first_edge_into[nodes.offsets])

        scores = model.scores[self._pieces]
        forward = self._viterbi(
            ends, scores, depths=ends - np.repeat(self._first_node, edges.sizes)
        )
        self._losses = forward[ends] - (forward[self._starts] + scores)
        is_best_edge, is_best_node = self._best_paths(ends)
        alternative_losses = edges.holding(self._losses).where(
            is_best_node[ends] & ~is_best_edge
        )
        self.best_pieces, self.best_scores = (
            edges.where(is_best_edge),
            forward[self._last_node],
        )
        self.margins = np.full(len(words), np.inf)
        np.minimum.at(
            self.margins, alternative_losses.owners, alternative_losses.values
        )

    def _viterbi(
        self, ends: np.ndarray, scores: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        forward = np.full(len(self._first_edge_into), -np.inf)
        forward[self._first_node] = 0
        steps = np.minimum(depths, _SHARED_STEPS).astype(np.uint8)
        edges_per_step = np.bincount(steps, minlength=_SHARED_STEPS + 1)
        *edge_batches, tail_edges = RaggedArray.of_sizes(
            np.argsort(steps, kind="stable"), edges_per_step
        )
        for edges in edge_batches:
            np.maximum.at(
                forward, ends[edges], forward[self._starts[edges]] + scores[edges]
            )
        forward_view = forward.data
        for start, end, score in zip(
            self._starts[tail_edges].data,
            ends[tail_edges].data,
            scores[tail_edges].data,
            strict=True,
        ):
            if (path_score := forward_view[start] + score) > forward_view[end]:
                forward_view[end] = path_score
        return forward

    def _best_paths(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the edges and nodes on each word's best path.

        Ties between a node's incoming edges resolve to the longest, which sorts last.
        """
        zero_loss_edges = np.flatnonzero(self._losses == 0)
        backpointers = np.full(len(self._first_edge_into), -1)
        np.maximum.at(backpointers, ends[zero_loss_edges], zero_loss_edges)
        is_best_edge = np.zeros(len(ends), bool)
        is_best_node = np.zeros(len(backpointers), bool)
        edges = backpointers[self._last_node]
        for _ in range(_SHARED_STEPS):
            edges = edges[edges >= 0]
            is_best_edge[edges] = True
            edges = backpointers[self._starts[edges]]
        for edge in edges:
            while edge >= 0:
                is_best_edge[edge] = True
                edge = backpointers[self._starts[edge]]
        is_best_node[ends[is_best_edge]] = True
        return is_best_edge, is_best_node

    def search(
        self, words: Sequence[int], n_best: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the loss and per-word pieces of the ``n_best`` paths through a word sequence, using backward A*.

        A hypothesis is a path suffix. Its score plus the forward score of its first node is exactly the score of its
        best completion, which equals the overall best score minus its total loss. Ties favor the hypothesis nearest
        the start, so one path is completed before the next is expanded, however many are tied. Because the heuristic
        is exact, the queue can be pruned to the number of paths still needed.
        """
        first_nodes = self._first_node[words].tolist()
        last_nodes = self._last_node[words].tolist()
        tiebreaker = count()
        queue = [(0.0, len(words) - 1, last_nodes[-1], next(tiebreaker), None)]
        while queue and n_best:
            loss, word, node, _, path = queue.pop(0)
            if node == first_nodes[word] and word == 0:
                yield loss, _pieces_by_word(path, len(words))
                n_best -= 1
                continue
            if node == first_nodes[word]:
                word, node = word - 1, last_nodes[word - 1]
            edges = slice(*self._first_edge_into[node : node + 2].tolist())
            incoming = (
                self._starts[edges].tolist(),
                self._pieces[edges].tolist(),
                self._losses[edges].tolist(),
            )
            for start, piece, edge_loss in zip(*incoming, strict=True):
                if len(queue) < n_best or loss + edge_loss <= queue[-1][0]:
                    insort(
                        queue,
                        (
                            loss + edge_loss,
                            word,
                            start,
                            next(tiebreaker),
                            (word, piece, path),
                        ),
                    )
                    del queue[n_best:]


def _pieces_by_word(path: tuple | None, words: int) -> list[list[int]]:
    pieces: list[list[int]] = [[] for _ in range(words)]
    while path:
        word, piece, path = path
        pieces[word].append(piece)
    return pieces
