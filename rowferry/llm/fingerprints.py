"""Homomorphic fingerprints of a text's multiset of paragraphs (LtHash; Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo 2**16. The order of
paragraphs therefore does not matter, and paragraphs can be added or removed without reading the rest of the text.

1,024 uniform lanes make it infeasible to find two multisets that collide. Another 256 lanes add +1 or -1 per
paragraph; their inner product estimates how many paragraphs two texts share.

Paragraphs are the non-empty lines, so a null or empty text has the zero fingerprint. A null fingerprint is treated as
zero. Texts are processed in full, in bounded memory. All functions are row-wise column expressions: duplicate rows get
equal values, empty input gives empty output, and other columns are unaffected.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import shake_128
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.arrays import RaggedArray, utf8_bytes
from rowferry.llm.tasks import ship_package

UNIFORM_LANES, SIGN_LANES = 1024, 256
LANES = UNIFORM_LANES + SIGN_LANES

_LANE_DTYPE = np.dtype("<u2")
_PARAGRAPH_BATCH_SIZE = 1024


def fingerprint(text: Column | str) -> Column:
    """Compute the binary fingerprint of a text. Texts with the same multiset of paragraphs get equal fingerprints."""
    return _apply_arrow_udf(_compute_fingerprints, "binary", text)


def combine(first: Column | str, second: Column | str) -> Column:
    """Add two fingerprints to get the fingerprint of their combined paragraphs."""
    return _apply_arrow_udf(_add_fingerprints, "binary", first, second)


def subtract(whole: Column | str, part: Column | str) -> Column:
    """Remove the paragraphs of fingerprint ``part`` from fingerprint ``whole``.

    Removing an absent paragraph gives it a negative count, which a later insertion cancels out.
    """
    return _apply_arrow_udf(_subtract_fingerprints, "binary", whole, part)


def insert_paragraphs(fingerprint_col: Column | str, text: Column | str) -> Column:
    return combine(fingerprint_col, fingerprint(text))


def delete_paragraphs(fingerprint_col: Column | str, text: Column | str) -> Column:
    return subtract(fingerprint_col, fingerprint(text))


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate paragraph-level Jaccard similarity to within about 0.05.

    The result is 1 if and only if the fingerprints are equal.
    """
    return _apply_arrow_udf(_estimate_similarities, "double", first, second)


def fingerprint_digest(fingerprint_col: Column | str) -> Column:
    """Return a 64-character hex digest to use as a comparison, grouping or join key. Digests cannot be updated."""
    return F.sha2(fingerprint_col, 256)


def _apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    ship_package(SparkSession.active())
    return F.arrow_udf(func, return_type)(*columns)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    sums = np.zeros((len(texts), LANES), _LANE_DTYPE)
    for total, text in zip(
        sums, utf8_bytes(texts.cast(pa.large_binary()).fill_null(b"")), strict=True
    ):
        for paragraphs in batched(
            filter(None, text.tobytes().split(b"\n")), _PARAGRAPH_BATCH_SIZE
        ):
            digests = b"".join(
                [
                    shake_128(paragraph).digest(UNIFORM_LANES * _LANE_DTYPE.itemsize)
                    for paragraph in paragraphs
                ]
            )
            vectors = np.frombuffer(digests, _LANE_DTYPE).reshape(-1, UNIFORM_LANES)
            total[:UNIFORM_LANES] += vectors.sum(0, _LANE_DTYPE)
            total[UNIFORM_LANES:] += 2 * (vectors[:, :SIGN_LANES] >> 15).sum(
                0, _LANE_DTYPE
            ) - len(paragraphs)
    return _pack_lanes(sums)


def _add_fingerprints(first: pa.Array, second: pa.Array) -> pa.Array:
    return _pack_lanes(_unpack_lanes(first) + _unpack_lanes(second))


def _subtract_fingerprints(whole: pa.Array, part: pa.Array) -> pa.Array:
    return _pack_lanes(_unpack_lanes(whole) - _unpack_lanes(part))


def _estimate_similarities(first: pa.Array, second: pa.Array) -> pa.Array:
    first_lanes = _unpack_lanes(first)
    second_lanes = _unpack_lanes(second)
    a, b = (
        lanes[:, UNIFORM_LANES:].astype(np.int16)
        for lanes in (first_lanes, second_lanes)
    )
    overlap, first_size, second_size = (
        np.einsum("ij,ij->i", x, y, dtype=np.int64) for x, y in ((a, b), (a, a), (b, b))
    )
    estimate = np.clip(
        overlap / np.maximum(first_size + second_size - overlap, 1),
        0,
        np.nextafter(1, 0),
    )
    return pa.array(np.where((first_lanes == second_lanes).all(1), 1.0, estimate))


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    data = utf8_bytes(
        fingerprints.cast(pa.large_binary()).fill_null(
            bytes(LANES * _LANE_DTYPE.itemsize)
        )
    )
    if (data.sizes != LANES * _LANE_DTYPE.itemsize).any():
        raise ValueError(f"a fingerprint has {LANES * _LANE_DTYPE.itemsize} bytes")
    return data.values.view(_LANE_DTYPE).reshape(-1, LANES)


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    return (
        RaggedArray.of_sizes(lanes.ravel(), np.full(len(lanes), LANES))
        .to_binary()
        .cast(pa.binary())
    )
