"""Group and deduplicate near-duplicate documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from rowferry.llm.arrays import RaggedArray
from rowferry.llm.jaccard.candidates import (
    build_candidate_groups,
    filter_candidate_placements,
)
from rowferry.llm.jaccard.segments import SimilarityConfig
from rowferry.llm.jaccard.verify import connecting_edges, count_linked_rows
from rowferry.llm.rows import (
    broadcast_if_small,
    content_key,
    deduplicate_by_key,
    filter_by_keys,
    spread,
    checkpoint_to_storage,
    sanitize_text,
)
from rowferry.llm.tasks import Columns, map_chunks
from rowferry.operators.components import components
from rowferry.operators.frames import extend, look_up, skew_join, aggregate_by, unpivot

_IDENTITY_COLUMNS = ("doc_id", "text")
_CHUNK_BYTES = 4 << 20
_SIDES = ("resident", "guest")


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Two rows are linked if their similarity is at or above the threshold. Texts are processed in full, split on ASCII
    whitespace, with A to Z lowercased. The join is exact: no link is missed or estimated, although shingles are
    compared by their 64-bit hashes.

    A text that is null or has no words has no shingles and no links. Duplicate rows and rows that share an id are all
    returned, each grouped by its own text. Null ids sort last, so ``component_id`` is null only if every id in the
    group is null. Other columns are ignored, and empty input gives empty output.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. Identical sets add no cost,
    but the work for a cluster of distinct near-duplicates is quadratic in its size, split across parallel tiles.
    """
    columns = [
        "doc_id",
        "n_shingles",
        "IF(n_shingles = 0, doc_id, keeper.doc_id) AS component_id",
    ]
    return _with_representatives(docs, config, count_links).selectExpr(
        *columns, *(["n_links"] if count_links else [])
    )


def deduplicate_by_similarity(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the ``near_duplicate_groups``, preserving all columns.

    Rows with no shingles belong to no group and are always kept.
    """
    duplicates = _with_representatives(docs, config).where(
        "n_shingles > 0 AND row_id <> keeper.row_id"
    )
    duplicate_keys = checkpoint_to_storage(
        duplicates.selectExpr("row_key", "row_key = keeper.row_key AS repeats_keeper")
    )
    row_key = content_key(docs, *_IDENTITY_COLUMNS)
    deduped = filter_by_keys(
        docs, row_key, duplicate_keys.select("row_key"), "left_anti"
    )
    tied_keys = duplicate_keys.where("repeats_keeper").select("row_key")
    return (
        deduped
        if tied_keys.isEmpty()
        else deduped.union(
            deduplicate_by_key(filter_by_keys(docs, row_key, tied_keys), row_key)
        )
    )


def _with_representatives(
    docs: DataFrame, config: SimilarityConfig, count_links: bool = False
) -> DataFrame:
    """Label each row with ``keeper``, the representative of its connected component.

    Identical shingle sets are deduplicated first. Each set's ``set_id`` is the smallest ``row_id`` among its rows.
    """
    texts = spread(
        docs.select(
            "doc_id",
            content_key(docs, *_IDENTITY_COLUMNS).alias("row_key"),
            sanitize_text(),
        )
    )
    signatures = checkpoint_to_storage(
        extend(
            _compute_signatures(texts, config), row_id="monotonically_increasing_id()"
        )
    )
    distinct_sets = aggregate_by(signatures, ["digest"], set_id="min(row_id)")
    rows = signatures.select("doc_id", "row_key", "row_id", "n_shingles", "digest")
    rows = checkpoint_to_storage(
        skew_join(rows, distinct_sets, ["digest"]).drop("digest")
    )

    duplicate_ids = rows.where("row_id <> set_id").select("row_id")
    placements = unpivot(
        filter_by_keys(signatures, signatures["row_id"], duplicate_ids, "left_anti"),
        [],
        map(_placement_columns, _SIDES),
    )
    candidate_ids = filter_candidate_placements(
        placements.where("size(signatures) > 0")
    ).selectExpr("placement DIV 2")
    sets = _shingle_sets(
        texts,
        checkpoint_to_storage(filter_by_keys(rows, rows["row_id"], candidate_ids)),
        config,
    )
    groups = build_candidate_groups(sets, config)
    labels = components(connecting_edges(groups, sets, config))
    if count_links:
        rows = _with_link_counts(rows, groups, sets, config)

    labelled_rows = extend(
        look_up(rows, "set_id", labels), component="coalesce(component, set_id)"
    )
    representatives = aggregate_by(
        labelled_rows,
        ["component"],
        keeper="min(struct(doc_id IS NULL AS lacks_id, doc_id, row_key, row_id))",
    )
    return skew_join(labelled_rows, representatives, ["component"])


def _with_link_counts(
    rows: DataFrame, groups: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    row_counts = aggregate_by(rows, ["set_id"], copies="count(*)")
    joined = row_counts.join(
        count_linked_rows(groups, sets.join(row_counts, "set_id"), config),
        "set_id",
        "left",
    )
    link_counts = checkpoint_to_storage(
        joined.selectExpr("set_id", "copies - 1 + coalesce(linked, 0) AS n_links")
    )
    return extend(
        skew_join(rows, link_counts, ["set_id"]),
        n_links="IF(n_shingles = 0, 0, n_links)",
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the digest and segment signatures of each row's shingle set.

    The shingle sets themselves are much larger and are discarded.
    """

    def compute_chunk_signatures(chunk: pa.RecordBatch) -> Columns:
        sets = config.shingles(chunk["text"])
        placements = config.place(sets)
        signatures = placements.split(sets).signatures
        columns = {
            "n_shingles": sets.sizes,
            "digest": [xxh3_128_digest(row.tobytes()) for row in sets],
        }
        for side, indices in zip(
            _SIDES,
            map(np.flatnonzero, (~placements.is_guest, placements.is_guest)),
            strict=True,
        ):
            sizes, differences = np.zeros((2, len(sets)), np.int64)
            sizes[placements.rows[indices]] = placements.segments[indices]
            differences[placements.rows[indices]] = placements.differences[indices]
            columns[f"{side}_signatures"] = RaggedArray.of_sizes(
                signatures.take(indices).values, sizes
            ).to_lists()
            columns[f"{side}_differences"] = differences
        return columns

    placement_schema = ", ".join(
        f"{side}_signatures array<long>, {side}_differences long" for side in _SIDES
    )
    schema = f"n_shingles long, digest binary, {placement_schema}"
    return map_chunks(
        texts, compute_chunk_signatures, schema, ["doc_id", "row_key"], _CHUNK_BYTES
    )


def _placement_columns(side: str) -> dict[str, str]:
    placement_expr = f"2 * row_id + {_SIDES.index(side)}"
    return {
        "placement": placement_expr,
        "signatures": f"{side}_signatures",
        "differences": f"{side}_differences",
    }


def _shingle_sets(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``set_id`` and ``shingles`` for the candidate rows, recomputed in a second pass over their texts."""
    candidate_texts = skew_join(
        texts, broadcast_if_small(candidates.select("row_key", "set_id")), ["row_key"]
    )
    distinct_texts = candidate_texts.select("set_id", "text").dropDuplicates(["set_id"])

    def compute_shingles(chunk: pa.RecordBatch) -> Columns:
        return {"shingles": config.shingles(chunk["text"]).to_lists()}

    return checkpoint_to_storage(
        map_chunks(
            distinct_texts,
            compute_shingles,
            "shingles array<long>",
            ["set_id"],
            _CHUNK_BYTES,
        )
    )
