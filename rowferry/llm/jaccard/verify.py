"""Exact verification of candidate groups, in tasks of bounded size.

Every member is first compared with its group's centre. Members that match the centre are already connected and are
never compared with each other, so a near-duplicate cluster costs one comparison per member. Unmatched members are
compared with the whole group in tiles, and each tile emits only a spanning forest of its links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import RaggedArray, intersection_sizes
from rowferry.llm.jaccard.segments import SimilarityConfig
from rowferry.llm.rows import checkpoint_to_storage
from rowferry.operators.frames import extend, skew_join, aggregate_by

# A tile compares two blocks, each with about this many sets or this many shingles, whichever is reached first.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 19
_TILE_KEYS = ("centre", "low_block", "high_block")


def connecting_edges(
    groups: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full set of links within the groups."""
    members = sets.selectExpr("set_id AS member", "shingles")
    centres = sets.selectExpr("set_id AS centre", "shingles AS central")
    pairs = skew_join(skew_join(groups, members, ["member"]), centres, ["centre"])
    overlap, size, centre_size = (
        F.size(column).cast("long")
        for column in (F.array_intersect("shingles", "central"), "shingles", "central")
    )
    overlaps = pairs.select(
        "centre",
        "member",
        overlap.alias("overlap"),
        size.alias("size"),
        centre_size.alias("other"),
    )
    is_linked = config.links(F.col("overlap"), F.col("size"), F.col("other"))
    comparisons = checkpoint_to_storage(
        overlaps.select("centre", "member", "size", is_linked.alias("is_linked"))
    )

    def build_tile_forest(tile: pa.Table) -> pa.Table:
        return _spanning_forest(tile, config)

    tiles = skew_join(
        _assign_tiles(comparisons).drop("block"), members, ["member"]
    ).groupBy(*_TILE_KEYS)
    centre_edges = comparisons.where("is_linked").selectExpr(
        "member AS a", "centre AS b"
    )
    return centre_edges.unionByName(
        tiles.applyInArrow(build_tile_forest, "a long, b long")
    )


def count_linked_rows(
    groups: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """For each ``set_id`` with at least one link, return ``linked``: the total ``copies`` of the sets it links to.

    Every member is compared with its whole group. A pair that appears in several groups is counted only in the one
    with the smallest centre id. The number of groups per set is bounded by its number of signatures.
    """
    memberships = groups.unionByName(
        groups.selectExpr("centre", "centre AS member").distinct()
    )
    members = aggregate_by(memberships, ["member"], centres="collect_set(centre)")
    members = checkpoint_to_storage(
        members.join(sets.withColumnRenamed("set_id", "member"), "member")
    )
    sizes = members.selectExpr("member", "size(shingles) AS size", "false AS is_linked")

    def count_tile_links(tile: pa.Table) -> pa.Table:
        return _count_links(tile, config)

    tiles = skew_join(
        _assign_tiles(checkpoint_to_storage(skew_join(memberships, sizes, ["member"]))),
        members,
        ["member"],
    ).groupBy(*_TILE_KEYS)
    return aggregate_by(
        tiles.applyInArrow(count_tile_links, "set_id long, linked long"),
        ["set_id"],
        linked="sum(linked)",
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks, unmatched members first, and pair each unmatched block with all blocks."""
    block_fraction = f"greatest(1 / {BLOCK_SETS}, least(size / {BLOCK_SHINGLES}, 1))"
    block_counts = aggregate_by(
        members,
        ["centre"],
        loose=f"int(ceil(sum(IF(is_linked, 0, {block_fraction}))))",
        settled=f"int(ceil(sum(IF(is_linked, {block_fraction}, 0))))",
        members="count(*)",
    )
    bucketed = extend(
        skew_join(members, block_counts.where("loose > 0 AND members > 1"), ["centre"]),
        block="IF(is_linked, loose + pmod(hash(member), settled), pmod(hash(member), loose))",
    )
    exploded = bucketed.selectExpr(
        "*",
        "explode(sequence(0, IF(is_linked, loose, loose + settled) - 1)) AS partner",
    )
    tiles = extend(
        exploded,
        low_block="least(block, partner)",
        high_block="greatest(block, partner)",
    )
    return tiles.select(*_TILE_KEYS, "block", "member", "is_linked")


def _read_list_column(tile: pa.Table, name: str) -> RaggedArray:
    return RaggedArray.of_lists(tile[name].combine_chunks())


def _link_matrix(
    sets: RaggedArray, rows: np.ndarray, columns: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return the boolean adjacency matrix between the sets indexed by ``rows`` and those indexed by ``columns``."""
    _, shingle_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared_shingles = sets.holding(shingle_ids).where(frequencies[shingle_ids] > 1)
    overlaps = intersection_sizes(
        shared_shingles.take(rows), shared_shingles.take(columns)
    )
    return config.links(overlaps, sets.sizes[rows, None], sets.sizes[columns])


def _count_links(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("member", "copies", "block")
    )
    centre, low_block, high_block = (tile[name][0].as_py() for name in _TILE_KEYS)
    low_rows = np.flatnonzero(blocks == low_block)
    high_rows = np.flatnonzero(blocks == high_block)
    centres = _read_list_column(tile, "centres")
    earlier_centres = centres.where(centres.values < centre)
    should_count = (
        intersection_sizes(
            earlier_centres.take(low_rows), earlier_centres.take(high_rows)
        )
        == 0
    )
    if low_block == high_block:
        should_count = np.triu(should_count, 1)
    links = should_count & _link_matrix(
        _read_list_column(tile, "shingles"), low_rows, high_rows, config
    )
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[low_rows] += links @ copies[high_rows]
    link_counts[high_rows] += copies[low_rows] @ links
    return pa.table(
        {"set_id": ids[link_counts > 0], "linked": link_counts[link_counts > 0]}
    )


def _spanning_forest(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    ids = tile["member"].to_numpy()
    unmatched = np.flatnonzero(~tile["is_linked"].to_numpy())
    rows, columns = np.nonzero(
        _link_matrix(
            _read_list_column(tile, "shingles"), unmatched, np.arange(len(ids)), config
        )
    )
    roots = _find_component_roots(len(ids), unmatched[rows], columns)
    has_parent = roots != np.arange(len(ids))
    return pa.table({"a": ids[has_parent], "b": ids[roots[has_parent]]})


def _find_component_roots(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, using hooking and pointer jumping."""
    roots = np.arange(count)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
