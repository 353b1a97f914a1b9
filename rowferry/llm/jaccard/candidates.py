"""Select index probes by cost and generate candidate groups from their matches.

A set that may differ from a similar set in up to ``differences`` shingles must allocate ``differences + 1`` probe units
across its segments. The first unit on a segment finds the sets that match it exactly. A second also finds those that
are one deletion away. Any such allocation finds every similar pair, so each set picks the units with the shortest
posting lists.

A ``placement`` identifies a set within one size band. It is ``2 * set_id``, plus one for a guest placement (one in the
band below the set's own).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowferry.llm.arrays import RaggedArray
from rowferry.llm.jaccard.segments import SimilarityConfig
from rowferry.llm.rows import checkpoint_to_storage
from rowferry.llm.tasks import Columns, map_chunks
from rowferry.operators.frames import (
    extend,
    skew_join,
    aggregate_by,
    union_all,
    unpivot,
)


def filter_candidate_placements(placements: DataFrame) -> DataFrame:
    """Return the placements whose cheapest probe allocation has a non-zero cost.

    The rest have enough unique ``signatures`` to rule out any match in their band. They make up the bulk of a corpus,
    so pruning them here keeps them out of the much larger deletion index.
    """
    entries = placements.selectExpr("placement", "explode(signatures) AS signature")
    singletons = aggregate_by(
        entries, ["signature"], holders="count(*)", placement="min(placement)"
    ).where("holders = 1")
    units = [
        singletons.selectExpr("placement", "-1L AS units"),
        placements.selectExpr("placement", "differences + 1 AS units"),
    ]
    return (
        aggregate_by(union_all(units), ["placement"], unspent="sum(units)")
        .where("unspent > 0")
        .select("placement")
    )


def build_candidate_groups(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (``centre``, ``member``) rows where any two similar sets share a centre, without enumerating pairs."""
    entries = _build_inverted_index(sets, config)
    return _assign_groups(entries, checkpoint_to_storage(_select_probes(entries)))


def _build_inverted_index(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index whole segments and the one-deletion variants that match one, along with their posting list lengths.

    Unmatched whole segments are kept because a set can probe them at zero cost.
    """

    def build_entries(chunk: pa.RecordBatch) -> Columns:
        shingles = RaggedArray.of_lists(chunk["shingles"])
        placements = config.place(shingles)
        segments = placements.split(shingles)
        signatures = segments.signatures
        segment_idx = np.concatenate(
            [np.arange(len(signatures.values)), segments.segment_of]
        )
        placement_idx = signatures.owners[segment_idx]
        return {
            "signature": np.concatenate(
                [signatures.values, segments.after_one_deletion]
            ),
            "placement": (
                2 * chunk["set_id"].to_numpy()[placements.rows] + placements.is_guest
            )[placement_idx],
            "differences": placements.differences[placement_idx],
            "segment": segment_idx - signatures.offsets[placement_idx],
            "is_whole": np.arange(len(segment_idx)) < len(signatures.values),
        }

    schema = (
        "signature long, placement long, differences int, segment int, is_whole boolean"
    )
    entries = checkpoint_to_storage(map_chunks(sets, build_entries, schema))
    posting_counts = aggregate_by(
        entries,
        ["signature"],
        wholes="count_if(is_whole)",
        deletions="count_if(NOT is_whole)",
    )
    shared_signatures = checkpoint_to_storage(
        posting_counts.where("wholes > 0 AND wholes + deletions > 1")
    )
    joined = skew_join(entries, shared_signatures, ["signature"], "left").where(
        "is_whole OR wholes IS NOT NULL"
    )
    return checkpoint_to_storage(
        extend(joined, wholes="coalesce(wholes, 1)", deletions="coalesce(deletions, 0)")
    )


def _select_probes(entries: DataFrame) -> DataFrame:
    """Select each placement's cheapest probe units and return the shared signatures they look up.

    A segment's second unit is never selected before its first. ``popularity`` is high for a set that is representative
    of its neighbourhood. Every aggregation group and window partition here is limited to a single document.
    """
    segments = aggregate_by(
        entries.repartition("placement"),
        ["placement", "differences", "segment"],
        equal="max(IF(is_whole, wholes - 1, 0))",
        one_apart="sum(IF(is_whole, deletions, wholes))",
        own="max(IF(is_whole, signature, NULL))",
        neighbourhood="collect_list(signature)",
    )
    exact_probe = {"unit": "1", "cost": "equal", "signatures": "array(own)"}
    deletion_probe = {
        "unit": "2",
        "cost": "greatest(equal, one_apart)",
        "signatures": "neighbourhood",
    }
    units = extend(
        unpivot(
            segments,
            ["placement", "differences", "segment", "own", "equal"],
            [exact_probe, deletion_probe],
        ),
        rank="row_number() OVER (PARTITION BY placement ORDER BY cost, unit, segment)",
        popularity="sum(equal) OVER (PARTITION BY placement)",
    )
    selected_units = units.where("rank <= differences + 1 AND cost > 0")
    return selected_units.selectExpr(
        "*", "explode(signatures) AS signature"
    ).selectExpr(
        "signature",
        "placement DIV 2 AS member",
        "popularity",
        "unit = 2 AND signature = own AS wants_deletions",
    )


def _assign_groups(entries: DataFrame, probes: DataFrame) -> DataFrame:
    """Assign each probed posting list to a candidate group.

    A list's pivot is the most popular set that probes it. The list joins the group of that pivot, or of a more popular
    pivot whose list contains it. This merges the many lists of a near-duplicate cluster into one group, without letting
    groups grow through transitive chains of candidates.
    """
    pivots = aggregate_by(
        probes,
        ["signature"],
        pivot="max(struct(popularity, member))",
        wants_deletions="bool_or(wants_deletions)",
    )
    postings = entries.where("wholes + deletions > 1").selectExpr(
        "signature", "placement DIV 2 AS member", "is_whole"
    )
    candidates = union_all(
        [postings, probes.selectExpr("signature", "member", "true AS is_whole")]
    )
    matches = skew_join(candidates, pivots, ["signature"]).where(
        "is_whole OR wants_deletions"
    )
    members = checkpoint_to_storage(matches.select("pivot", "member").distinct())
    centres = aggregate_by(
        members, ["member"], centre="max(pivot).member"
    ).withColumnRenamed("member", "via")
    assignments = skew_join(
        members.selectExpr("pivot.member AS via", "member"), centres, ["via"]
    )
    return checkpoint_to_storage(
        assignments.select("centre", "member").where("centre <> member").distinct()
    )
