"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowferry.operators.frames import look_up, aggregate_by
from rowferry.sources.storage import materialize, releases_scratch

MERGE_HOPS = 3


@releases_scratch
def components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph with edge endpoints ``a`` and ``b``.

    Returns ``_key`` (the node) and ``component`` (a representative node of its component).

    Each iteration merges every node towards its neighbour with the lowest hash and relabels the edges.
    The graph shrinks by a constant factor regardless of topology, so the total cost is a small multiple of
    the first iteration. Neighbours of high-degree nodes are only aggregated, never collected into a list.
    """
    merges: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        merges.append(_find_merge_targets(edges, seed=len(merges)))
        relabeled = look_up(edges, "a", merges[-1], "inner").selectExpr(
            "component AS a", "b"
        )
        edges = _normalize_edges(
            look_up(relabeled, "b", merges[-1], "inner").selectExpr(
                "a", "component AS b"
            )
        )
    labels = merges.pop() if merges else edges.selectExpr("a AS _key", "b AS component")
    while merges:
        labels = _propagate_labels(merges.pop(), labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS _key", f"{min_hash_endpoint} AS offer"
    )
    next_hops = materialize(
        aggregate_by(
            candidates, ["_key"], component=f"min_by(offer, xxhash64({seed}, offer))"
        )
    )
    targets = next_hops
    for _ in range(MERGE_HOPS):
        targets = _propagate_labels(targets, next_hops)
    return materialize(targets)


def _propagate_labels(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = look_up(
        labels, "component", label_mapping.withColumnRenamed("component", "further")
    )
    return joined.selectExpr("_key", "coalesce(further, component) AS component")
