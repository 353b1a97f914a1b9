"""Tests for graph operations on long paths, cycles and high-degree nodes."""

import datetime
import json
import random
from itertools import pairwise

import pytest

from rowferry import Catalog, Relation, RequestError
from rowferry.operators import cascade, subset
from rowferry.operators.components import components
from rowferry.operators.constraints import check_inserted_references
from rowferry.plans.film_hire import database, stored
from tests.model.world import group_by
from tests.small_tables import create_database, table
from tests.support import create_df, collect_sorted_tuples

CHAIN_LENGTH = 3000


@pytest.fixture
def nodes():
    return random.Random(3).sample(
        range(2**62, 2**62 + 10 * CHAIN_LENGTH), CHAIN_LENGTH
    )


def create_edges_df(spark, keys, parents):
    return create_df(
        spark, zip(keys, parents, strict=True), "_key bigint, parent bigint"
    )


def test_connected_components_of_path_and_star_graphs(spark, scattered, nodes):
    groups = [nodes[:1000], nodes[1000:1002], nodes[1002:2000], nodes[2000:]]
    edges = [edge for path in groups[:3] for edge in pairwise(path)] + [
        (node, nodes[-1]) for node in groups[3]
    ]
    rows_by_component = group_by(
        collect_sorted_tuples(
            components(create_df(spark, edges, "a bigint, b bigint"))
        ),
        lambda row: row[1],
    )
    assert sorted(
        [node for node, _ in rows] for rows in rows_by_component.values()
    ) == sorted(map(sorted, groups))


@pytest.fixture
def family(spark):
    """Return a database whose hierarchy alternates between two self-referencing foreign keys."""
    person = table("person", ["id"], id="integer", mother="integer", father="integer")
    rows = [
        (1, None, 99),
        (2, 1, None),
        (3, None, 2),
        (4, 3, None),
        (5, 2, 4),
        (6, None, 6),
    ]
    return create_database(
        spark,
        {person: rows},
        [
            Relation(name, "person", ("id",), "person", (name,))
            for name in ("mother", "father")
        ],
    )


def test_deletes_cascade_through_multiple_self_referencing_keys(family):
    depths_df = cascade.mark_orphans(family)["person"].select("id", cascade.DEPTH)
    assert collect_sorted_tuples(depths_df) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 3),
        (6, None),
    ]


def test_includes_ancestors_through_multiple_self_referencing_keys(family):
    subset_dfs = subset.include_ancestors(
        family, {"person": family.read("person").where("id = 4")}
    )
    assert collect_sorted_tuples(subset_dfs["person"].select("id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_tables_with_circular_references_have_dependents_but_no_load_order():
    relations = (
        Relation("ab", "a", ("id",), "b", ("id",)),
        Relation("ba", "b", ("id",), "a", ("id",)),
    )
    catalog = Catalog((table("a", id="integer"), table("b", id="integer")), relations)
    assert catalog.dependents("a") == {"b"}
    with pytest.raises(RequestError, match="circle"):
        catalog.load_levels()
