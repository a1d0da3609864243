"""Tests for graph algorithms on long chains, hubs and random graphs, against a Python reference."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest

from lexharvest.operators import lineage
from lexharvest.primitives import graph
from tests.support.tables import (
    CLUSTER_LIKE_SETTINGS,
    day,
    make_df,
    regulation,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


def find_connected_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_find_roots_resolves_long_chain(spark):
    chain = Random(1).sample(range(-2000, 2000), 700)
    parents_df = spark.createDataFrame(
        [(b, a) for a, b in pairwise(chain)], "node long, parent long"
    )
    expected = sorted((node, chain[0], hops) for hops, node in enumerate(chain) if hops)
    assert (
        collect_sorted_tuples(graph.find_roots(parents_df), "node", "root", "hops")
        == expected
    )


def test_only_start_nodes_and_descendants_are_reachable(spark):
    edges_df = spark.createDataFrame(
        [(n, n + 3) for n in range(100)], "node long, successor long"
    )
    start_nodes_df = spark.createDataFrame([(6,), (91,), (500,)], "node long")
    expected = sorted([*range(6, 103, 3), *range(91, 103, 3), 500])
    assert collect_sorted_tuples(
        graph.find_reachable_nodes(start_nodes_df, edges_df), "node"
    ) == [(node,) for node in expected]


@pytest.mark.parametrize(
    "edges",
    [
        list(pairwise(Random(1).sample(range(2**40), 300))),
        [(1000, leaf) for leaf in range(200)] + [(5, 5)],
        [tuple(Random(n).choices(range(-200, 200), k=2)) for n in range(300)],
    ],
    ids=["shuffled path", "hub with the highest id", "random"],
)
def test_connected_components(spark, edges):
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert collect_sorted_tuples(
        components_df, "node", "root"
    ) == find_connected_components(edges)


def test_clusters_duplicates_across_title_and_url_changes(spark):
    rows = [
        regulation(n, title=f"Ley {n // 2}", external_link=f"/{(n + 1) // 2}")
        for n in range(90)
    ]
    other_entity_row = rows[0] | {"id": 100, "entity": "Canales"}
    clusters_df = lineage.cluster_duplicate_documents(
        make_df(spark, "regulations", [*rows, other_entity_row])
    )
    expected = [(n, 0, 90) for n in range(90)] + [(100, 100, 1)]
    assert (
        collect_sorted_tuples(clusters_df, "id", "cluster_id", "cluster_size")
        == expected
    )


def test_amendment_resolves_to_lowest_id_among_strictly_older_rows(spark):
    title = "Decreto 1 de 2019"
    summary = "Se modifica el decreto 1 de 2019"
    days_by_id = {1: 9, 2: 5, 3: 1, 4: 1}
    rows = [
        regulation(n, title=title, summary=summary, created_at=day(d))
        for n, d in days_by_id.items()
    ]
    chains_df = lineage.resolve_amendment_chains(make_df(spark, "regulations", rows))
    expected = [(1, 2, 3, 2), (2, 3, 3, 1), (3, None, 3, 0), (4, None, 4, 0)]
    assert (
        collect_sorted_tuples(chains_df, "id", "amends_id", "root_id", "hops")
        == expected
    )
