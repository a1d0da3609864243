"""Graph algorithms that traverse paths of any length in a logarithmic number of joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit

from lexharvest.primitives.relational import lookup
from lexharvest.workspace import observed, save_table


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each node's ``root`` and distance in ``hops`` for a ``(node, parent)`` forest.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the
    distance covered. Roots have no row in the input or the output.
    """
    is_resolved = col("settled")

    def save_and_count_unresolved(paths: DataFrame) -> tuple[DataFrame, int]:
        table, counts = observed(save_table, paths, unsettled=count_if(~is_resolved))
        return table, counts["unsettled"]

    initial_cols = [lit(1).cast("bigint").alias("hops"), lit(False).alias("settled")]
    frontier, unresolved_count = save_and_count_unresolved(
        parents.select("node", col("parent").alias("root"), *initial_cols)
    )
    resolved = frontier.limit(0)
    while unresolved_count:
        ancestor_paths = resolved.union(frontier).toDF(
            "root", "next_root", "next_hops", "next_settled"
        )
        extended_paths = lookup(
            frontier.filter(~is_resolved), ancestor_paths, ["root"], spread_by=["node"]
        ).select(
            "node",
            coalesce("next_root", "root").alias("root"),
            (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
            coalesce("next_settled", lit(True)).alias("settled"),
        )
        resolved = resolved.union(frontier.filter(is_resolved))
        frontier, unresolved_count = save_and_count_unresolved(extended_paths)
    return resolved.union(frontier).drop("settled")


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``start_nodes`` and all nodes reachable from them via ``(node, successor)`` edges.

    The graph must be acyclic, with at most one successor per node. Each iteration doubles the
    number of hops an edge spans, until no path is that long.
    """
    visited = start_nodes.select("node")
    edges = save_table(edges.select("node", "successor"))
    while not edges.isEmpty():
        successors = edges.join(visited, "node", "left_semi").select("successor")
        visited = save_table(visited.union(successors).distinct())
        two_hop_edges = edges.toDF("node", "via").join(
            edges.toDF("via", "successor"), "via"
        )
        edges = save_table(two_hop_edges.drop("via"))
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its component's lowest id as ``root``.

    Each iteration attaches every node to its smallest neighbour with a lower id, contracts the
    resulting trees to their roots, and keeps only edges between trees. Roots have no output row.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        endpoint_cols = pairs.columns
        oriented = pairs.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        return save_table(oriented.filter(col("high") != col("low")).distinct())

    edges, root_mappings = normalize_edges(edges), []
    while not edges.isEmpty():
        parents = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        roots = find_roots(parents).select("node", "root")
        root_mappings.append(roots)
        edges = normalize_edges(
            lookup(edges, roots.toDF("low", "low_root"), ["low"], spread_by=["high"])
            .join(roots.toDF("high", "high_root"), "high")
            .select("high_root", coalesce("low_root", "low").alias("low_root"))
        )
    forest = reduce(DataFrame.union, root_mappings, edges)
    if len(root_mappings) <= 1:
        return forest.toDF("node", "root")
    return find_roots(forest.toDF("node", "parent")).drop("hops")
