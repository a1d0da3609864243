"""Relationships between stored rows: duplicate clusters and amendment chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)

from lexharvest.functions.text import lower, strip
from lexharvest.primitives.graph import connected_components, find_roots
from lexharvest.primitives.ordering import with_preceding_aggregates
from lexharvest.primitives.relational import filter_without_pushdown, lookup
from lexharvest.workspace import checkpoint

# Captures the amended title in a lower-cased summary, as in "modifica el decreto 3012 de 2019".
CITATION_PATTERN = r"modifica (?:el|la) (\p{L}+ [0-9]+ de [0-9]{4})"


def cluster_duplicate_documents(regulations: DataFrame) -> DataFrame:
    """Cluster rows of the same document, returning each row's ``cluster_id`` and ``cluster_size``.

    Two rows of an entity match if they share a link, or both title and date. Matching is
    transitive, and a cluster's id is its lowest row id.

    The graph has one node per shared match key, identified by its lowest row id, and each row is an
    edge between its two match keys. So a key shared by millions of rows is still a single node.
    """
    link = col("external_link")
    title = strip("title")
    date = col("created_at")
    link_key = struct(link.alias("text"), lit(None).alias("date"))
    title_key = struct(title.alias("text"), date.alias("date"))
    key_array = array(
        when(link != "", link_key), when((title != "") & date.isNotNull(), title_key)
    )
    key_columns = ["entity", "text", "date"]
    match_keys = (
        regulations.filter(col("entity").isNotNull())
        .select("id", "entity", inline(key_array))
        .filter(col("text").isNotNull())
    )
    shared_keys = (
        match_keys.groupBy(key_columns)
        .agg(F.min("id").alias("first_id"), count("*").alias("uses"))
        .filter(col("uses") > 1)
    )
    edges = checkpoint(
        lookup(match_keys, shared_keys, key_columns, "inner", spread_by=["id"])
        .groupBy("id")
        .agg(F.min("first_id").alias("node"), F.max("first_id").alias("other_node"))
    )
    roots = connected_components(edges.select("node", "other_node"))
    node_counts = (
        edges.groupBy("node")
        .count()
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    cluster_sizes = node_counts.groupBy("root").agg(
        F.sum("count").alias("cluster_size")
    )
    node_clusters = lookup(node_counts, cluster_sizes, ["root"], spread_by=["node"])
    row_clusters = lookup(edges, node_clusters, ["node"], spread_by=["id"])
    return regulations.join(row_clusters, "id", "left").select(
        "id",
        coalesce("root", "id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def find_amendments(regulations: DataFrame) -> DataFrame:
    """Return ``(id, amends_id)`` for each row whose summary cites an older row of the same entity.

    If several older rows have the cited title, the lowest id is used. Citations and cited rows
    are unioned, ordered by date per title and resolved with a running minimum, because a join
    would pair every citation of a title with every row that has that title.
    """
    dated_rows = regulations.dropna(subset=["entity", "created_at"])
    columns = ["id", "entity", "created_at"]
    extracted = dated_rows.select(
        *columns, regexp_extract(lower("summary"), CITATION_PATTERN, 1).alias("name")
    )
    citations = checkpoint(filter_without_pushdown(extracted, col("name") != ""))
    key_columns = ["entity", "name"]
    titles = dated_rows.select(*columns, lower(strip("title")).alias("name"))
    cited_titles = citations.select(key_columns).distinct()
    candidates = lookup(
        titles, cited_titles, key_columns, "left_semi", spread_by=["id"]
    )
    # Citations sort first on equal dates, since only strictly older rows can be amended.
    timeline = with_preceding_aggregates(
        citations.unionByName(
            candidates.withColumn("bearer", col("id")), allowMissingColumns=True
        ),
        key_columns,
        ["created_at", asc_nulls_first("bearer"), "id"],
        amends_id=(F.min, "bearer"),
    )
    return timeline.filter(col("bearer").isNull()).select("id", "amends_id").dropna()


def resolve_amendment_chains(regulations: DataFrame) -> DataFrame:
    """Return each row's ``amends_id``, its chain's ``root_id`` and the number of ``hops`` to the root."""
    amendments = checkpoint(find_amendments(regulations))
    roots = find_roots(amendments.toDF("node", "parent")).withColumnRenamed(
        "node", "id"
    )
    return regulations.join(amendments.join(roots, "id"), "id", "left").select(
        "id",
        "amends_id",
        coalesce("root", "id").alias("root_id"),
        coalesce("hops", lit(0)).cast("int").alias("hops"),
    )
