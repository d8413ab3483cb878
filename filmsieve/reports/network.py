"""Reports on the co-director graph, in which two directors are adjacent if they share a film."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmsieve import graph
from filmsieve.functions.lists import distinct_directors
from filmsieve.session import single_row


def director_components(movies: DataFrame) -> DataFrame:
    """Return each director's connected component, labelled by its lexicographically smallest name.

    A director with no co-directors forms a component of size 1.
    """
    memberships = graph.memberships_of(movies, distinct_directors())
    return (
        graph.nodes(memberships)
        .join(graph.connected_components(graph.linked(memberships)), "node", "left")
        .select(
            F.col("node").alias("director"),
            F.coalesce("component", "node").alias("network"),
            F.coalesce("component_size", F.lit(1)).alias("network_size"),
        )
    )


def director_influence(movies: DataFrame) -> DataFrame:
    """Return the degree and PageRank (scaled to mean 1) of each director with a co-director."""
    memberships = graph.linked(graph.memberships_of(movies, distinct_directors()))
    centrality = graph.degrees(memberships).join(graph.page_rank(memberships), "node")
    return centrality.withColumnsRenamed(
        {"node": "director", "degree": "partner_count", "rank": "influence"}
    )


def director_distances(movies: DataFrame) -> DataFrame:
    """Return each director's ``hops`` from ``hub``, the highest-degree node; null if unreachable."""
    memberships = graph.memberships_of(movies, distinct_directors())
    hub_row = graph.degrees(memberships).orderBy(F.desc("degree"), "node").first()
    hub = F.lit(hub_row["node"] if hub_row else None).cast("string")
    source = single_row(movies.sparkSession, hub.alias("node"))
    return (
        graph.nodes(memberships)
        .join(graph.hops_from(graph.linked(memberships), source), "node", "left")
        .select(F.col("node").alias("director"), hub.alias("hub"), "hops")
    )
