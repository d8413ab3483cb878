"""Shortest path lengths by breadth-first search."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmsieve.operators.skew import MaterializedLookup, size_aware_join
from filmsieve.workspace import AppendOnlyScratchTable, IterationCheckpoint

_HOPS_PER_PRUNING = 8


def hops_from(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable node's distance, as ``hops``, from the nearest ``node`` in ``sources``.

    Each iteration joins the frontier with the memberships, so a path takes one iteration per edge.
    Edges are undirected, so only nodes in the last two levels can be revisited. Earlier levels are
    periodically appended to the result, and their nodes are pruned from the graph.
    """
    distances = AppendOnlyScratchTable(sources.sparkSession, "hops")
    checkpoint = IterationCheckpoint("unfinished")
    remaining = memberships.select("node", "group")
    frontier = MaterializedLookup(
        sources.select("node", F.lit(0).alias("hops")), "level"
    )
    levels, hops = [frontier.rows], 0
    while frontier.size:
        hops += 1
        reached = _neighbours(remaining, frontier).withColumn("hops", F.lit(hops))
        min_hops = (
            _union([*levels[-2:], reached])
            .groupBy("node")
            .agg(F.min("hops").alias("hops"))
        )
        frontier = MaterializedLookup(min_hops.filter(F.col("hops") == hops), "level")
        levels.append(frontier.rows)
        if hops % _HOPS_PER_PRUNING == 0:
            finalized = _union(levels[:-2])
            levels = levels[-2:]
            distances.add(finalized)
            joined = size_aware_join(
                remaining, finalized, ["node"], spread_by="group", how="left"
            )
            remaining = checkpoint.advance(joined.filter(F.isnull("hops")).drop("hops"))
    return distances.add(_union(levels))


def _neighbours(memberships: DataFrame, frontier: MaterializedLookup) -> DataFrame:
    frontier_groups = frontier.join_to(memberships, ["node"], spread_by="group").select(
        "group"
    )
    # A group comes from a single row's member array, so it cannot be a hot key.
    return memberships.join(frontier_groups, "group", "left_semi").select("node")


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
