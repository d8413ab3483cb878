"""Connected components by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmsieve.operators.skew import hot_keys, choose_join_strategy, size_aware_join
from filmsieve.workspace import IterationCheckpoint, materialize

_JUMPS_PER_PASS = 2


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each non-isolated node's ``component`` (its minimum node) and ``component_size``."""
    anchors = materialize(
        memberships.groupBy("group").agg(F.min("node").alias("other")), "anchors"
    )
    roots = find_component_roots(
        size_aware_join(memberships, anchors, ["group"], spread_by="node")
    )
    size = (F.count("*") + 1).alias("component_size")
    sizes = materialize(roots.groupBy("root").agg(size), "sizes")
    return (
        size_aware_join(roots, sizes, ["root"], spread_by="node")
        .unionByName(sizes.withColumn("node", F.col("root")))
        .select("node", F.col("root").alias("component"), "component_size")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``other``, in either direction and possibly duplicated.
    In each pass, a node hooks onto its smallest neighbour and pointer-jumps to that parent's
    ancestors, and the remaining edges are contracted to their endpoints' ancestors. The edge count
    never grows, and paths shrink by a constant factor until only stars remain. Minima are
    aggregated map-side, and joins are broadcast or salted, so hubs and giant components do not
    cause skew.
    """
    edge_state, parent_state, tree_state = map(
        IterationCheckpoint, ("links", "parents", "trees")
    )
    while True:
        edges = edge_state.advance(_canonicalize_edges(edges))
        parents = parent_state.advance(
            edges.groupBy("node").agg(
                F.min("other").alias("parent"), F.count("*").alias("links")
            )
        )
        trees = tree_state.advance(_with_ancestors(parents))
        if trees.filter(
            (F.col("links") > 1) | (F.col("root") != F.col("parent"))
        ).isEmpty():
            return trees.select("node", "root")
        edges = _contract_edges(edges, trees).union(trees.select("node", "root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller endpoint, dropping self-loops and duplicates."""
    endpoints = ["node", "other"]
    return (
        edges.filter(F.col("node") != F.col("other"))
        .select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
        )
        .distinct()
    )


def _with_ancestors(parents: DataFrame) -> DataFrame:
    """Add ``root``, the ancestor up to ``_JUMPS_PER_PASS`` steps above each node's parent."""
    pointers = parents.select(
        F.col("node").alias("root"), F.col("parent").alias("next")
    )
    join = choose_join_strategy(pointers)
    trees = parents.withColumn("root", F.col("parent"))
    for _ in range(_JUMPS_PER_PASS):
        joined = join(trees, pointers, ["root"], spread_by="node", how="left")
        trees = joined.withColumn("root", F.coalesce("next", "root")).drop("next")
    return trees


def _contract_edges(edges: DataFrame, trees: DataFrame) -> DataFrame:
    """Return the non-tree edges with both endpoints replaced by their ancestors."""
    join = choose_join_strategy(trees)
    other_roots = trees.select(
        F.col("node").alias("other"), F.col("root").alias("other_root")
    )
    non_tree = join(edges, trees, ["node"], "other").filter(
        F.col("other") != F.col("parent")
    )
    joined = join(
        non_tree, other_roots, ["other"], "node", "left", hot_keys(edges, ["other"])
    )
    return joined.select(F.col("root"), F.coalesce("other_root", "other")).toDF(
        "node", "other"
    )
