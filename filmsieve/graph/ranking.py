"""PageRank with a guaranteed error bound."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmsieve.operators.skew import repeated_join
from filmsieve.workspace import IterationCheckpoint

_STEPS_PER_CHECKPOINT = 4
_HUB_STRENGTH = 100

Step = Callable[[DataFrame], DataFrame]


def page_rank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each non-isolated node's weighted PageRank as ``rank``, normalized to mean 1.

    An edge's weight is the total weight of the groups its endpoints share. Iteration stops once the
    residual guarantees that every rank is within the relative ``tolerance``.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    checkpoint = IterationCheckpoint("ranks")
    strength = F.sum(F.col("weight") * (F.col("size") - 1)).alias("strength")
    node_strengths = (
        memberships.groupBy("node").agg(strength).filter(F.col("strength") > 0)
    )
    initial_state = {
        "rank": F.lit(1.0),
        "earlier": F.lit(None).cast("double"),
        "overshoot": F.lit(2.0),
    }
    ranks = checkpoint.advance(node_strengths.withColumns(initial_state))
    step = _make_rank_step(damping)
    with repeated_join(memberships, ranks, "node", "group") as join_memberships:
        while True:
            for _ in range(_STEPS_PER_CHECKPOINT):
                ranks = step(join_memberships(ranks))
            ranks = checkpoint.advance(ranks)
            if _rank_error_bound(ranks, damping) <= tolerance:
                return ranks.select("node", F.col("received").alias("rank"))


def _make_rank_step(damping: float) -> Step:
    """Build a step that propagates rank via groups into ``received`` and extrapolates ``rank``.

    Edges are symmetric, so the iteration matrix has real eigenvalues, and Chebyshev acceleration
    converges in under a third of the usual number of iterations.
    """
    rank = F.col("rank")
    prev_rank = F.col("earlier")
    received = F.col("received")
    share = rank / F.col("strength")
    inflow = F.col("weight") * (F.sum(share).over(Window.partitionBy("group")) - share)
    aggregates = [
        *[
            F.max(name).alias(name)
            for name in ("strength", "rank", "earlier", "overshoot")
        ],
        (1 - damping + damping * F.sum("inflow")).alias("received"),
    ]
    next_state = {
        "rank": F.coalesce(
            prev_rank + F.col("overshoot") * (received - prev_rank), received
        ),
        "earlier": rank,
        "overshoot": 1 / (1 - F.col("overshoot") * damping**2 / 4),
    }

    def step(members: DataFrame) -> DataFrame:
        per_node = members.withColumn("inflow", inflow).groupBy("node").agg(*aggregates)
        return per_node.withColumns(next_state)

    return step


def _rank_error_bound(ranks: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of ``received``.

    A uniform residual of 1 accumulates to rank / (1 - damping), and a residual equal to node
    strength to strength / (1 - damping). Scaling by a combination of the two suits both hubs and
    ordinary nodes.
    """
    hub_factor = F.col("strength") / _HUB_STRENGTH
    residual = F.max(F.abs(F.col("received") - F.col("earlier")) / (1 + hub_factor))
    amplification = F.max(1 + hub_factor / F.greatest("received", F.lit(1 - damping)))
    return ranks.agg(residual * amplification / (1 - damping)).first()[0] or 0.0
