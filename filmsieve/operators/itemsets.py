"""Frequent itemset mining over distinct, weighted baskets instead of individual rows."""

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmsieve.functions.lists import entries_after, append_total_marker
from filmsieve.workspace import materialize

# Maximum number of candidate itemsets that one basket may generate between pruning steps.
_MAX_EXPANSION_PER_PASS = 512


def _items_per_pass(max_items: int) -> int:
    """Return how many items a pass can add within ``_MAX_EXPANSION_PER_PASS`` (at least one)."""
    depth, num_candidates = 1, max_items
    while (
        depth < max_items
        and num_candidates + comb(max_items, depth + 1) <= _MAX_EXPANSION_PER_PASS
    ):
        depth += 1
        num_candidates += comb(max_items, depth)
    return depth


def _extend_itemsets(itemsets_df: DataFrame, may_stop: bool) -> DataFrame:
    """Extend ``items`` by each entry of ``rest``. With ``may_stop``, also emit it as final."""
    next_items = append_total_marker(F.col("rest")) if may_stop else F.col("rest")
    extended_items = F.when(F.isnotnull("item"), F.array_append("items", F.col("item")))
    return (
        itemsets_df.select("*", F.posexplode(next_items).alias("position", "item"))
        .withColumn("items", F.coalesce(extended_items, "items"))
        .withColumn("rest", entries_after("rest", "position"))
        .drop("position", "item")
    )


def find_frequent_itemsets(baskets_df: DataFrame, min_count: int) -> DataFrame:
    """Return every non-empty itemset whose support (total ``count``) is at least ``min_count``.

    ``baskets_df`` has sorted, distinct ``items``, their ``count`` and any other numeric columns.
    The result has the same columns, summed over the baskets that contain each itemset.

    Itemsets are extended only with later items, and infrequent ones are pruned between passes, to
    avoid enumerating every subset of a long basket. Short baskets need only a single pass.
    """
    sums = [F.sum(name).alias(name) for name in baskets_df.columns if name != "items"]
    candidates_df = baskets_df.withColumns(
        {"rest": F.col("items"), "items": F.slice("items", 1, 0)}
    )
    result_df = baskets_df.limit(0)
    while max_remaining := candidates_df.agg(F.max(F.size("rest"))).first()[0]:
        depth = _items_per_pass(max_remaining)
        for step in range(depth):
            candidates_df = _extend_itemsets(candidates_df, may_stop=step > 0)
        support_df = candidates_df.groupBy("items").agg(*sums)
        frequent_df = materialize(
            support_df.filter(F.col("count") >= min_count), "frequent-sets"
        )
        result_df = result_df.unionByName(frequent_df)
        if depth == max_remaining:
            break
        extendable_df = (
            candidates_df.filter(F.size("rest") > 0).groupBy("items", "rest").agg(*sums)
        )
        candidates_df = materialize(
            extendable_df.join(frequent_df, "items", "left_semi"), "growing-sets"
        )
    return result_df
