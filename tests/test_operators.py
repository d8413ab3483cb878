"""Test that operators that split skewed groups match their single-task equivalents."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from filmsieve.operators import distributions, itemsets, ordered, skew
from tests.builders import make_df
from tests.compare import assert_rows


@pytest.fixture
def lopsided(spark):
    """Build a skewed DataFrame with about half its rows on one hot key, plus some null keys."""
    rng = random.Random(3)
    keys = rng.choices(["hot", None, *"abcdefgh"], [50, 18, *[4] * 8], k=600)
    rows = [
        (key, step, rng.randint(-50, 50), rng.choice([None, "x", "y"]))
        for step, key in enumerate(keys)
    ]
    return make_df(spark, rows, "key string, step int, amount int, note string")


def largest_task_share(df):
    partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
    return max(size for _, size in partition_sizes) / sum(
        size for _, size in partition_sizes
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("sampled", [True, False])
def test_partitioned_window_matches_native_window(lopsided, as_if_large, keys, sampled):
    windowed_df = ordered.apply_partitioned_window(
        lopsided,
        keys,
        ["step"],
        running={"so_far": "amount"},
        overall={"total": "amount"},
        previous={"before": "note"},
        slice_by=None if sampled else F.floor(F.col("step") / 70),
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("step")
    expected_df = lopsided.select(
        "*",
        F.sum("amount").over(ordered_window),
        F.sum("amount").over(group_window),
        F.lag("note").over(ordered_window),
    )
    assert_rows(windowed_df, expected_df.collect())


def test_partitioned_window_distributes_hot_key_across_tasks(lopsided, as_if_large):
    hot_key_df = lopsided.filter("key = 'hot'")
    windowed_df = ordered.apply_partitioned_window(
        hot_key_df, ["key"], ["step"], running={"number": F.lit(1)}
    )
    assert largest_task_share(windowed_df.filter("number > 0")) < 0.5


def test_global_row_number_has_no_gaps_across_partitions(lopsided, as_if_large):
    order_by = [F.desc("amount"), "step"]
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(lopsided.orderBy(*order_by).collect(), 1)
    ]
    assert_rows(ordered.add_global_row_number(lopsided, order_by, "place"), expected)


def test_drop_first_per_group_removes_only_one_copy_of_duplicate_rows(
    lopsided, as_if_large
):
    df = lopsided.select("key", "note")
    first_rows_df = ordered.first_per_group(df, ["key"], ["note"])
    assert_rows(
        ordered.drop_first_per_group(df, ["key"], ["note"]),
        df.exceptAll(first_rows_df).collect(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_native_join(spark, lopsided, as_if_large, how):
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, found int"
    )
    joined_df = skew.skew_join(lopsided, lookup_df, ["key"], "step", how)
    assert_rows(joined_df, lopsided.join(lookup_df, "key", how).collect())
    assert largest_task_share(joined_df.filter("key = 'hot'")) < 0.6


def test_skew_join_rejects_unsupported_join_type_and_mismatched_key_types(
    spark, lopsided
):
    with pytest.raises(ValueError, match="inner or left"):
        skew.skew_join(lopsided, lopsided, ["key"], "step", "full")
    with pytest.raises(ValueError, match="same types"):
        skew.skew_join(lopsided, make_df(spark, [], "step long"), ["step"], "key")


def test_fits_broadcast_measures_strings_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    assert skew.fits_broadcast(make_df(spark, [("short",), (None,)], "name string"))
    assert not skew.fits_broadcast(make_df(spark, [("雪" * 40,)], "name string"))


def test_lower_median_handles_negative_values_and_null_keys(lopsided):
    expected_median = F.expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY amount))")
    medians_df = distributions.lower_median(lopsided, "amount", ["key"])
    assert_rows(medians_df, lopsided.groupBy("key").agg(expected_median).collect())


def test_frequent_itemsets_do_not_enumerate_subsets_of_large_basket(spark):
    rng = random.Random(4)
    baskets = [
        (sorted(rng.sample(range(9), rng.randint(1, 8))), rng.randint(1, 3))
        for _ in range(40)
    ]
    support_counts = Counter()
    for items, count in [*baskets, (range(9), 1)]:
        for size in range(1, 10):
            support_counts.update(dict.fromkeys(combinations(items, size), count))
    baskets_df = make_df(
        spark, [*baskets, (list(range(60)), 1)], "items array<int>, count long"
    )
    expected = [
        (list(items), count) for items, count in support_counts.items() if count >= 5
    ]
    assert_rows(itemsets.find_frequent_itemsets(baskets_df, 5), expected)
