"""Exact ranks and medians from value counts, without shuffling a group's rows to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmsieve.operators.ordered import NamedValues, apply_partitioned_window


def add_cumulative_counts(
    counts_df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    few_values: bool = False,
    totals: NamedValues | None = None,
) -> DataFrame:
    """Add cumulative counts, given one ``count`` per group and non-null numeric ``value_col``.

    ``below`` counts the group's rows with a smaller value, ``at_most`` also includes equal values,
    and ``group_size`` counts all rows. ``totals`` specifies additional values to sum per group.

    Each group's values are distributed across tasks unless ``few_values`` is set, which suits
    low-cardinality columns such as a rating scale.
    """
    group_totals = {"group_size": "count", **(totals or {})}
    if few_values:
        window = Window.partitionBy(*keys)
        sums = {
            name: F.sum(column).over(window) for name, column in group_totals.items()
        }
        cumulative_df = counts_df.withColumns(
            {"at_most": F.sum("count").over(window.orderBy(value_col)), **sums}
        )
    else:
        # Square roots split the 32-bit integers into under 100,000 buckets of under 100,000 values.
        bucket = F.floor(
            F.signum(value_col) * F.sqrt(F.abs(F.col(value_col).cast("double")))
        )
        cumulative_df = apply_partitioned_window(
            counts_df,
            keys,
            [value_col],
            running={"at_most": "count"},
            overall=group_totals,
            slice_by=bucket,
        )
    return cumulative_df.withColumn("below", F.col("at_most") - F.col("count"))


def value_distribution(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), few_values: bool = False
) -> DataFrame:
    """Count rows per group and distinct non-null value, then apply ``add_cumulative_counts``."""
    counts_df = df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    return add_cumulative_counts(counts_df, value_col, keys, few_values)


def compare_to_median() -> Column:
    """Return -1, 0 or 1 for a distribution row below, at or above the lower median."""
    size = F.col("group_size")
    return (
        F.when(F.col("at_most") * 2 < size, -1)
        .when(F.col("below") * 2 >= size, 1)
        .otherwise(0)
    )


def cumulative_fraction() -> Column:
    """Return the fraction of the group at or below a distribution row's value (empirical CDF)."""
    return F.col("at_most") / F.col("group_size")


def lower_median(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), accuracy: int | None = None
) -> DataFrame:
    """Return each group's ``median``: the value at rank ceil(n / 2), without interpolation.

    With ``accuracy``, a single-pass sketch approximates it to within n / accuracy ranks.
    Groups with no non-null values are omitted.
    """
    if accuracy is not None:
        approx_median = F.percentile_approx(value_col, 0.5, accuracy).alias("median")
        return df.groupBy(*keys).agg(approx_median).filter(F.col("median").isNotNull())
    distribution_df = value_distribution(df, value_col, keys)
    return distribution_df.filter(compare_to_median() == 0).select(
        *keys, F.col(value_col).alias("median")
    )
