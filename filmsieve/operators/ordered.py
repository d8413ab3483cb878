"""Order-dependent operators for groups of any size: top-k rows, running sums and lagged values."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName, as_column
from filmsieve.operators import skew
from filmsieve.session import shuffle_partitions
from filmsieve.workspace import materialize

NamedValues = Mapping[str, ColumnOrName]

_ROW_NUMBER = "_place"
_SLICE = "_slice"
_GROUP = "_group"


def _place(keys: Sequence[str], order: Sequence[ColumnOrName]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def top_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark applies the limit before and after the shuffle (for ``k`` up to 1,000), so each input
    partition shuffles at most ``k`` rows per group, regardless of group size.
    """
    return frame.withColumn(rank_column, _place(keys, order)).filter(
        F.col(rank_column) <= k
    )


def first_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, limiting before the shuffle like ``top_per_group``."""
    return top_per_group(frame, keys, order, 1, _ROW_NUMBER).drop(_ROW_NUMBER)


def drop_first_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``first_per_group`` drops, including exact duplicates of the first row.

    Hot keys are salted by input partition, which also spreads identical rows. Each salt bucket
    emits all but its first row, and only those first rows are then compared in a single task.
    """
    if hot is None:
        hot = skew.hot_keys(frame, keys)
    salted = skew.with_salt(frame, keys, hot, F.spark_partition_id())
    ranked = salted.withColumn(_ROW_NUMBER, _place([*keys, skew.SALT], order))
    is_first_in_bucket = F.col(_ROW_NUMBER) == 1
    merged_salt = F.when(is_first_in_bucket, -1).otherwise(F.col(skew.SALT))
    return (
        ranked.filter(~is_first_in_bucket | (F.col(skew.SALT_COUNT) > 1))
        .withColumn(skew.SALT, merged_salt)
        .withColumn(
            _ROW_NUMBER, F.greatest(_ROW_NUMBER, _place([*keys, skew.SALT], order))
        )
        .filter(F.col(_ROW_NUMBER) > 1)
        .drop(_ROW_NUMBER, skew.SALT, skew.SALT_COUNT)
    )


def add_global_row_number(
    frame: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based global row number by ``order``, using a single parallel sort.

    Rows are numbered within each sorted range partition, then shifted by a per-partition offset.
    """
    positions = {
        _SLICE: F.spark_partition_id(),
        _ROW_NUMBER: F.monotonically_increasing_id(),
    }
    ordered = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    sliced = materialize(ordered.withColumns(positions), "slices")
    slice_stats = sorted(
        sliced.groupBy(_SLICE).agg(F.min(_ROW_NUMBER), F.count("*")).collect()
    )
    offsets = np.zeros(slice_stats[-1][0] + 1 if slice_stats else 1, np.int64)
    start = 1
    for slice_id, min_row_id, row_count in slice_stats:
        offsets[slice_id] = start - min_row_id
        start += row_count
    numbered = sliced.withColumn(
        name, F.col(_ROW_NUMBER) + F.get(F.lit(offsets), _SLICE)
    )
    return numbered.drop(_SLICE, _ROW_NUMBER)


def apply_partitioned_window(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    running: NamedValues | None = None,
    overall: NamedValues | None = None,
    previous: NamedValues | None = None,
    slice_by: Column | None = None,
) -> DataFrame:
    """Apply window functions to groups that may be too large for a single task.

    ``order`` is ascending (negate a number to reverse it) and must be unique within a group.
    Without ``keys`` the whole DataFrame is one group. Each mapping is keyed by output column name:

    * ``running``: the cumulative sum of a non-null value, including the current row;
    * ``overall``: the sum of a non-null value over the whole group;
    * ``previous``: the value from the group's preceding row, or null for the first row.

    Rows are split into slices (contiguous ranges of the sort order) and the windows run per slice.
    Carry values from the group's other slices are then joined in. Slices are balanced by sampling,
    unless ``slice_by`` gives a non-null number that is non-decreasing in the sort order.
    """
    running = running or {}
    overall = overall or {}
    previous = previous or {}
    use_sampling = slice_by is None
    sliced = (
        _range_partition_evenly(frame, [*keys, *order])
        if use_sampling
        else frame.withColumn(_SLICE, slice_by)
    )
    # Wrap the keys in a struct to make the join null-safe.
    sliced = sliced.withColumn(_GROUP, F.struct(F.lit(0), *keys))
    carries = _compute_carries(sliced, order, running, overall, previous)
    if use_sampling:
        # Only the first and last group of a range partition can cross its boundaries, so there are
        # at most two carry rows per shuffle partition, regardless of data size.
        carries = F.broadcast(carries)
        sliced = sliced.repartitionById(shuffle_partitions(frame.sparkSession), _SLICE)

    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {}
    for sums, window in ((running, running_window), (overall, full_window)):
        for name, value in sums.items():
            new_columns[name] = F.sum(value).over(window) + F.coalesce(
                _carry_column_name(name), F.lit(0)
            )
    for name, value in previous.items():
        is_first_in_slice = F.row_number().over(slice_window) == 1
        lagged = F.lag(value).over(slice_window)
        new_columns[name] = F.when(
            is_first_in_slice, F.col(_carry_column_name(name))
        ).otherwise(lagged)

    return (
        sliced.join(carries, [_SLICE, _GROUP], "left")
        .withColumns(new_columns)
        .select(*map(as_column, frame.columns), *new_columns)
    )


def _range_partition_evenly(
    frame: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep them stable across reads.
    partitioned = frame.repartitionByRange(*order).withColumn(
        _SLICE, F.spark_partition_id()
    )
    return materialize(partitioned, "slices")


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _compute_carries(
    sliced: DataFrame,
    order: Sequence[ColumnOrName],
    running: NamedValues,
    overall: NamedValues,
    previous: NamedValues,
) -> DataFrame:
    """Compute the sums and lags that each slice of a multi-slice group needs from the others."""
    sort_key = F.struct(*order)
    partial_aggregates = sliced.groupBy(_SLICE, _GROUP).agg(
        *[F.sum(value).alias(name) for name, value in {**running, **overall}.items()],
        *[F.max_by(value, sort_key).alias(name) for name, value in previous.items()],
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carries = partial_aggregates.select(
        _SLICE,
        _GROUP,
        F.count("*").over(full_window).alias("_pieces"),
        *[
            F.sum(name).over(preceding_window).alias(_carry_column_name(name))
            for name in running
        ],
        *[
            (F.sum(name).over(full_window) - F.col(name)).alias(
                _carry_column_name(name)
            )
            for name in overall
        ],
        *[
            F.lag(name).over(group_window).alias(_carry_column_name(name))
            for name in previous
        ],
    )
    return carries.filter(F.col("_pieces") > 1).drop("_pieces")
