"""Size-balanced sharding using histogram sort (Kalé and Krishnan, 1993).

Rows are ordered by a hash key. Each pass counts the exact bytes below a set of probe keys across
all partitions, and narrows the interval around every splitter that still misses its target. Only
these counts are collected to the driver. The rows are then shuffled once.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmsieve.llm.columns import (
    array_literal,
    count_at_most,
    null_to_empty,
    temp_column_name,
)
from filmsieve.workspace import materialize

# A key's high bits hash the text and its low bits hash the id, so duplicate texts sort together.
_TEXT_BITS = 40
_ID_BITS = 22
_PROBES_PER_PASS = 16_384


class Boundary(NamedTuple):
    """A sort key with the exact cumulative byte and row counts below it."""

    key: int
    size: int
    rows: int


Interval = tuple[Boundary, Boundary]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    row_overhead: int = 16,
    task_bytes: int = 256 * 1024 * 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and consecutive 0-based ``slot`` within that shard.

    The size is the text's UTF-8 byte length (zero for null) plus ``row_overhead``. Every shard is
    within ``tolerance`` of the mean shard size, or within the size of the largest row if that is
    greater, so a shard may be empty when rows are few or very large. Duplicate texts get adjacent
    slots and are split across shards only if their total size exceeds that margin. Rows with the
    same id and text always stay together; a null id is treated like any other. A shard larger than
    ``task_bytes`` is sorted by multiple tasks. The result is independent of input partitioning.
    """
    if num_shards < 1 or row_overhead < 1 or tolerance < 0:
        raise ValueError(
            "shards and row_overhead are at least 1, and tolerance is not negative"
        )
    size = F.octet_length(null_to_empty(text_column)).cast("long") + row_overhead
    key = _sort_key(id_column, text_column)
    sizes_df = materialize(
        docs.select(key.alias("key"), size.alias("size")), "row-sizes"
    )
    total_bytes, row_count, max_row_size = sizes_df.agg(
        F.sum("size"), F.count("*"), F.max("size")
    ).first()
    tasks_per_shard = max(1, math.ceil((total_bytes or 0) / num_shards / task_bytes))
    num_tasks = num_shards * tasks_per_shard
    full_range = Boundary(0, 0, 0), Boundary(
        1 << (_TEXT_BITS + _ID_BITS), total_bytes or 0, row_count
    )
    margin = tolerance * (total_bytes or 0) / num_shards
    starts = [
        full_range[0],
        *_find_range_boundaries(
            sizes_df, full_range, num_tasks, margin / 2, max_row_size or 0
        ),
    ]

    sort_column = temp_column_name()
    task_column = temp_column_name()
    slot_offsets = [
        start.rows - starts[i - i % tasks_per_shard].rows
        for i, start in enumerate(starts)
    ]
    row_index = (
        F.row_number().over(Window.partitionBy(task_column).orderBy(sort_column)) - 1
    )
    shuffle_columns = {
        "size": size,
        sort_column: F.struct(key, F.col(id_column), F.xxhash64(text_column)),
        task_column: count_at_most([start.key for start in starts[1:]], key),
    }
    output_columns = {
        "shard": F.floor(F.col(task_column) / tasks_per_shard).cast("int"),
        "slot": array_literal(slot_offsets, "array<long>")[F.col(task_column)]
        + row_index,
    }
    repartitioned_df = docs.withColumns(shuffle_columns).repartitionById(
        num_tasks, task_column
    )
    return repartitioned_df.withColumns(output_columns).drop(sort_column, task_column)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard, sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key(id_column: str, text_column: str) -> Column:
    text_hash = F.shiftrightunsigned(F.xxhash64(text_column), 64 - _TEXT_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64(id_column), 64 - _ID_BITS)
    return F.shiftleft(text_hash, _ID_BITS).bitwiseOR(id_hash)


def _find_range_boundaries(
    sizes_df: DataFrame,
    full_range: Interval,
    num_ranges: int,
    max_error: float,
    max_row_size: int,
) -> list[Boundary]:
    """Find boundaries that split the keys into ``num_ranges`` ranges of nearly equal byte size."""
    targets = [full_range[1].size * i / num_ranges for i in range(1, num_ranges)]
    intervals = dict.fromkeys(targets, full_range)
    interval_bits = _TEXT_BITS + _ID_BITS

    def get_nearest_boundary(target: float) -> Boundary:
        return min(intervals[target], key=lambda boundary: abs(boundary.size - target))

    def needs_refinement(target: float) -> bool:
        low, high = intervals[target]
        is_small_duplicate_group = (
            interval_bits <= _ID_BITS and high.size - low.size <= max_row_size
        )
        can_split = (
            interval_bits > 0
            and high.rows - low.rows > 1
            and not is_small_duplicate_group
        )
        return can_split and abs(get_nearest_boundary(target).size - target) > max_error

    while pending_targets := list(filter(needs_refinement, intervals)):
        lower_bounds = {intervals[target][0] for target in pending_targets}
        probe_bits = max(1, (_PROBES_PER_PASS // len(lower_bounds)).bit_length() - 1)
        # Try all split points between distinct texts before splitting a group of duplicates.
        bucket_bits = max(
            interval_bits - probe_bits, _ID_BITS if interval_bits > _ID_BITS else 0
        )
        histogram = _build_histogram(sizes_df, lower_bounds, interval_bits, bucket_bits)
        for target in pending_targets:
            buckets = histogram[intervals[target][0]]
            intervals[target] = buckets[
                bisect_left(buckets, target, key=lambda bucket: bucket[1].size)
            ]
        interval_bits = bucket_bits
    return sorted(map(get_nearest_boundary, targets))


def _build_histogram(
    sizes_df: DataFrame,
    lower_bounds: Collection[Boundary],
    interval_bits: int,
    bucket_bits: int,
) -> dict[Boundary, list[Interval]]:
    """Return the non-empty buckets of the interval starting at each of ``lower_bounds``.

    Each interval spans 2^interval_bits keys, and each bucket spans 2^bucket_bits keys.
    """
    bounds_by_prefix = {low.key >> interval_bits: low for low in lower_bounds}
    bucket_stats_df = (
        sizes_df.filter(F.shiftright("key", interval_bits).isin(*bounds_by_prefix))
        .groupBy(F.shiftright("key", bucket_bits))
        .agg(F.sum("size"), F.count("*"))
    )
    histogram = defaultdict(list)
    for bucket, size, row_count in sorted(bucket_stats_df.collect()):
        low = bounds_by_prefix[bucket >> (interval_bits - bucket_bits)]
        previous = histogram[low][-1][1] if histogram[low] else low
        end = Boundary(
            (bucket + 1) << bucket_bits, previous.size + size, previous.rows + row_count
        )
        histogram[low].append((previous._replace(key=bucket << bucket_bits), end))
    return histogram
