"""Assemble CSV lines into records, regardless of how Spark splits the files into blocks.

A block may start inside a quoted field, so its task tracks both possible initial states. They
converge at the first line with unambiguous quoting, after which the task emits complete records.
The few fragments before that, and any unterminated one at the end, are resolved later from one
summary per block.

A quote state has two bits: whether a position is inside quotes given that its block started
outside quotes (bit 0), and given that it started inside quotes (bit 1).
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmsieve.operators.skew import size_aware_join
from filmsieve.sources.csv_syntax import ENDS_IN_OPEN_QUOTES
from filmsieve.sources.listing import file_name
from filmsieve.workspace import materialize

_OUTSIDE, _FLIPPED, _AS_AT_START, _INSIDE = range(4)

POSITION_COLUMNS = ("file", "block", "position", "before", "after")
_FRAGMENT_SCHEMA = "file_name string, file long, block long, position long, before long, after long, text string"
_FRAGMENTS_PER_BATCH = 5000


def with_line_locations(text_files: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text scan, each with its file and block offset."""
    return text_files.select(
        file_name().alias("file_name"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.make_valid_utf8("value").alias("text"),
    )


def build_fragments(lines: DataFrame) -> DataFrame:
    """Skip each file's header and concatenate lines known to belong to the same record.

    ``lines`` must be ``with_line_locations`` output taken directly from the scan. Each fragment
    carries the quote states ``before`` and ``after`` its ``text``.
    """
    line = F.col("text")
    from_outside = line.rlike(ENDS_IN_OPEN_QUOTES).cast("int")
    from_inside = F.concat(F.lit('"'), line).rlike(ENDS_IN_OPEN_QUOTES).cast("int")
    transition = F.when(line.contains('"'), from_outside + 2 * from_inside).otherwise(
        _AS_AT_START
    )
    next_state = [
        [
            (change >> state % 2 & 1) + 2 * (change >> state // 2 & 1)
            for change in range(4)
        ]
        for state in range(4)
    ]

    def iter_fragments(block: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        is_first_block = block[-1] == 0
        start_state = state = _OUTSIDE if is_first_block else _AS_AT_START
        buffer = []
        for position, (_, _, _, text, change) in enumerate(
            islice(rows, is_first_block, None)
        ):
            buffer.append(text)
            state = next_state[state][change]
            if state != _INSIDE:
                yield *block, position, start_state, state, "\n".join(buffer)
                start_state, buffer = state, []
        if buffer:
            yield *block, position, start_state, state, "\n".join(buffer)

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        blocks = groupby(rows, itemgetter(0, 1, 2))
        fragments = (
            frag for block, group in blocks for frag in iter_fragments(block, group)
        )
        while chunk := list(islice(fragments, _FRAGMENTS_PER_BATCH)):
            columns = list(map(list, zip(*chunk, strict=True)))
            yield pa.record_batch(columns, ["file_name", *POSITION_COLUMNS, "text"])

    return lines.withColumn("effect", transition).mapInArrow(
        concat_lines, _FRAGMENT_SCHEMA
    )


def is_complete_record() -> Column:
    """Return whether a fragment is a complete record regardless of its block's initial state."""
    return (F.col("before") == _OUTSIDE) & (F.col("after") == _OUTSIDE)


def assemble_records(fragments: DataFrame) -> DataFrame:
    """Assemble unresolved fragments into records, returning their ``file_name`` and ``text``."""
    keys = ["file", "block"]
    resolved = size_aware_join(
        fragments,
        materialize(_resolve_block_quote_states(fragments), "blocks"),
        keys,
        "position",
    )
    starts_inside, ends_inside = (
        F.getbit(c, "began_inside") == 1 for c in ("before", "after")
    )
    complete = resolved.filter(~starts_inside & ~ends_inside).select(
        "file_name", "text"
    )

    partial = resolved.filter(starts_inside | ends_inside).withColumn(
        "opens", (~starts_inside).cast("int")
    )
    offset = F.sum("opens").over(Window.partitionBy("file").orderBy("block")) - F.col(
        "opens"
    )
    counts = partial.groupBy(*keys).agg(F.sum("opens").alias("opens"))
    offsets = materialize(counts.select(*keys, offset.alias("earlier")), "blocks")
    record_id = F.col("earlier") + F.sum("opens").over(
        Window.partitionBy(*keys).orderBy("position")
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "position", "text"))
    )
    assembled = (
        size_aware_join(partial, offsets, keys, "position")
        .withColumn("record", record_id)
        .groupBy("file_name", "file", "record")
        .agg(F.array_join(sorted_fragments["text"], "\n").alias("text"))
    )
    return complete.union(assembled.select("file_name", "text"))


def _resolve_block_quote_states(fragments: DataFrame) -> DataFrame:
    """Derive each block's ``began_inside`` from the last known quote state and the flips since."""
    end_states = fragments.groupBy("file", "block").agg(
        F.max_by("after", "position").alias("end")
    )
    preceding = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flip_counts = end_states.withColumn(
        "flips", F.count_if(F.col("end") == _FLIPPED).over(preceding)
    )
    known_state = F.when(
        F.col("end").isin(_OUTSIDE, _INSIDE), F.col("end") + F.col("flips")
    )
    last_known_state = F.coalesce(
        F.last(known_state, ignorenulls=True).over(preceding), F.lit(0)
    )
    began_inside = ((last_known_state + F.col("flips")) % 2).cast("int")
    return flip_counts.select("file", "block", began_inside.alias("began_inside"))
