"""Near-duplicate detection with SimHash fingerprints and a range join on their segment popcounts.

Counting the set bits in each segment of a fingerprint maps it to a point on an integer grid.
Flipping one bit moves that point by one step, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. Two points are at most r steps apart
if and only if some cell is within ceil(r / 2) steps of one and floor(r / 2) steps of the other.
This turns the range join into an equi-join on cells, followed by an exact Hamming distance filter.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from filmsieve.graph.components import find_component_roots
from filmsieve.llm.batches import map_column
from filmsieve.llm.columns import (
    document_key,
    join_lookup,
    null_to_empty,
    temp_column_name,
)
from filmsieve.operators.ordered import first_per_group
from filmsieve.operators.skew import size_aware_join
from filmsieve.workspace import materialize

BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_COUNT = 32_768
# A stored fingerprint takes only eight bytes but explodes into dozens of rows.
_POINTS_PER_TASK = 250_000


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64. A bit is set if it is set in more than half of those hashes. A text with fewer words
    forms a single shingle; null text or text without words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(text_bytes, shingle_words)
                for text_bytes in texts.to_pylist()
            ],
            pa.int64(),
        )

    return map_column(
        null_to_empty(text).cast("binary"), lambda: compute_fingerprints, "long"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_close_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Find all pairs ``fingerprint`` < ``other`` within Hamming distance ``max_distance``.

    Fingerprints are deduplicated first, so duplicates add no join cost. A pair may appear more than
    once. ``segment_bits`` trades exploded rows against candidate pairs without changing the pairs
    found: at distance 2, two-bit segments expand a fingerprint to about 49 cells, with a collision
    rate of about 1 in 10^10 for unrelated fingerprints; four-bit segments give 31 cells and about
    1 in 10^6.
    """
    if segment_bits not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segments have 2, 4, 8, 16 or 32 bits, and a distance is not negative"
        )
    distinct_df = materialize(
        fingerprints.select("fingerprint").dropna().distinct(), "distinct"
    )
    parallelism = distinct_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = distinct_df.repartition(
        max(parallelism, distinct_df.count() // _POINTS_PER_TASK), "fingerprint"
    )
    point = _segment_counts(F.col("fingerprint"), segment_bits)
    points = repartitioned_df.withColumns({"cell": point, "moves": F.lit(0)})
    left_df = _expand_to_nearby_cells(
        points, max_distance - max_distance // 2, segment_bits
    ).alias("near")
    right_df = _expand_to_nearby_cells(points, max_distance // 2, segment_bits).alias(
        "far"
    )
    left = F.col("near.fingerprint")
    right = F.col("far.fingerprint")
    # Fingerprints with the same grid point share every cell, so match them only at that point.
    is_redundant = (F.col("near.moves") == F.col("far.moves")) & (
        F.col("near.moves") != 0
    )
    return (
        left_df.join(right_df.hint("merge"), "cell")
        .filter(
            (left < right)
            & ~is_redundant
            & (F.bit_count(left.bitwiseXOR(right)) <= max_distance)
        )
        .select(left, right.alias("other"))
    )


def _segment_counts(fingerprint: Column, segment_bits: int) -> Column:
    """Return the grid point packed into a long, with each segment replaced by its popcount."""
    mask = (1 << segment_bits) - 1

    def pack_popcount(shift: int) -> Column:
        count = F.bit_count(F.shiftrightunsigned(fingerprint, shift).bitwiseAND(mask))
        return F.shiftleft(count.cast("long"), shift)

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(pack_popcount, range(0, BITS, segment_bits))
    )


def _expand_to_nearby_cells(
    points: DataFrame, steps: int, segment_bits: int
) -> DataFrame:
    """Expand each point to every ``cell`` within ``steps``, tracking changed bits in ``moves``."""
    # Direction 0 leaves the cell unchanged; +n and -n increment and decrement the n-th coordinate.
    num_axes = BITS // segment_bits
    directions = F.explode(F.sequence(F.lit(-num_axes), F.lit(num_axes)))
    shift = F.greatest(F.abs("direction") - 1, F.lit(0)) * segment_bits
    count = F.call_function("shiftrightunsigned", "cell", shift).bitwiseAND(
        (1 << segment_bits) - 1
    )
    new_count = count + F.signum("direction").cast("long")
    xor_mask = F.call_function("shiftleft", count.bitwiseXOR(new_count), shift)
    for step in range(steps):
        points = (
            points.withColumn("direction", directions)
            .filter(new_count.between(0, segment_bits))
            .withColumns(
                {name: xor_mask.bitwiseXOR(F.col(name)) for name in ("cell", "moves")}
            )
            .drop("direction")
        )
        points = points.distinct() if step else points
    return points


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is labelled with its smallest id. Null and empty texts have fingerprint zero
    and are matched like any other. Duplicate rows are preserved. A row with a null id can connect
    others but never supplies the label, so a component of only such rows has a null id.
    """
    labelled_df = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return labelled_df.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``near_duplicate_components``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    row's content.
    """
    labelled_df = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    # The lookup holds only keys to drop (false) and keys to keep that have duplicate rows (true).
    keep_flags_df = materialize(
        labelled_df.groupBy("key", (F.col("key") == F.col("first")).alias("value"))
        .count()
        .filter(~F.col("value") | (F.col("count") > 1)),
        "verdicts",
    )
    key = document_key(id_column, text_column)
    keep_column = temp_column_name()
    flagged_df = join_lookup(docs, key, keep_flags_df, keep_column)
    unique_df = flagged_df.filter(F.isnull(keep_column)).drop(keep_column)
    if keep_flags_df.filter("value").isEmpty():
        return unique_df
    duplicates_df = (
        flagged_df.filter(keep_column)
        .drop(keep_column)
        .select(key.alias("key"), F.struct("*").alias("row"))
    )
    deduplicated_df = first_per_group(
        duplicates_df, ["key"], [F.xxhash64(F.to_json("row"))]
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's smallest key as ``first``."""
    key = document_key(id_column, text_column).alias("key")
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(key, fingerprint), "fingerprints")
    edges = find_close_fingerprints(fingerprints, max_distance).toDF("node", "other")
    roots = find_component_roots(edges).toDF("fingerprint", "root")
    with_roots_df = size_aware_join(
        fingerprints, roots, ["fingerprint"], spread_by="key", how="left"
    )
    with_roots_df = with_roots_df.withColumn("root", F.coalesce("root", "fingerprint"))
    components = with_roots_df.groupBy("root").agg(
        F.min("key").alias("first"), F.count("*").alias("rows")
    )
    multi_row_components = materialize(
        components.filter(F.col("rows") > 1).drop("rows"), "components"
    )
    labelled_df = size_aware_join(
        with_roots_df, multi_row_components, ["root"], spread_by="key", how="left"
    )
    return labelled_df.select(
        "key", "fingerprint", F.coalesce("first", "key").alias("first")
    )
