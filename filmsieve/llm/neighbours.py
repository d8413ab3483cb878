"""Approximate maximum inner product search using a permutation index.

Each vector is represented by its ordered nearest pivots and added to the posting list of each of
them (Amato and Savino, "Approximate similarity search in metric spaces using inverted files",
2008). A query reads the posting lists of its own nearest pivots, ranks the vectors by Spearman's
footrule distance, and reranks the top candidates by exact inner product.

Permutations capture direction but not magnitude, so the index is partitioned into segments by
vector norm and then by a hash of the id, which also avoids skew from duplicate vectors. Each task
searches one tile (one segment and one block of queries); neither side is broadcast or collected.
Blocks run in waves, each materialized before the next starts, so a shuffle holds a fixed number of
index replicas regardless of the query count, and losing an executor affects only one wave.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from filmsieve.llm.batches import map_column, lengths_to_offsets
from filmsieve.llm.columns import array_literal, count_at_most, let
from filmsieve.operators.ordered import first_per_group, top_per_group
from filmsieve.workspace import AppendOnlyScratchTable, materialize

_LENGTH_RATIO_PER_BAND = 1.15
_MAX_LOG_SQUARE = 700.0
# A candidate this similar to an existing pivot adds no information to the permutations.
_MAX_PIVOT_COSINE = 0.8
# Permutations cannot rank near-duplicates, so rerank all within this fraction of the max footrule.
_NEAR_DUPLICATE_FOOTRULE = 0.4
_ROWS_PER_PRODUCT = 1024
# Above this many tiles, a task processes several tiles sequentially.
_MAX_TASKS = 100_000

# Takes a segment's rows and a block of queries, and returns the top matches for each query.
TileSearch = Callable[[pa.Table, pa.Table], pa.Table]


class PermutationIndex(NamedTuple):
    """Unit-norm ``pivots``, the ``vectors`` of each segment, and their ``postings`` per pivot.

    Each ``postings`` row holds a ``segment``, a ``pivot``, the ``slots`` (positions in the segment,
    ordered by id) of vectors with that pivot among their ``prefix`` nearest, and its ``ranks``.
    """

    pivots: np.ndarray
    prefix: int
    segments: int
    vectors: DataFrame
    postings: DataFrame


def build_index(
    embeddings: DataFrame,
    pivots: int = 2048,
    prefix: int = 128,
    sample_rows: int = 4096,
    segment_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> PermutationIndex:
    """Build an index of all valid rows. Only pivot selection uses a sample, of ``sample_rows``.

    A row is invalid if its id or vector is null, or the vector is empty, zero, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first. Vectors
    are zero-padded to the largest dimension. Searching an empty index returns no rows.
    """
    if not 1 <= prefix <= pivots <= np.iinfo(np.int16).max:
        raise ValueError("the prefix holds from one to all of at most 32,767 pivots")
    valid_df = materialize(
        _select_valid_vectors(embeddings, id_column, vector_column), "vectors"
    )
    band = _length_band(F.col("vector"))
    # Safe to collect: the range of doubles spans only about 5,000 bands.
    band_stats = sorted(
        valid_df.groupBy(band).agg(F.count("*"), F.max(F.size("vector"))).collect()
    )
    dimensions = max((max_size for _, _, max_size in band_stats), default=1)
    band_offsets = lengths_to_offsets(
        [math.ceil(count / segment_rows) for _, count, _ in band_stats]
    ).tolist()
    vectors = valid_df.withColumn(
        "segment", _assign_segment(band, [row[0] for row in band_stats], band_offsets)
    )

    sample = (
        valid_df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    )
    pivot_vectors = _choose_pivots(
        _to_matrix(sample.sort_by("vec_id")["vector"], dimensions), pivots
    )

    def build_postings(segment: pa.Table) -> pa.Table:
        matrix = _to_matrix(segment.sort_by("vec_id")["vector"], dimensions)
        nearest = _pivot_permutations(matrix, pivot_vectors, prefix).ravel()
        slots, ranks = np.divmod(np.argsort(nearest, kind="stable"), prefix)
        offsets = lengths_to_offsets(np.bincount(nearest, minlength=pivots)).astype(
            np.int32
        )
        return pa.table(
            {
                "segment": pa.repeat(segment["segment"][0], pivots),
                "pivot": np.arange(pivots, dtype=np.int32),
                "slots": pa.ListArray.from_arrays(offsets, slots.astype(np.int32)),
                "ranks": pa.ListArray.from_arrays(offsets, ranks.astype(np.int16)),
            }
        )

    schema = "segment int, pivot int, slots array<int>, ranks array<short>"
    postings = materialize(
        vectors.groupBy("segment").applyInArrow(build_postings, schema), "postings"
    )
    return PermutationIndex(
        pivot_vectors, prefix, max(1, band_offsets[-1]), vectors, postings
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    rerank_fraction: float = 0.05,
    exclude_self: bool = True,
    block_rows: int = 8192,
    blocks_per_wave: int = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors; ties are broken by the
    smaller id. Each segment reranks the ``rerank_fraction`` of its vectors with the lowest footrule
    distance, but at least ``12 * k``; a fraction of 1 makes the search exact. Queries are validated
    and deduplicated as in ``build_index``, and get fewer than ``k`` rows only if the index has no
    more. ``block_rows`` bounds task memory and ``blocks_per_wave`` bounds shuffle size; neither
    affects the result.
    """
    if k < 1 or not 0 < rerank_fraction <= 1:
        raise ValueError(
            "k is at least 1, and the share to rerank lies above 0 and up to 1"
        )
    if block_rows < 1 or blocks_per_wave < 1:
        raise ValueError(
            "a block has at least one query, and a wave at least one block"
        )
    pivots, prefix = index.pivots, index.prefix

    def compute_permutations(vectors: pa.Array) -> pa.Array:
        nearest = _pivot_permutations(
            _to_matrix(vectors, pivots.shape[1]), pivots, prefix
        )
        return pa.array(list(nearest), pa.list_(pa.int16()))

    permutation = map_column(
        F.col("vector"), lambda: compute_permutations, "array<short>"
    )
    valid_df = _select_valid_vectors(queries, id_column, vector_column)
    prepared_df = materialize(
        valid_df.withColumn("permutation", permutation), "queries"
    )
    num_blocks = max(1, math.ceil(prepared_df.count() / block_rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    search_tile = _make_tile_search(
        pivots.shape[1], prefix, k, rerank_fraction, exclude_self
    )
    results_table = AppendOnlyScratchTable(queries.sparkSession, "neighbours")
    for first_block in range(0, num_blocks, blocks_per_wave):
        wave_size = min(blocks_per_wave, num_blocks - first_block)
        wave_df = prepared_df.withColumn("block", block - first_block).filter(
            F.col("block").between(0, wave_size - 1)
        )
        matches_df = _search_tiles(index, wave_df, wave_size, search_tile)
        top_k_df = top_per_group(
            matches_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        results_df = results_table.add(
            top_k_df.select("query_id", "rank", "vec_id", "score")
        )
    return results_df


def _search_tiles(
    index: PermutationIndex,
    wave_df: DataFrame,
    num_blocks: int,
    search_tile: TileSearch,
) -> DataFrame:
    """Search every segment for each query ``block`` in the wave, using one task per tile."""
    num_tasks = min(index.segments * num_blocks, _MAX_TASKS)
    tile = F.col("segment").cast("long") * num_blocks + F.col("block")

    def group_by_tile(df: DataFrame) -> GroupedData:
        tiled_df = df.withColumns(
            {"tile": tile, "task": (tile % num_tasks).cast("int")}
        )
        return tiled_df.repartitionById(num_tasks, "task").groupBy("task", "tile")

    segments_df = index.vectors.unionByName(index.postings, allowMissingColumns=True)
    return (
        group_by_tile(segments_df.withColumn("block", _explode_range(num_blocks)))
        .cogroup(
            group_by_tile(wave_df.withColumn("segment", _explode_range(index.segments)))
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = vectors_df.dropna().filter(
        is_finite & F.exists("vector", lambda value: value != 0)
    )
    return first_per_group(valid_df, ["vec_id"], ["vector"])


def _length_band(vector: Column) -> Column:
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, value: acc + value * value
    )
    clamped_log = F.least(
        F.greatest(F.log(squared_norm), F.lit(-_MAX_LOG_SQUARE)), F.lit(_MAX_LOG_SQUARE)
    )
    return F.rint(clamped_log / 2 / math.log(_LENGTH_RATIO_PER_BAND)).cast("long")


def _assign_segment(band: Column, bands: list[int], band_offsets: list[int]) -> Column:
    """Hash each row to one of its band's segments.

    ``band_offsets`` holds the first segment of each band, followed by the total segment count.
    """
    offsets_array = array_literal(band_offsets, "array<int>")

    def hash_to_segment(band_position: Column) -> Column:
        start = F.get(offsets_array, band_position - 1)
        end = F.get(offsets_array, band_position)
        return (start + F.pmod(F.xxhash64("vec_id"), end - start)).cast("int")

    return let(count_at_most(bands, band), hash_to_segment)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dimensions``."""
    fixed_size = pc.list_slice(vectors, 0, dimensions, return_fixed_size_list=True)
    return pc.list_flatten(fixed_size).fill_null(0.0).to_numpy().reshape(-1, dimensions)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    tiny = np.finfo(float).tiny
    scaled = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


def _choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, filling any remainder with random directions."""
    pivots = _normalize_rows(
        np.random.default_rng(0).normal(size=(num_pivots, sample.shape[1]))
    )
    directions = _normalize_rows(sample)
    max_cosine = np.full(len(sample), -1.0)
    for i in range(min(num_pivots, len(sample))):
        if max_cosine.min() > _MAX_PIVOT_COSINE:
            break
        pivots[i] = directions[max_cosine.argmin()]
        max_cosine = np.maximum(max_cosine, np.einsum("ij,j->i", directions, pivots[i]))
    return pivots


def _pivot_permutations(
    matrix: np.ndarray, pivots: np.ndarray, prefix: int
) -> np.ndarray:
    """Return the indices of each row's ``prefix`` nearest pivots, nearest first."""
    result = np.empty((len(matrix), prefix), np.int16)
    for start in range(0, len(matrix), _ROWS_PER_PRODUCT):
        batch = slice(start, start + _ROWS_PER_PRODUCT)
        distances = -_normalize_rows(matrix[batch]) @ pivots.T
        nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        result[batch] = np.take_along_axis(nearest, order, axis=1)
    return result


def footrule_distances(
    permutation: list[int],
    slots: list[np.ndarray],
    ranks: list[np.ndarray],
    num_vectors: int,
) -> np.ndarray:
    """Compute a permutation's footrule distance to each vector from its pivots' posting lists.

    A pivot outside a prefix of length n has rank n. Disjoint prefixes are at distance n * (n + 1),
    and each shared pivot reduces that by 2 * (n - r), where r is the larger of its two ranks.
    """
    prefix = len(permutation)
    postings = [slots[pivot] for pivot in permutation]
    query_ranks = np.repeat(np.arange(prefix, dtype=np.int16), list(map(len, postings)))
    max_ranks = np.maximum(
        query_ranks, np.concatenate([ranks[pivot] for pivot in permutation])
    )
    similarity = np.zeros(num_vectors, np.int32)
    np.add.at(
        similarity, np.concatenate(postings), (prefix - max_ranks).astype(np.int32)
    )
    return prefix * (prefix + 1) - 2 * similarity


def _make_tile_search(
    dimensions: int, prefix: int, k: int, rerank_fraction: float, exclude_self: bool
) -> TileSearch:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_tile(segment: pa.Table, block: pa.Table) -> pa.Table:
        if not len(segment) or not len(block):
            return schema.empty_table()
        vectors = segment.select(["vec_id", "vector"]).drop_null().sort_by("vec_id")
        ids = vectors["vec_id"].to_numpy()
        matrix = _to_matrix(vectors["vector"], dimensions)
        postings = (
            segment.select(["pivot", "slots", "ranks"]).drop_null().sort_by("pivot")
        )
        slots = [row.values.to_numpy().astype(np.intp) for row in postings["slots"]]
        ranks = [row.values.to_numpy() for row in postings["ranks"]]
        cutoff_index = min(
            len(ids) - 1, max(12 * k, math.ceil(rerank_fraction * len(ids)))
        )
        query_arrays = block["vec_id"].to_numpy(), _to_matrix(
            block["vector"], dimensions
        )
        matches = []
        for query_id, query, permutation in zip(
            *query_arrays, block["permutation"], strict=True
        ):
            distances = footrule_distances(
                permutation.values.to_numpy().tolist(), slots, ranks, len(ids)
            )
            near_duplicate_cutoff = _NEAR_DUPLICATE_FOOTRULE * prefix * (prefix + 1)
            cutoff = max(
                np.partition(distances, cutoff_index)[cutoff_index],
                near_duplicate_cutoff,
            )
            candidates = np.flatnonzero(distances <= cutoff)
            if exclude_self:
                candidates = candidates[ids[candidates] != query_id]
            # Unlike a BLAS product, this rounds identical rows the same way regardless of position.
            scores = (matrix[candidates] * query).sum(axis=1)
            top_k = np.argsort(-scores, kind="stable")[:k]
            matches.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
        return pa.table(
            list(map(np.concatenate, zip(*matches, strict=True))), schema=schema
        )

    return search_tile
