"""Tag subset hashing, candidate selection and similarity scoring within a block of profiles.

A block has one row per ``profile``, with its ``size``, its shared ``tags`` (rarest first), their
``counts``, and ``anchors``: a flag per tag that is true if this block handles the subsets in which
that tag is the rarest.
"""

import sys
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RANKS_PER_SLICE = 100_000
_SUBSETS_PER_SLICE = 10_000
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
)


class SubsetPostings(NamedTuple):
    """Parallel arrays pairing a profile's row index with the hash of a subset it contains."""

    rows: np.ndarray
    subsets: np.ndarray


def generate_subset_postings(block: pa.Table, seeds: Sequence[int]) -> SubsetPostings:
    """Hash the prefixes and suffixes of each row's tags, using one tag ordering per seed.

    The orderings are rarest first, most common first, and then pseudo-random. Each row's postings
    are contiguous in the result.
    """
    offsets, lengths = _tag_offsets_and_lengths(block)
    tags, counts, anchors = (
        _flatten_list_column(block, name) for name in ("tags", "counts", "anchors")
    )
    batches = []
    for length in np.unique(lengths):
        matching_rows = np.flatnonzero(lengths == length)
        batch_size = max(_RANKS_PER_SLICE // (length * len(seeds)), 1)
        for rows in np.split(
            matching_rows, range(batch_size, len(matching_rows), batch_size)
        ):
            row_offsets = offsets[rows, None]
            tag_idx = row_offsets + np.arange(length)
            ranks = [
                counts[tag_idx],
                -counts[tag_idx],
                *(_xxhash64(tags[tag_idx], seed) for seed in seeds[2:]),
            ]
            order = np.argsort(np.stack(ranks[: len(seeds)], axis=1), kind="stable")
            sorted_idx = row_offsets[:, None] + np.concatenate(
                [order, order[..., ::-1]], axis=1
            )
            is_anchored = anchors[np.minimum.accumulate(sorted_idx, axis=2)]
            hashes = np.bitwise_xor.accumulate(tags[sorted_idx], axis=2) * is_anchored
            hashes = np.sort(hashes.reshape(len(rows), -1))
            is_distinct = (hashes != 0) & (np.diff(hashes, prepend=0) != 0)
            batches.append(
                (np.repeat(rows, is_distinct.sum(axis=1)), hashes[is_distinct])
            )
    return SubsetPostings(*map(np.concatenate, zip(*batches, strict=True)))


def shortlist_candidates(
    block: pa.Table, postings: SubsetPostings, n: int
) -> SubsetPostings:
    """Keep the first ``n`` profiles per subset, by size and then ``xxhash64(subset, profile)``."""
    tie_breaker = _xxhash64(
        block["profile"].to_numpy()[postings.rows], _xxhash64(postings.subsets, 42)
    )
    order = np.lexsort(
        (tie_breaker, block["size"].to_numpy()[postings.rows], postings.subsets)
    )
    top_idx = order[_is_in_first_n(postings.subsets[order], n)]
    return SubsetPostings(postings.rows[top_idx], postings.subsets[top_idx])


def find_top_matches(
    block: pa.Table,
    postings: SubsetPostings,
    candidates: pa.Table,
    shortlist: SubsetPostings,
    n: int,
) -> pa.Table:
    """Return each ``profile``'s top ``n`` matches as ``partner``, with exact ``similarity``.

    Self-matches are excluded. ``shortlist`` indexes ``candidates`` and must be sorted by subset.
    """
    combined = pa.concat_tables(
        [table.select(["profile", "size", "tags"]) for table in (candidates, block)],
        promote_options="default",
    )
    profiles = combined["profile"].to_numpy()
    sizes = combined["size"].to_numpy()
    offsets, tag_lengths = _tag_offsets_and_lengths(combined)
    tag_codes = (
        pa.array(_flatten_list_column(combined, "tags"))
        .dictionary_encode()
        .indices.to_numpy()
    )

    def tag_keys(query_rows: np.ndarray, rows: np.ndarray) -> pa.Array:
        """Encode (query row, tag) as one integer for each tag of the paired row in ``rows``."""
        key_offsets = np.repeat(query_rows * len(tag_codes), tag_lengths[rows])
        return pa.array(
            key_offsets + tag_codes[_concat_ranges(offsets[rows], tag_lengths[rows])]
        )

    row_bounds = np.append(
        np.flatnonzero(_is_in_first_n(postings.rows, 1)), len(postings.rows)
    )
    batch_starts = row_bounds[_is_in_first_n(row_bounds // _SUBSETS_PER_SLICE, 1)]
    batches = []
    for start, end in pairwise([*batch_starts, len(postings.rows)]):
        rows, subsets = (
            postings.rows[start:end] + len(candidates),
            postings.subsets[start:end],
        )
        match_starts = np.searchsorted(shortlist.subsets, subsets)
        match_counts = (
            np.searchsorted(shortlist.subsets, subsets, "right") - match_starts
        )
        pairs = np.sort(
            np.repeat(rows * len(combined), match_counts)
            + shortlist.rows[_concat_ranges(match_starts, match_counts)]
        )
        left, right = np.divmod(pairs[_is_in_first_n(pairs, 1)], len(combined))
        not_self = profiles[left] != profiles[right]
        left, right, query_rows = (
            left[not_self],
            right[not_self],
            rows[_is_in_first_n(rows, 1)],
        )
        is_shared = np.asarray(
            pc.is_in(tag_keys(left, right), tag_keys(query_rows, query_rows))
        )
        overlap = np.bincount(
            np.repeat(np.arange(len(left)), tag_lengths[right])[is_shared],
            minlength=len(left),
        )
        similarity = overlap / (sizes[left] + sizes[right] - overlap)
        order = np.lexsort((profiles[right], -similarity, left))
        top_idx = order[_is_in_first_n(left[order], n)]
        batches.append(
            (profiles[left[top_idx]], profiles[right[top_idx]], similarity[top_idx])
        )
    columns = list(map(np.concatenate, zip(*batches, strict=True)))
    return pa.table(columns, names=["profile", "partner", "similarity"])


def _flatten_list_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()


def _tag_offsets_and_lengths(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's offset and length in the flattened ``tags`` array."""
    lengths = pc.list_value_length(table["tags"]).to_numpy().astype(np.int64)
    return np.cumsum(lengths) - lengths, lengths


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _is_in_first_n(values: np.ndarray, n: int) -> np.ndarray:
    """Return a mask selecting the first ``n`` elements of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[n:] = values[n:] != values[: max(len(values) - n, 0)]
    return mask


def _xxhash64(values: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    """Compute the XXH64 hash of each 64-bit integer."""
    prime1, prime2, prime3, prime4 = map(np.uint64, _PRIMES)
    word = values.astype(np.uint64) * prime2
    state = np.atleast_1d(seeds).astype(np.uint64) + np.uint64(0x27D4EB2F165667C5 + 8)
    state = state ^ (word << 31 | word >> 33) * prime1
    state = (state << 27 | state >> 37) * prime1 + prime4
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return (state ^ state >> 32).view(np.int64)
