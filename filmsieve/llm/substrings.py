"""Cross-document substring deduplication using Rabin-Karp rolling hashes over word windows.

There is a window for nearly every word of the corpus, so one shuffle row per window would be
several times larger than the text. Windows are instead packed into one row per input slice and
hash bucket:

1. A task hashes a slice of documents and resolves duplicates within it. Each distinct window is
   then emitted as a candidate once per slice, however frequent it is.
2. Spark groups the packs by bucket, and each bucket finds the first document of every window. As in
   a radix sort, two partitioning passes scale to millions of buckets while keeping packs large.
3. The start positions of all duplicates are collected per document and merged into maximal spans.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from filmsieve.llm.batches import (
    map_column,
    lengths_to_offsets,
    is_run_start,
    iter_slices,
)
from filmsieve.llm.columns import (
    join_lookup,
    merge_spans,
    null_to_empty,
    temp_column_name,
    with_fields,
)

# Odd bases of two polynomial hashes modulo 2^64. One identifies a window and the other selects its
# bucket, so a false positive needs both to collide, and its odds do not grow with the corpus.
_WINDOW_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_HASH_BASE = 0xD1342543DE82EF95

_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("doc_id", "<i8"),
        ("checksum", "<u4"),
        ("start", "<i4"),
        ("route", "<u4"),
    ]
)
_PACK_TYPE = "bucket long, settled boolean, windows binary"
_START_TYPE = "doc_id long, checksum long, start int"

_SLICE_BYTES = 4 * 1024 * 1024
_WINDOWS_PER_MERGE = 2_000_000
# A higher fan-out would leave too few windows per pack.
_MAX_FAN_OUT = 4096
# Above this many buckets, each task processes several buckets sequentially.
_MAX_TASKS = 100_000

_SPAN_ARROW_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_REMOVAL_ARROW_TYPE = pa.struct(
    [
        ("kept_text", pa.binary()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_spans", pa.list_(_SPAN_ARROW_TYPE)),
    ]
)
_REMOVAL_TYPE = "kept_text binary, n_words long, n_removed long, removed_spans array<struct<start:int,end:int>>"


def remove_repeated_substrings(
    docs: DataFrame,
    window_words: int = 50,
    bucket_bytes: int = 8 * 1024 * 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    A window is ``window_words`` consecutive words, matched exactly against the original input. Adds
    ``kept_text`` (the remaining words, joined by spaces), ``n_words``, ``n_removed`` and the
    maximal ``removed_spans`` (zero-based word offsets, end exclusive). There is one bucket per
    ``bucket_bytes`` of text, which bounds task memory and does not affect the result.

    Null and empty texts have no words. Texts shorter than a window are retained, as are passages
    that repeat only within one document. Ids must be integers. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    if window_words < 1 or bucket_bytes < 1:
        raise ValueError(
            "a window has at least one word, and a bucket at least one byte"
        )
    text = null_to_empty(text_column).cast("binary")
    per_id = docs.groupBy(id_column).agg(F.count("*"), F.sum(F.octet_length(text)))
    sizes = per_id.toDF("doc_id", "rows", "size").dropna()
    max_rows_per_id, total_bytes = (
        sizes.agg(F.max("rows"), F.sum("size")).fillna(0).first()
    )
    # The checksum distinguishes texts that share an id. With unique ids, a constant saves space.
    checksum = F.crc32(text) if max_rows_per_id > 1 else F.lit(0).cast("long")
    key = F.struct(
        F.col(id_column).cast("long").alias("doc_id"), checksum.alias("checksum")
    )
    texts = (
        docs.select(key.alias("key"), text.alias("text"))
        .select("key.*", "text")
        .dropna()
    )
    duplicate_runs = (
        _find_duplicate_windows(
            texts, window_words, max(1, math.ceil(total_bytes / bucket_bytes))
        )
        .groupBy("doc_id", "checksum")
        .agg(F.sort_array(F.collect_list("start")).alias("starts"))
        .select(F.struct("doc_id", "checksum"), merge_spans(F.col("starts"), 1))
        .toDF("key", "value")
    )

    def dedupe_batch(rows: pa.StructArray) -> pa.Array:
        pairs = zip(*(field.to_pylist() for field in rows.flatten()), strict=True)
        return pa.array(
            [_remove_windows(doc, runs, window_words) for doc, runs in pairs],
            _REMOVAL_ARROW_TYPE,
        )

    runs_col = temp_column_name()
    joined = join_lookup(docs, key, duplicate_runs, runs_col)
    deduped = map_column(
        F.struct(text.alias("text"), runs_col), lambda: dedupe_batch, _REMOVAL_TYPE
    )
    result = with_fields(joined, deduped, *_REMOVAL_ARROW_TYPE.names).drop(runs_col)
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


def _find_duplicate_windows(
    texts: DataFrame, window_words: int, num_buckets: int
) -> DataFrame:
    """Return the ``start`` of windows that also occur in an earlier document.

    If such a window repeats within a document, at least one of its occurrences is returned.
    """
    num_passes = max(1, math.ceil(math.log(num_buckets, _MAX_FAN_OUT)))
    fan_out = math.ceil(num_buckets ** (1 / num_passes))
    num_buckets = fan_out**num_passes

    def hash_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch, _SLICE_BYTES)
        ):
            windows = _build_windows(chunk, window_words, num_buckets)
            candidates, duplicates = (
                windows[mask] for mask in _first_and_duplicate_masks(windows)
            )
            # Known duplicates only pass through a bucket, so route them by id to avoid skew.
            duplicates["route"] = duplicates["doc_id"] % num_buckets
            yield _pack_windows(candidates, 0, fan_out, settled=False)
            yield _pack_windows(duplicates, 0, fan_out, settled=True)

    def split_bucket(packs: pa.Table) -> pa.Table:
        bucket, settled = (packs[name][0].as_py() for name in ("bucket", "settled"))
        return pa.table(
            _pack_windows(_unpack_windows(packs["windows"]), bucket, fan_out, settled)
        )

    def emit_duplicate_starts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for duplicates in _find_duplicates_in_bucket(batches):
            doc_keys = {
                name: duplicates[name].astype(np.int64)
                for name in ("doc_id", "checksum")
            }
            yield pa.record_batch(
                {**doc_keys, "start": duplicates["start"].astype(np.int32)}
            )

    def group_packs(packs: DataFrame, group_id: Column, *keys: str) -> GroupedData:
        num_tasks = min(num_buckets, _MAX_TASKS)
        keyed = packs.withColumns(
            {"number": group_id, "task": (group_id % num_tasks).cast("int")}
        )
        return keyed.repartitionById(num_tasks, "task").groupBy("task", "number", *keys)

    packs = texts.mapInArrow(hash_and_pack, _PACK_TYPE)
    for num_salts in (
        fan_out**remaining for remaining in reversed(range(1, num_passes))
    ):
        salted_key = F.col("bucket") * num_salts + F.pmod(
            F.xxhash64("windows"), F.lit(num_salts)
        )
        packs = group_packs(packs, salted_key, "settled").applyInArrow(
            split_bucket, _PACK_TYPE
        )
    return group_packs(packs, F.col("bucket")).applyInArrow(
        emit_duplicate_starts, _START_TYPE
    )


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _rolling_hashes(tokens: np.ndarray, length: int, base: int) -> np.ndarray:
    """Compute the sum of token[i] * base^(length - 1 - i) for every window, using prefix sums."""
    powers = np.full(len(tokens), base, np.uint64).cumprod()
    inverse_powers = np.full(len(tokens), pow(base, -1, 1 << 64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * powers[length - 1 :]


def _build_windows(texts: pa.RecordBatch, length: int, num_buckets: int) -> np.ndarray:
    """Build all windows of the documents in order, with each target bucket in ``route``."""
    word_hashes = [_word_hashes(text.split()) for text in texts["text"].to_pylist()]
    word_counts = np.array([len(hashes) for hashes in word_hashes])
    counts = np.maximum(word_counts - length + 1, 0)
    windows = np.empty(counts.sum(), _WINDOW_DTYPE)
    for name in ("doc_id", "checksum"):
        windows[name] = np.repeat(texts[name].to_numpy(), counts)
    windows["start"] = np.arange(len(windows)) - np.repeat(
        lengths_to_offsets(counts)[:-1], counts
    )
    offsets = windows["start"] + np.repeat(lengths_to_offsets(word_counts)[:-1], counts)
    tokens = np.concatenate(word_hashes)
    windows["hash"] = _rolling_hashes(tokens, length, _WINDOW_HASH_BASE)[offsets]
    windows["route"] = (
        _rolling_hashes(tokens, length, _BUCKET_HASH_BASE)[offsets] >> 24
    ) % num_buckets
    return windows


def _first_and_duplicate_masks(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of first occurrences and of duplicates.

    For each distinct window, the first mask selects one occurrence per text with the smallest id.
    The second selects all occurrences with larger ids.
    """
    order = np.argsort(windows["hash"])
    is_start = is_run_start(windows["hash"][order])
    repeated_idx = order[~(is_start & np.roll(is_start, -1))]
    keys = [windows[name][repeated_idx] for name in ("checksum", "doc_id", "hash")]
    key_order = np.lexsort(keys)
    checksums, doc_ids, hashes = (key[key_order] for key in keys)
    is_start = is_run_start(hashes)
    is_duplicate = doc_ids > doc_ids[is_start][np.cumsum(is_start) - 1]
    first_mask = np.ones(len(windows), bool)
    duplicate_mask = np.zeros(len(windows), bool)
    first_mask[repeated_idx[key_order]] = ~is_duplicate & (
        is_start | is_run_start(checksums)
    )
    duplicate_mask[repeated_idx[key_order]] = is_duplicate
    return first_mask, duplicate_mask


def _pack_windows(
    windows: np.ndarray, bucket: int, fan_out: int, settled: bool
) -> pa.RecordBatch:
    """Partition a bucket's windows by the next digit of ``route``, into one row per sub-bucket."""
    remaining_routes, digits = np.divmod(windows["route"], fan_out)
    order = np.argsort(digits.astype(np.uint16), kind="stable")
    starts = np.flatnonzero(is_run_start(digits[order]))
    byte_matrix = (
        windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize).take(order, axis=0)
    )
    byte_matrix.view(_WINDOW_DTYPE)["route"][:, 0] = remaining_routes[order]
    # Transpose into byte planes for better compression.
    packed = [rows.T.tobytes() for rows in np.split(byte_matrix, starts)[1:]]
    return pa.record_batch(
        {
            "bucket": bucket * fan_out + digits[order[starts]].astype(np.int64),
            "settled": np.full(len(starts), settled),
            "windows": pa.array(packed, pa.binary()),
        }
    )


def _unpack_windows(packs: pa.Array) -> np.ndarray:
    planes = [np.frombuffer(pack, np.uint8) for pack in [b"", *packs.to_pylist()]]
    byte_matrix = np.hstack(
        [plane.reshape(_WINDOW_DTYPE.itemsize, -1) for plane in planes]
    )
    return np.frombuffer(byte_matrix.T.tobytes(), _WINDOW_DTYPE)


def _find_duplicates_in_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Stream a bucket and yield its duplicates, retaining only first occurrences between merges."""
    first_seen = np.empty(0, _WINDOW_DTYPE)
    pending = []
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
        is_known_duplicate = chunk["settled"].to_numpy(zero_copy_only=False)
        yield _unpack_windows(chunk["windows"].filter(is_known_duplicate))
        pending.append(_unpack_windows(chunk["windows"].filter(~is_known_duplicate)))
        if sum(map(len, pending)) >= _WINDOWS_PER_MERGE:
            windows = np.concatenate([first_seen, *pending])
            pending = []
            first_mask, duplicate_mask = _first_and_duplicate_masks(windows)
            first_seen = windows[first_mask]
            yield windows[duplicate_mask]
    windows = np.concatenate([first_seen, *pending])
    yield windows[_first_and_duplicate_masks(windows)[1]]


def _remove_windows(text: bytes, runs: list[dict] | None, length: int) -> tuple:
    """Remove the windows that start within ``runs``, and their duplicates in the same text."""
    words = text.split()
    if not runs:
        return b" ".join(words), len(words), 0, []
    hashes = _rolling_hashes(_word_hashes(words), length, _WINDOW_HASH_BASE)
    duplicate_hashes = np.concatenate(
        [hashes[run["start"] : run["end"]] for run in runs]
    )
    starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
    groups = np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1)
    spans = [(int(group[0]), int(group[-1]) + length) for group in groups]
    kept_words, position = [], 0
    for start, end in spans:
        kept_words += words[position:start]
        position = end
    kept_words += words[position:]
    return b" ".join(kept_words), len(words), len(words) - len(kept_words), spans
