"""Encode text to SentencePiece token ids and decode it back, without a shuffle.

All Viterbi paths converge between two adjacent bytes that never occur together in a piece. Each
batch is split into chunks at those boundaries, and each distinct chunk is segmented only once.
"""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName, as_column
from filmsieve.llm.batches import Kernel, map_column, lengths_to_offsets
from filmsieve.llm.columns import temp_column_name
from filmsieve.llm.piece_model import UNKNOWN_SURFACE, PieceModel
from filmsieve.llm.viterbi import Segmenter

_CACHED_STRETCHES = 1 << 17
_MAX_CACHED_CHUNK_LENGTH = 32
# Caching chunks (the "stretch" column) and ids in Arrow uses far less memory than Python objects.
_ENCODED_SCHEMA = pa.schema({"stretch": pa.large_string(), "ids": pa.large_binary()})


def encode_texts(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the full text).

    The ids match SentencePiece, without BOS or EOS tokens. The one exception is a literal U+2581,
    which is encoded as bytes where SentencePiece would turn it into a space. Control strings such
    as ``</s>`` are treated as plain text, and invalid UTF-8 is replaced with U+FFFD. Empty text
    yields no ids; null text yields null ids and zero tokens. Duplicate rows encode identically.
    """

    def make_kernel() -> Kernel:
        encoder, decoder = Encoder(model), Decoder(model)

        def encode_and_check(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            round_trip = pc.equal(decoder(ids), texts).fill_null(True)
            return pa.StructArray.from_arrays(
                [ids, round_trip], ["token_ids", "round_trip"]
            )

        return encode_and_check

    temp_column = temp_column_name()
    result_type = "token_ids array<int>, round_trip boolean"
    encoded = map_column(F.make_valid_utf8(text_column), make_kernel, result_type)
    output_columns = {
        "token_ids": F.col(temp_column)["token_ids"],
        "n_tokens": F.coalesce(
            F.array_size(F.col(temp_column)["token_ids"]), F.lit(0)
        ).cast("long"),
        "round_trip": F.col(temp_column)["round_trip"],
    }
    return (
        docs.withColumn(temp_column, encoded)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def decode(token_ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control ids produce no output. Null and out-of-vocabulary ids decode to the unknown piece, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    return map_column(as_column(token_ids), lambda: Decoder(model), "string")


class Encoder:
    """Encodes Arrow string arrays as arrays of token id lists."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._search = _make_chunk_encoder(model)
        self._recent = _ENCODED_SCHEMA.empty_table()
        # Indexed by adjacent byte pair. Never split before a UTF-8 continuation byte.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, model.ids)), np.uint8)
        self._separable[piece_bytes[:-1], piece_bytes[1:]] = False

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        prefix = b" " * self._model.adds_space
        raw_texts = [
            prefix + text if text else b""
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        text_offsets = lengths_to_offsets(list(map(len, raw_texts)))
        data = np.frombuffer(b"".join(raw_texts), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        offsets, ids = _get_offsets_and_bytes(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        id_offsets = (offsets[np.searchsorted(boundaries, text_offsets)] // 4).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            id_offsets, ids.view(np.int32), mask=texts.is_null()
        )

    def _ids_of(self, chunks: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return the token ids of distinct chunks, encoding only those not in the LRU cache."""
        is_hit = pc.is_in(self._recent["stretch"], chunks)
        hits = self._recent.filter(is_hit)
        unused_entries = self._recent.filter(pc.invert(is_hit))
        misses = chunks.filter(pc.invert(pc.is_in(chunks, hits["stretch"])))
        new_entries = pa.table(
            [misses, list(map(self._search, misses.to_pylist()))],
            schema=_ENCODED_SCHEMA,
        )
        encoded = pa.concat_tables([hits, new_entries])
        is_cacheable = pc.less_equal(
            pc.utf8_length(encoded["stretch"]), _MAX_CACHED_CHUNK_LENGTH
        )
        updated_cache = pa.concat_tables([encoded.filter(is_cacheable), unused_entries])
        self._recent = updated_cache.slice(0, _CACHED_STRETCHES).combine_chunks()
        return (
            encoded["ids"]
            .take(pc.index_in(chunks, encoded["stretch"]))
            .combine_chunks()
        )


def _make_chunk_encoder(model: PieceModel) -> Callable[[str], bytes]:
    """Return a function that encodes a chunk as packed four-byte token ids."""
    segment = Segmenter(model).pieces
    get_packed_id = {
        piece: array("i", [token_id]).tobytes() for piece, token_id in model.ids.items()
    }.get

    def encode_byte_fallback(character: str) -> bytes:
        return array(
            "i", [model.byte_ids[byte] for byte in character.encode()]
        ).tobytes()

    return lambda chunk: b"".join(
        [
            get_packed_id(piece) or encode_byte_fallback(piece)
            for piece in segment(chunk)
        ]
    )


class Decoder:
    """Decodes Arrow arrays of token id lists to string arrays."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array([*model.surfaces, UNKNOWN_SURFACE], pa.large_binary())
        self._lead = " " * model.adds_space

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        valid_ids = np.where(ids < 0, unknown_id, ids.clip(max=unknown_id))
        offsets, data = _get_offsets_and_bytes(self._surfaces.take(valid_ids))
        text_offsets = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            str(text_bytes, "utf-8", "replace").removeprefix(self._lead)
            for text_bytes in np.split(data, text_offsets[1:-1])
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _get_offsets_and_bytes(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a newly allocated (unsliced) array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return offsets, np.frombuffer(data_buffer or b"", np.uint8, offsets[-1])
