"""Read the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_VARINT, _FIXED_WIDTHS = 0, {1: 8, 5: 4}
_SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ ".encode()


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary. Pieces use plain spaces; ``surfaces`` maps ids to bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    is_bpe: bool
    adds_space: bool


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a lossless unigram or BPE model: one with byte fallback that does not rewrite text.

    Any other model is refused, since its texts could not be decoded as they were.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    sections = dict(fields)
    trainer, normalizer = (
        dict(_iter_protobuf_fields(sections.get(n, b"")))
        for n in (_TRAINER, _NORMALIZER)
    )
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece in (
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ):
        text = piece[_PIECE_TEXT].decode().replace(_SPACE_MARK, " ")
        piece_type = piece.get(_PIECE_KIND, _NORMAL)
        if piece_type == _NORMAL:
            ids[text] = len(surfaces)
            (scores[text],) = struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))
            surfaces.append(text.encode())
        elif piece_type == _BYTE:
            byte_value = int(text.strip("<>"), 16)
            byte_ids[byte_value] = len(surfaces)
            surfaces.append(bytes([byte_value]))
        elif piece_type in (_UNKNOWN, _CONTROL):
            surfaces.append(UNKNOWN_SURFACE if piece_type == _UNKNOWN else b"")
        else:
            raise ValueError(f"{path} has user-defined or unused pieces")
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
        raise ValueError(
            f"{path} is no unigram or BPE model with spaces before its words"
        )
    if (
        len(byte_ids) < 256
        or normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZE_SPACES, 1)
    ):
        raise ValueError(f"{path} normalises text or lacks byte fallback")
    ordered_byte_ids = [byte_ids[byte_value] for byte_value in range(256)]
    adds_space = bool(normalizer.get(_DUMMY_PREFIX, 1))
    return PieceModel(
        ids, scores, ordered_byte_ids, surfaces, model_type == _BPE, adds_space
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _FIXED_WIDTHS.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)
