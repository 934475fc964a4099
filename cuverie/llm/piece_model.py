"""Load a SentencePiece model from its protobuf file."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_CHARACTER_MAP, _ADDS_PREFIX, _REMOVES_SPACES = 2, 3, 4
_NORMAL, _USER_DEFINED, _UNUSED, _BYTE = 1, 4, 5, 6
_UNIGRAM, _BPE = 1, 2


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary. ``surfaces`` and ``scores`` hold each piece's bytes and score, indexed by id.

    ``text_ids`` are the pieces matched against text, and ``byte_ids`` the byte fallback pieces for other characters.
    """

    surfaces: list[bytes]
    scores: list[float]
    text_ids: list[int]
    byte_ids: list[int]
    merges_pairs: bool
    adds_prefix: bool


def get_tokenizer_path(name: str) -> str:
    """Return the path of the named file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the tokenizer's path, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_piece_model(path: str | None = None) -> PieceModel:
    """The model in a local file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    It must be a lossless BPE or unigram model: one with byte fallback that normalises nothing and splits at spaces.
    """
    path = path or get_tokenizer_path(DEFAULT_MODEL_FILE)
    serialized = Path(path).read_bytes()
    messages = [
        (field_number, dict(_iter_protobuf_fields(message)))
        for field_number, message in _iter_protobuf_fields(serialized)
        if field_number <= _NORMALIZER
    ]
    trainer, normalizer = (
        {
            key: value
            for field_number, message in messages
            if field_number == spec_field
            for key, value in message.items()
        }
        for spec_field in (_TRAINER, _NORMALIZER)
    )
    pieces = [message for field_number, message in messages if field_number == _PIECE]
    piece_types = [piece.get(_KIND, _NORMAL) for piece in pieces]
    surfaces = [
        _piece_to_bytes(piece[_TEXT], piece_type)
        for piece, piece_type in zip(pieces, piece_types)
    ]
    text_ids, byte_ids = (
        [i for i, piece_type in enumerate(piece_types) if piece_type == target_type]
        for target_type in (_NORMAL, _BYTE)
    )
    checks = {
        "is neither a BPE nor a unigram model": trainer.get(_MODEL_TYPE, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "lacks byte fallback": len(byte_ids) != 256,
        "normalises texts": normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_REMOVES_SPACES, True),
        "has user-defined or unused pieces": {_USER_DEFINED, _UNUSED}
        & set(piece_types),
        "has pieces that span words": any(
            b" " in surface.lstrip(b" ") for surface in surfaces
        ),
    }
    if errors := [error for error, failed in checks.items() if failed]:
        raise ValueError(f"{path} {' and '.join(errors)}")
    scores = [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    byte_ids.sort(key=surfaces.__getitem__)
    is_bpe = trainer.get(_MODEL_TYPE) == _BPE
    adds_prefix = bool(normalizer.get(_ADDS_PREFIX, True))
    return PieceModel(surfaces, scores, text_ids, byte_ids, is_bpe, adds_prefix)


def _piece_to_bytes(text: bytes, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return text.replace("▁".encode(), b" ") if piece_type == _NORMAL else b""


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]
