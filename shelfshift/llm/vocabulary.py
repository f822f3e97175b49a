"""Scored subword vocabularies and a reader for SentencePiece model files."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

SPACE_MARKER = "▁"

# Field numbers and piece types of the SentencePiece model format.
_PIECES, _NORMALIZER = 1, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_TRIM_SPACES = 4
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their log-scores, with spaces encoded as ``SPACE_MARKER``.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte; otherwise, each run
    of unknown characters counts as one token. ``add_prefix`` prepends a space to the text, and
    ``trim_spaces`` first strips leading and trailing spaces and collapses repeated ones.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    add_prefix: bool = True
    trim_spaces: bool = False

    def __post_init__(self) -> None:
        if not self.scores or "" in self.scores:
            raise ValueError("a vocabulary needs pieces, and none may be empty")

    def normalise(self, text: str) -> str:
        if self.trim_spaces:
            text = " ".join(filter(None, text.split(" ")))
        return (" " + text if text and self.add_prefix else text).replace(
            " ", SPACE_MARKER
        )


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read the pieces, scores and whitespace rules from a SentencePiece model file."""
    model = _fields(Path(path).read_bytes())
    normalizer = _fields(b"".join(model[_NORMALIZER]))
    scores_by_type = defaultdict(dict)
    for piece in map(_fields, model[_PIECES]):
        (score,) = struct.unpack("<f", piece.get(_SCORE, [bytes(4)])[-1])
        scores_by_type[piece.get(_TYPE, [_NORMAL])[-1]][
            piece[_TEXT][-1].decode()
        ] = score
    if any(normalizer[_CHARACTER_MAP]) or _USER_DEFINED in scores_by_type:
        raise ValueError(
            f"{path} rewrites characters or has user-defined symbols, so its counts would be wrong"
        )
    add_prefix, trim_spaces = (
        bool(normalizer.get(field, [True])[-1]) for field in (_ADD_PREFIX, _TRIM_SPACES)
    )
    return Vocabulary(
        scores_by_type[_NORMAL], _BYTE in scores_by_type, add_prefix, trim_spaces
    )


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values keyed by field number: varints as integers, all others as bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    end = start
    while message[end] & 0x80:
        end += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start : end + 1])),
        end + 1,
    )
