"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfshift.llm.arrays import concat_column_bytes, mix_hash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
# Above this length, hashing spans individually is faster than vectorised hashing in 8-byte blocks.
_SHORT_SPAN = 32


def word_count(text: Column | str) -> Column:
    """Count the words in a text (0 for null). Splitting on one character is much faster than ``WORD_PATTERN``."""
    for char in WHITESPACE.decode().strip(" "):
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.coalesce(
        F.array_size(F.array_remove(F.split(text, " "), "")), F.lit(0)
    ).cast("long")


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


NON_WHITESPACE = byte_class(set(range(256)) - set(WHITESPACE))


class Spans(NamedTuple):
    """Byte ranges in a text buffer. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBuffer:
    """A text column stored as one UTF-8 buffer, with a line feed after each text. Nulls are treated as empty."""

    def __init__(self, column: pa.Array) -> None:
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        self.raw, self.bounds = concat_column_bytes(terminated)
        self.data = np.frombuffer(self.raw, np.uint8)
        self._eights = np.ndarray(
            len(self.raw), "<u8", self.raw + bytes(8), strides=(1,)
        )

    def marks(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in the given ``byte_class``."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def words(self, class_table: bytes = NON_WHITESPACE) -> Spans:
        """Return the maximal runs of bytes in the given class, which must exclude the line feed."""
        edges = np.flatnonzero(np.diff(self.marks(class_table), prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def leading_bytes(self, starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes from each start offset as a uint64."""
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(counts, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        lengths = ends - starts
        hashes = mix_hash64(self.leading_bytes(starts, lengths)) + lengths.astype(
            np.uint64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN, 8):
            blocks = self.leading_bytes(
                starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix_hash64(hashes[pending] ^ blocks)
            pending = pending[lengths[pending] > offset + 8]
        long_spans = zip(starts[pending].tolist(), ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.raw[a:b]) for a, b in long_spans), np.uint64
        )
        return hashes
