"""Measure texts with content-defined chunking and memoization, so shared passages are measured only once.

A rolling hash over the last 16 bytes determines chunk boundaries, so a shared passage produces the same chunks at any
offset. A chunk summary stores the chunk's counts and its leading and trailing bytes. That is enough to merge it with
any adjacent chunk, even when a code point, word or marker spans the boundary.
"""

from bisect import bisect_right
from collections import OrderedDict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from halfstar.llm.words import mix64

MIN_CHUNK_BYTES = 64
TARGET_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 4096

# Cache size limit per task, and the approximate overhead of an entry on top of its chunk.
MAX_CACHE_BYTES = 32 << 20
CACHE_ENTRY_BYTES = 300

GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextUnit(NamedTuple):
    """A unit of text length, defined by two byte lookup tables.

    A unit starts at the beginning of the text, and wherever a byte flagged in ``begins`` comes directly after a byte
    flagged in ``follows``.
    """

    follows: bytes
    begins: bytes

    def inner_starts(self, chunk: bytes) -> np.ndarray:
        """Return a boolean mask of unit starts for every byte except the first."""
        follows, begins = (
            np.frombuffer(chunk.translate(flags), bool) for flags in self
        )
        return follows[:-1] & begins[1:]


_ANY_BYTE_MASK = bytes([True] * 256)
_WHITESPACE_MASK = bytes(bytes([byte]).isspace() for byte in range(256))

# A word includes its trailing whitespace, and a line includes its line feed.
UNITS = {
    "code_point": TextUnit(
        _ANY_BYTE_MASK, bytes(byte not in CONTINUATION_BYTES for byte in range(256))
    ),
    "word": TextUnit(_WHITESPACE_MASK, bytes(not flag for flag in _WHITESPACE_MASK)),
    "line": TextUnit(bytes(byte == ord("\n") for byte in range(256)), _ANY_BYTE_MASK),
}


class ChunkSummary(NamedTuple):
    n_inner_starts: int
    n_chars: int
    has_marker: bool
    head: bytes
    tail: bytes


class TextOffset(NamedTuple):
    """An offset into a text, in units, characters and bytes."""

    n_units: int
    n_chars: int
    n_bytes: int


class ChunkedText(NamedTuple):
    """A text's chunks and their boundary offsets, including the start and end of the text."""

    unit: TextUnit
    chunks: Sequence[bytes]
    edges: Sequence[TextOffset]
    has_marker: bool

    @property
    def n_units(self) -> int:
        return self.edges[-1].n_units

    def after(self, n_units: int) -> TextOffset:
        """Return the offset after the first ``n_units`` units, scanning only the chunk that contains it."""
        if n_units >= self.n_units:
            return self.edges[-1]
        index = (
            bisect_right(self.edges, n_units, key=lambda boundary: boundary.n_units) - 1
        )
        chunk = self.chunks[index]
        start = self.edges[index]
        end = self.edges[index + 1]
        unit_starts = np.append(0, np.flatnonzero(self.unit.inner_starts(chunk)) + 1)
        offset = int(unit_starts[n_units - end.n_units])
        return TextOffset(
            n_units,
            start.n_chars + _count_code_points(chunk[:offset]),
            start.n_bytes + offset,
        )


class ChunkCache:
    """LRU cache of chunk summaries, keyed by full chunk content so hash collisions cannot return a wrong entry."""

    def __init__(
        self, unit: TextUnit, markers: Sequence[bytes], max_bytes: int = MAX_CACHE_BYTES
    ):
        self.unit, self.markers = unit, markers
        self._edge_bytes = max(2, *map(len, markers)) - 1
        self._summaries: OrderedDict[bytes, ChunkSummary] = OrderedDict()
        self._room = max_bytes

    def measure(self, chunks: Sequence[bytes]) -> ChunkedText:
        """Merge the summaries of one text's chunks."""
        follows, begins = self.unit
        boundaries = [TextOffset(0, 0, 0)]
        tail = b""
        has_marker = False
        for chunk in chunks:
            summary, (n_units, n_chars, n_bytes) = self._recall(chunk), boundaries[-1]
            n_units += summary.n_inner_starts + (
                not tail or follows[tail[-1]] & begins[summary.head[0]]
            )
            boundaries.append(
                TextOffset(n_units, n_chars + summary.n_chars, n_bytes + len(chunk))
            )
            has_marker = (
                has_marker
                or summary.has_marker
                or self._has_marker(tail + summary.head)
            )
            tail = (tail + summary.tail)[-self._edge_bytes :]
        return ChunkedText(self.unit, chunks, boundaries, has_marker)

    def summarise(self, chunk: bytes) -> ChunkSummary:
        n_starts = int(np.count_nonzero(self.unit.inner_starts(chunk)))
        edge_bytes = self._edge_bytes
        return ChunkSummary(
            n_starts,
            _count_code_points(chunk),
            self._has_marker(chunk),
            chunk[:edge_bytes],
            chunk[-edge_bytes:],
        )

    def _recall(self, chunk: bytes) -> ChunkSummary:
        if summary := self._summaries.get(chunk):
            self._summaries.move_to_end(chunk)
            return summary
        self._summaries[chunk] = summary = self.summarise(chunk)
        self._room -= len(chunk) + CACHE_ENTRY_BYTES
        while self._room < 0:
            self._room += (
                len(self._summaries.popitem(last=False)[0]) + CACHE_ENTRY_BYTES
            )
        return summary

    def _has_marker(self, content: bytes) -> bool:
        return any(marker in content for marker in self.markers)


def content_chunks(texts: Sequence[bytes]) -> Iterator[list[bytes]]:
    """Yield the content-defined chunks of each text. Chunks are never empty, so an empty text yields an empty list."""
    hashes = GEAR_TABLE[np.frombuffer(b"".join(texts), np.uint8)]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    cuts = np.flatnonzero(hashes < (1 << 16) // TARGET_CHUNK_BYTES) + 1
    cuts = cuts[np.diff(cuts, prepend=0) >= MIN_CHUNK_BYTES].tolist()

    text_start = 0
    for text in texts:
        text_cuts = cuts[
            bisect_right(cuts, text_start + 2 * MIN_CHUNK_BYTES) : bisect_right(
                cuts, text_start + len(text)
            )
        ]
        yield [
            text[offset : min(offset + MAX_CHUNK_BYTES, end)]
            for start, end in pairwise(
                [0, *(cut - text_start for cut in text_cuts), len(text)]
            )
            for offset in range(start, end, MAX_CHUNK_BYTES)
        ]
        text_start += len(text)


def _count_code_points(content: bytes) -> int:
    return len(content.translate(None, CONTINUATION_BYTES))
