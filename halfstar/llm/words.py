"""Vectorized tokenization and 64-bit hashing of words and n-grams over batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

SPACE = ord(" ")

# bytes.translate tables that map word separators to spaces. ALPHANUMERIC_TABLE also lowercases A-Z and treats
# all non-ASCII bytes as letters.
WHITESPACE_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()

# Hashing is vectorized, eight bytes at a time, for words up to this length. The rare longer ones are hashed in a loop.
SHORT_WORD_BYTES = 24
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts in flat arrays. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Sequence[bytes],
        translation_table: bytes,
        stem_bytes: int | None = None,
    ) -> TokenizedTexts:
        """Tokenize and hash the texts. If ``stem_bytes`` is set, hash only that many leading bytes of each word."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        hashes = _hash_words(
            data, starts, np.minimum(ends, starts + stem_bytes) if stem_bytes else ends
        )
        return cls(
            hashes, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    def by_text(self) -> list[np.ndarray]:
        """Return one array of word hashes per text."""
        return [
            self.hashes[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on the argument order."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` words by repeatedly doubling the length of shorter n-grams."""
    if len(hashes) < ngram_size:
        return hashes[:0]
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a ``start, end`` row for each maximal run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ``start, end`` spans and return them sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def code_point_offsets(text: bytes) -> np.ndarray:
    """Map each byte offset in UTF-8 text, including the end, to the number of code points that start before it."""
    return np.concatenate(
        [[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)]
    )


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = ends - starts
    hashes = combine_hashes(
        lengths.astype(np.uint64),
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > offset)
        chunks = (
            uint64_view[starts[remaining] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
        )
        hashes[remaining] = combine_hashes(hashes[remaining], chunks)
    for i in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes
