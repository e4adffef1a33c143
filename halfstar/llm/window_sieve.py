"""Prefilter a corpus to the spans that may contain a word window (n-gram) from a benchmark item.

Windows are inserted into a blocked Bloom filter (Putze, Sanders and Singler, 2007), where each sets a few bits of one
64-bit cell. There are no false negatives. The size is capped, and overfilling only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tasks import apply_text_kernel
from halfstar.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    ngram_hashes,
    find_true_runs,
)

# 64 MiB, or one cell per four windows for a benchmark of about 200 MiB.
MAX_CELLS = 1 << 23
BITS_PER_WINDOW = 5


@dataclass(frozen=True)
class WindowBloomFilter:
    """A Bloom filter's ``cells`` and the distinct ``lengths``, in words, of the windows it contains."""

    cells: np.ndarray
    lengths: list[int]

    @classmethod
    def of(cls, items: DataFrame, window_size: int, n_cells: int) -> WindowBloomFilter:
        """Build a filter from the ``window_size``-word windows of each ``text``, or the whole text if it is shorter.

        Tasks emit only cell updates, not text.
        """
        n_cells = min(n_cells, MAX_CELLS)

        def hash_windows(texts: list[bytes]) -> Iterator[tuple]:
            for word_hashes in TokenizedTexts.of(texts, ALPHANUMERIC_TABLE).by_text():
                length = min(window_size, len(word_hashes))
                cell_indices, masks = _bloom_cells_and_masks(
                    ngram_hashes(word_hashes, length), n_cells
                )
                yield length, cell_indices, masks.view(np.int64)

        hashed = apply_text_kernel(
            items, "length INT, cell ARRAY<INT>, bits ARRAY<BIGINT>", hash_windows
        )
        cell_masks = (
            hashed.selectExpr("inline(arrays_zip(cell, bits))")
            .groupBy("cell")
            .agg(F.bit_or("bits"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        lengths = hashed.select("length").filter("length > 0").distinct().collect()
        return cls(cells.view(np.uint64), [row.length for row in lengths])

    def stretches(self, docs: DataFrame) -> DataFrame:
        """Return one row per maximal span of candidate words, with its ``text`` and ``first_word`` index.

        Every occurrence of a window lies within one span. Null and empty texts produce no rows.
        """
        with_spans = apply_text_kernel(
            docs, "stretches ARRAY<STRUCT<first_word: INT, text: STRING>>", self._cut
        )
        return with_spans.selectExpr("* EXCEPT (text, stretches)", "inline(stretches)")

    def _cut(self, texts: list[bytes]) -> Iterator[tuple]:
        words = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
        coverage_deltas = np.zeros(len(words.hashes) + 1, np.int32)
        for length in self.lengths:
            cell_indices, masks = _bloom_cells_and_masks(
                ngram_hashes(words.hashes, length), len(self.cells)
            )
            starts = np.flatnonzero(self.cells[cell_indices] & masks == masks)
            coverage_deltas[starts] += 1
            coverage_deltas[starts + length] -= 1
        is_candidate = np.cumsum(coverage_deltas) > 0
        for text, text_start, low, high in zip(
            texts, words.text_starts, words.bounds, words.bounds[1:]
        ):
            starts, ends = (
                words.starts[low:high] - text_start,
                words.ends[low:high] - text_start,
            )
            runs = find_true_runs(is_candidate[low:high]).tolist()
            yield (
                [(first, text[starts[first] : ends[end - 1]]) for first, end in runs],
            )


def _bloom_cells_and_masks(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to a cell index, from its upper 32 bits, and a bit mask, from 6-bit groups of its lower bits."""
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * BITS_PER_WINDOW, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) % n_cells).astype(np.int32), masks
