"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) and the alignment similarity it estimates."""

import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

from halfstar.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    combine_hashes,
    mix64,
    ngram_hashes,
)

# Maximum number of permuted k-mer hashes held in memory at once.
MAX_CELLS = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Order-sensitive text similarity using Order MinHash sketches and sequence alignment.

    A text is represented as a sequence of k-mers (``k`` consecutive lowercased words), each labelled with its
    occurrence number. A text with fewer than ``k`` words, including an empty one, is a single k-mer. Similarity is
    the fraction of matching columns in the optimal insertion/deletion alignment of two texts. It equals their
    Jaccard similarity when the shared k-mers appear in the same order, and is lower otherwise.

    A sketch has ``n_keys`` keys. Each key uses its own permutation to select the ``kmers_per_key`` smallest k-mers
    and hashes them in text order.
    """

    threshold: float = 0.8
    k: int = 5
    n_keys: int = 40
    kmers_per_key: int = 3
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.k, self.n_keys, self.kmers_per_key) < 1
        ):
            raise ValueError(f"Invalid settings: {self}")

    @property
    def min_shared_keys(self) -> int:
        """Minimum number of keys shared by two long texts at the threshold, with probability ``1 - miss_rate``."""
        return self._assured_keys(self.threshold**self.kmers_per_key)

    @property
    def skip_sizes(self) -> list[int]:
        """Minimum text sizes, in k-mers, at which one key, two keys, and so on can be skipped."""
        sizes = range(1 << 32)
        return [
            bisect_left(sizes, n, key=self.min_shared_keys_at)
            for n in range(2, self.min_shared_keys + 1)
        ]

    def min_shared_keys_at(self, size: int) -> int:
        """Return :attr:`min_shared_keys` for a text of ``size`` k-mers, regardless of the other text's size.

        A key's k-mers are sampled without replacement, so they are less likely to all match in a shorter alignment.
        The alignment has at least ``size`` columns, which gives the worst case.
        """
        n_columns = max(size, self.kmers_per_key)
        match_probs = (
            max(self.threshold * n_columns - i, 0) / (n_columns - i)
            for i in range(self.kmers_per_key)
        )
        return self._assured_keys(math.prod(match_probs))

    def _assured_keys(self, p: float) -> int:
        """Return a ``1 - miss_rate`` lower bound on the number of matching keys, given match probability ``p``."""
        cumulative_prob = 0.0
        for n_shared in range(self.n_keys):
            cumulative_prob += (
                math.comb(self.n_keys, n_shared)
                * p**n_shared
                * (1 - p) ** (self.n_keys - n_shared)
            )
            if cumulative_prob > self.miss_rate:
                return max(1, n_shared)
        return self.n_keys

    @property
    def match_share(self) -> float:
        """Matches required to reach the threshold, as a fraction of the two texts' combined length."""
        return self.threshold / (1 + self.threshold) * (1 - 1e-12)

    def kmers(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the hashes of each text's labelled k-mers in text order. Hashes are unique within a text."""
        return self.kmers_of(tokenize_lowercase(texts))

    def kmers_of(self, words: TokenizedTexts) -> list[np.ndarray]:
        word_hashes = (
            hashes if len(hashes) else np.zeros(1, np.uint64)
            for hashes in words.by_text()
        )
        return [
            _label_occurrences(ngram_hashes(hashes, min(self.k, len(hashes))))
            for hashes in word_hashes
        ]

    def sketch(self, kmers: np.ndarray) -> np.ndarray:
        """Return one text's sketch keys as signed 64-bit integers. Keys from different permutations never match."""
        keys = mix64(np.arange(1, self.n_keys + 1, dtype=np.uint64)) | np.uint64(1)
        n_selected = min(self.kmers_per_key, len(kmers))
        batch_size = max(1, MAX_CELLS // len(kmers))
        selected = [
            np.sort(
                np.argpartition(
                    keys[start : start + batch_size, None] * kmers, n_selected - 1
                )[:, :n_selected]
            )
            for start in range(0, self.n_keys, batch_size)
        ]
        for positions in np.concatenate(selected).T:
            keys = combine_hashes(keys, kmers[positions])
        return keys.view(np.int64)

    def aligns(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two texts meet the similarity threshold, using a banded alignment of their shared k-mers.

        A path with at most ``slack`` unmatched k-mers stays within ``slack`` of the diagonal. Each row has exactly
        one match, so the optimal path is the longest increasing subsequence of the matches in that band.
        """
        min_matches = math.ceil(self.match_share * (len(left) + len(right)))
        left, right = (
            left[np.isin(left, right, assume_unique=True)],
            right[np.isin(right, left, assume_unique=True)],
        )
        slack = len(left) - min_matches
        if slack < 0 or np.count_nonzero(left == right) >= min_matches:
            return slack >= 0
        columns = np.empty(len(left), np.int64)
        columns[np.argsort(left)] = np.argsort(right)
        lis_tails: list[int] = []
        for column in columns[np.abs(columns - np.arange(len(left))) <= slack].tolist():
            insert_idx = bisect_left(lis_tails, column)
            lis_tails[insert_idx : insert_idx + 1] = [column]
        return len(lis_tails) >= min_matches


def tokenize_lowercase(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts.of(
        [text.decode().lower().encode() for text in texts], WHITESPACE_TABLE
    )


def _label_occurrences(kmers: np.ndarray) -> np.ndarray:
    order = np.argsort(kmers, kind="stable")
    sorted_kmers = kmers[order]
    positions = np.arange(len(kmers))
    is_first = np.concatenate([[True], sorted_kmers[1:] != sorted_kmers[:-1]])
    occurrence = np.empty_like(kmers)
    occurrence[order] = positions - np.maximum.accumulate(positions * is_first)
    return combine_hashes(kmers, occurrence)
