"""Bitmap filter that prunes most dissimilar pairs with no false negatives (Sandes, Teodoro and Melo, 2020).

A fingerprint uses a few bits per k-mer, and each k-mer of a text toggles one bit. Shared k-mers cancel under XOR, so
the Hamming distance between two fingerprints is a lower bound on the number of k-mers in which the texts differ. The
bound still holds after both fingerprints are XOR-folded to a shorter length.
"""

from collections.abc import Iterator

import numpy as np

BITS_PER_KMER = 2
WORD_BITS = 64

# The coarse first-pass comparison needs only this many bits per difference allowed for a typical pair.
BITS_PER_DIFFERENCE = 4


def fingerprint(kmers: np.ndarray) -> bytes:
    return _parity_bitmap(
        kmers, WORD_BITS * _word_count_for_bits(BITS_PER_KMER * len(kmers))
    ).tobytes()


def without(whole: bytes, kmers: np.ndarray) -> bytes:
    """Return the fingerprint ``whole`` with the given subset of its k-mers removed."""
    return (
        np.frombuffer(whole, np.uint8) ^ _parity_bitmap(kmers, 8 * len(whole))
    ).tobytes()


def find_candidate_groups(
    match_fraction: float, rows: list[dict]
) -> Iterator[tuple[int, dict]]:
    """Yield ``(group_id, row)`` for rows with a candidate match in another component. Candidates share a group id.

    Rows have ``component, size, n_shared, fingerprint``. Probe rows (``searches`` is true) are compared against the
    remaining, build-side rows.
    """
    rows = sorted(rows, key=lambda row: row["searches"])
    n_build = sum(not row["searches"] for row in rows)
    components = np.array([row["component"] for row in rows])
    # For two similar texts, the difference between their shared k-mers is at most the sum of their slack values.
    slack = np.array(
        [row["n_shared"] - 2 * match_fraction * row["size"] for row in rows]
    )
    bitmaps = [np.frombuffer(row["fingerprint"], np.uint64) for row in rows]
    n_words = min(map(len, bitmaps))
    fine = np.stack([_xor_fold(bitmap, n_words) for bitmap in bitmaps])
    coarse = _xor_fold(
        fine,
        min(n_words, _word_count_for_bits(BITS_PER_DIFFERENCE * 2 * np.median(slack))),
    ).T.copy()

    group_ids = np.arange(len(rows))
    for probe in range(n_build, len(rows)):
        max_dist = slack[:n_build] + slack[probe]
        is_close = (
            np.bitwise_count(coarse[:, :n_build] ^ coarse[:, [probe]]).sum(
                axis=0, dtype=np.int32
            )
            <= max_dist
        )
        candidates = np.flatnonzero(
            is_close & (components[:n_build] != components[probe])
        )
        candidates = candidates[
            np.bitwise_count(fine[candidates] ^ fine[probe]).sum(axis=1)
            <= max_dist[candidates]
        ]
        if len(candidates):
            group_ids[np.isin(group_ids, group_ids[candidates])] = probe
    return (
        (int(group_ids[i]), rows[i])
        for i in np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    )


def _parity_bitmap(kmers: np.ndarray, n_bits: int) -> np.ndarray:
    return np.packbits(np.bincount(kmers % n_bits, minlength=n_bits) % 2)


def _word_count_for_bits(n_bits: float) -> int:
    """Return the smallest power-of-two word count that holds ``n_bits`` bits."""
    return 1 << (max(0, int(n_bits) - 1) // WORD_BITS).bit_length()


def _xor_fold(words: np.ndarray, n_words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(words.reshape(*words.shape[:-1], -1, n_words), axis=-2)
