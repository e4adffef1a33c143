"""Exact k-mer overlap counts between the texts of a block, at a cost that scales with how much they differ.

A *majority* k-mer occurs in more than half of the block's texts. Each text is indexed by its deviations: the majority
k-mers it is missing and the minority k-mers it shares with another text. Near-duplicates have few deviations
regardless of their length.
"""

import numpy as np


class OverlapIndex:
    """Inverted index of deviations, no larger than its input. K-mers must be unique within each text."""

    def __init__(self, kmers: list[np.ndarray]) -> None:
        n_texts = len(kmers)
        text_ids = np.repeat(np.arange(n_texts), list(map(len, kmers)))
        _, kmer_ids, doc_freqs = np.unique(
            np.concatenate(kmers), return_inverse=True, return_counts=True
        )
        is_majority = 2 * doc_freqs > n_texts
        majority_ids = np.flatnonzero(is_majority)
        majority_mask = is_majority[kmer_ids]

        is_missing = np.ones((len(majority_ids), n_texts), bool)
        is_missing[
            (np.cumsum(is_majority) - 1)[kmer_ids[majority_mask]],
            text_ids[majority_mask],
        ] = False
        missing_idx, missing_text_ids = np.nonzero(is_missing)
        self._n_usual = len(majority_ids)
        self._n_lacked = np.bincount(missing_text_ids, minlength=n_texts)

        is_extra = ~majority_mask & (doc_freqs[kmer_ids] > 1)
        deviations = np.append(majority_ids[missing_idx], kmer_ids[is_extra])
        postings = np.append(missing_text_ids, text_ids[is_extra])
        self._deviations, self._text_starts = _sort_by_group(
            deviations, postings, n_texts
        )
        self._owners, self._deviation_starts = _sort_by_group(
            postings, deviations, len(doc_freqs)
        )

    def of(self, text_id: int) -> np.ndarray:
        """Return the number of k-mers each other text shares with ``text_id``. Its own entry is undefined."""
        deviations = self._deviations[
            self._text_starts[text_id] : self._text_starts[text_id + 1]
        ]
        starts = self._deviation_starts[deviations]
        lengths = self._deviation_starts[deviations + 1] - starts
        posting_idx = np.repeat(
            starts + lengths - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        n_shared_deviations = np.bincount(
            self._owners[posting_idx], minlength=len(self._n_lacked)
        )
        return (
            self._n_usual
            - self._n_lacked[text_id]
            - self._n_lacked
            + n_shared_deviations
        )


def _sort_by_group(
    values: np.ndarray, groups: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values sorted by group and the start offset of each group."""
    return values[np.argsort(groups, kind="stable")], np.append(
        0, np.bincount(groups, minlength=n_groups).cumsum()
    )
