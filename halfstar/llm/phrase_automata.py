"""Verify repeated passages within a shard of texts and locate all occurrences with an Aho-Corasick automaton."""

from collections.abc import Sequence

import ahocorasick
import numpy as np

from halfstar.llm.words import mix64, ngram_hashes

# Automaton traversal recurses to the depth of the longest key, so longer passages are split into chunks.
PIECE_WINDOWS = 2048


def find_repeated_windows(
    doc_ids: Sequence[int], texts: Sequence[bytes], window_size: int
) -> list[np.ndarray]:
    """Return a mask per text of the windows inside a passage that also occurs in a text with a lower ID.

    The texts must be sorted by ID. Hashes are only used to generate candidate passages. The automaton matches the
    actual words, so hash collisions cannot cause false positives.
    """
    vocab: dict[bytes, int] = {}
    encoded_texts = [
        tuple([vocab.setdefault(word, len(vocab)) for word in text.split()])
        for text in texts
    ]
    passages = _find_recurring_passages(doc_ids, encoded_texts, window_size)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage_id, passage in enumerate(passages):
        automaton.add_word(passage, passage_id)
    automaton.make_automaton()

    first_seen: dict[int, int] = {}
    repeat_masks = []
    for doc_id, word_ids in zip(doc_ids, encoded_texts):
        match_ends = np.zeros(max(0, len(word_ids) - window_size + 1), np.int64)
        for last_idx, passage_id in (
            automaton.iter(word_ids) if passages and len(match_ends) else ()
        ):
            if first_seen.setdefault(passage_id, doc_id) < doc_id:
                match_ends[last_idx + 1 - len(passages[passage_id])] = last_idx + 1
        repeat_masks.append(
            np.maximum.accumulate(match_ends)
            >= np.arange(len(match_ends)) + window_size
        )
    return repeat_masks


def _find_recurring_passages(
    doc_ids: Sequence[int], encoded_texts: Sequence[tuple], window_size: int
) -> list[tuple]:
    """Return the distinct runs of repeated windows that are consecutive both in a text and at their first occurrence.

    Runs are split at fixed positions in the first occurrence, so duplicates produce identical chunks. Every window
    is fully contained in one chunk.
    """
    lengths = np.array(list(map(len, encoded_texts)))
    word_ids = np.concatenate([np.array(text, np.uint64) for text in encoded_texts])
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + window_size <= np.repeat(np.cumsum(lengths), lengths)
    )
    _, first_idx, inverse = np.unique(
        ngram_hashes(mix64(word_ids), window_size)[starts],
        return_index=True,
        return_inverse=True,
    )
    origins = starts[first_idx[inverse]]
    word_doc_ids = np.repeat(doc_ids, lengths)
    is_repeat = word_doc_ids[origins] < word_doc_ids[starts]
    starts = starts[is_repeat]
    origins = origins[is_repeat]

    is_run_start = (np.diff(starts, prepend=-2) != 1) | (
        np.diff(origins, prepend=-2) != 1
    )
    run_starts = np.flatnonzero(is_run_start | (origins % PIECE_WINDOWS == 0))
    runs = set(
        zip(
            origins[run_starts].tolist(),
            np.diff(run_starts, append=len(starts)).tolist(),
        )
    )
    return list(
        {
            tuple(word_ids[origin : origin + n_windows + window_size - 1].tolist())
            for origin, n_windows in runs
        }
    )
