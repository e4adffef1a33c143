"""Bit-sliced index that finds all words in a block at edit distance 1 from a query word, in one pass over the query.

Bit ``i`` of each bitset represents word ``i`` of the block, so each recurrence step processes all words in parallel.
"""

from collections import defaultdict
from collections.abc import Sequence


class PositionIndex:
    """Maps each position and character to the bitset of words with that character at that position."""

    def __init__(self, words: Sequence[str]):
        self._everyone = (1 << len(words)) - 1
        self.of_length: dict[int, int] = defaultdict(int)
        # Pad both ends with an empty slice so that every position has a left and a right neighbour.
        self._slices: list[dict[str, int]] = [
            {} for _ in range(max(map(len, words)) + 2)
        ]
        for word_idx, word in enumerate(words):
            bit = 1 << word_idx
            self.of_length[len(word)] |= bit
            for bitsets, char in zip(self._slices[1:], word):
                bitsets[char] = bitsets.get(char, 0) | bit

    def near(self, word: str, at_end: bool = True) -> int:
        """Return the bitset of words one insertion, deletion or substitution away from ``word``, which must be indexed.

        If ``at_end`` is false, exclude words that differ only by adding or removing a trailing character.
        """
        equal = self._everyone
        diverged = 0
        substituted = 0
        longer = 0
        shorter = 0
        for char, prev_slice, curr_slice, next_slice in zip(
            word, self._slices, self._slices[1:], self._slices[2:]
        ):
            char_matches = curr_slice.get(char, 0)
            shorter = (shorter | diverged) & prev_slice.get(char, 0)
            diverged = equal & ~char_matches
            substituted = substituted & char_matches | diverged
            longer = (longer | diverged) & next_slice.get(char, 0)
            equal &= char_matches
        if at_end:
            longer = longer | equal
            shorter = shorter | diverged
        by_length, length = self.of_length, len(word)
        return (
            shorter & by_length[length - 1]
            | substituted & by_length[length]
            | longer & by_length[length + 1]
        )


def lowest_set_bit(members: int) -> int:
    """Return the index of the lowest set bit in a non-empty bitset."""
    return (members & -members).bit_length() - 1
