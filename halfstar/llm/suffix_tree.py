"""Contexts, smoothing and pruning for a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Node 0 is the empty context, and a node's parent is its context without the oldest symbol. A *transition* is a context
and its next symbol, encoded as the integer ``node * n_symbols + symbol``. For a context that occurs ``n`` times, is
followed by ``t`` distinct symbols, and is followed ``c`` times by the given symbol::

    P(symbol | context) = (max(c - 1, 0) + (t + PRIOR_WEIGHT) * P(symbol | parent)) / (n + PRIOR_WEIGHT)

This is absolute discounting with a discount of 1, so transitions seen only once do not need to be stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from halfstar.llm.token_blocks import TokenBlock

# End-of-text symbol. As the oldest symbol of a context, it marks the start of the next text.
BOUNDARY_SYMBOL = 0

PRIOR_WEIGHT = 1.0


class LevelTransitions(NamedTuple):
    """A block's transitions for one context length.

    ``moves`` holds the sorted distinct transitions, ``counts`` their frequencies, and ``places`` their token positions,
    grouped in the same order.
    """

    moves: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, transitions: np.ndarray, positions: np.ndarray) -> LevelTransitions:
        """Group positions by transition. May modify ``transitions`` in place."""
        position_bits = int(positions.max(initial=0)).bit_length()
        if int(transitions.max(initial=0)).bit_length() + position_bits < 64:
            # Pack both into one integer, since a plain sort is several times faster than argsort.
            transitions <<= position_bits
            transitions |= positions
            transitions.sort()
            positions = transitions.astype(np.int32) & (1 << position_bits) - 1
            transitions >>= position_bits
        else:
            transitions, positions = (
                np.sort(transitions),
                positions[np.argsort(transitions)],
            )
        group_starts = np.flatnonzero(
            np.append(len(transitions) > 0, transitions[1:] != transitions[:-1])
        )
        return cls(
            transitions[group_starts],
            np.diff(group_starts, append=len(transitions)).astype(np.int32),
            positions,
        )


@dataclass(frozen=True)
class SuffixTree:
    """A probabilistic suffix tree stored as parallel arrays indexed by node.

    Each sorted word hash in ``alphabet`` has its own symbol, and out-of-vocabulary words share the last symbol.
    ``root`` holds the unigram probabilities. Nodes are sorted by ``spells``, the transition that forms each node's
    context. ``totals`` and ``branches`` hold each node's ``n`` and ``t``, and ``is_retained`` marks unpruned nodes.
    """

    alphabet: np.ndarray
    root: np.ndarray
    spells: np.ndarray
    parents: np.ndarray
    totals: np.ndarray
    branches: np.ndarray
    is_retained: np.ndarray
    depth: int = 0

    @classmethod
    def of_root(cls, alphabet: np.ndarray, root: np.ndarray) -> SuffixTree:
        return cls(
            alphabet,
            root,
            np.array([-1]),
            *np.zeros((3, 1), np.int64),
            np.array([True]),
        )

    @property
    def n_symbols(self) -> int:
        return len(self.root)

    def deepened(self, transitions: np.ndarray) -> SuffixTree:
        """Return the tree with a new level of contexts, formed by the given transitions from its deepest level.

        Contexts never cross a text boundary.
        """
        transitions = np.sort(
            transitions[transitions % self.n_symbols != BOUNDARY_SYMBOL]
            if self.depth
            else transitions
        )
        parents = (
            _find_sorted_indices(self._shortened(transitions), self.spells)
            if self.depth
            else np.zeros_like(transitions)
        )
        return replace(
            self,
            spells=np.append(self.spells, transitions),
            parents=np.append(self.parents, parents),
            totals=np.append(self.totals, np.zeros_like(transitions)),
            branches=np.append(self.branches, np.zeros_like(transitions)),
            is_retained=np.append(self.is_retained, np.ones(len(transitions), bool)),
            depth=self.depth + 1,
        )

    def pruned(self, keep_mask: np.ndarray) -> SuffixTree:
        """Return a tree that retains only the nodes selected by ``keep_mask`` and their suffixes."""
        is_retained = keep_mask.copy()
        for _ in range(self.depth):
            is_retained[self.parents[is_retained]] = True
        return replace(self, is_retained=is_retained)

    def retains(self, transitions: np.ndarray) -> np.ndarray:
        """Return a mask of the transitions that start from a retained context."""
        return self.is_retained[transitions // self.n_symbols]

    def symbols(self, block: TokenBlock) -> np.ndarray:
        return (
            _find_sorted_indices(block.words, self.alphabet) % self.n_symbols
        ).astype(np.int32)[block.tokens]

    def walk(self, symbols: np.ndarray) -> Iterator[LevelTransitions]:
        """Yield a block's transitions from the tree's contexts, including pruned ones, for each context length."""
        # A block ends with a boundary symbol, which wraps around to mark the start of its first text.
        nodes = np.roll(symbols, 1) + 1
        positions = np.arange(len(symbols), dtype=np.int32)
        for _ in range(self.depth):
            yield (
                level := LevelTransitions.of(
                    nodes * np.int64(self.n_symbols) + symbols[positions], positions
                )
            )
            nodes = np.repeat(
                _find_sorted_indices(level.moves, self.spells).astype(np.int32),
                level.counts,
            )
            nodes, positions = nodes[nodes >= 0], level.places[nodes >= 0] + 1

    def smoothed(
        self,
        transitions: np.ndarray,
        counts: np.ndarray,
        parent_probs: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return smoothed transition probabilities, or their leave-one-out estimates if ``left_out`` is 1."""
        nodes = transitions // self.n_symbols
        escape = self.branches[nodes] - left_out * (counts == 1) + PRIOR_WEIGHT
        return (np.maximum(counts - left_out - 1, 0) + escape * parent_probs) / (
            self.totals[nodes] - left_out + PRIOR_WEIGHT
        )

    def divergence_of_repeats(
        self, transitions: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each node's divergence from transitions seen more than once. The input must include their suffixes.

        The divergence is ``n`` times the Kullback-Leibler divergence from the parent, in nats. It uses leave-one-out
        estimates, since sparse contexts would otherwise overfit their few successors.
        """
        suffix_indices = _find_sorted_indices(self._shortened(transitions), transitions)
        parent_probs = probs = root_probs = self.root[transitions % self.n_symbols]
        for _ in range(self.depth):
            parent_probs = np.where(
                suffix_indices >= 0, probs[suffix_indices], root_probs
            )
            probs = self.smoothed(transitions, counts, parent_probs, left_out=1)
        return np.bincount(
            transitions // self.n_symbols,
            counts * np.log(probs / parent_probs),
            len(self.spells),
        )

    def divergence_of_singles(self, n_singletons: np.ndarray) -> np.ndarray:
        """Return the remaining divergence, given each node's number of transitions seen exactly once."""
        divergence = np.zeros(len(self.spells))
        nodes = np.flatnonzero(n_singletons)
        ones = np.ones_like(nodes)
        divergence[nodes] = n_singletons[nodes] * np.log(
            self.smoothed(nodes * self.n_symbols, ones, ones, left_out=1)
        )
        return divergence

    def _shortened(self, transitions: np.ndarray) -> np.ndarray:
        nodes, symbols = np.divmod(transitions, self.n_symbols)
        return self.parents[nodes] * self.n_symbols + symbols


def _find_sorted_indices(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an array of sorted distinct values, or -1 if it is absent."""
    indices = np.searchsorted(sorted_values[:-1], values)
    return (
        np.where(sorted_values[indices] == values, indices, -1)
        if len(sorted_values)
        else indices - 1
    )
