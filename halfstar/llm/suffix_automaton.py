"""A generalized suffix automaton over the words of benchmark items (Blumer et al., 1985 and 1987)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

ROOT_STATE = 0


class SuffixAutomaton:
    """Recognizes every word-level substring of every item, using at most two states per item word.

    An item's windows are its n-grams of ``window`` words, or the whole item if it is shorter.
    """

    def __init__(
        self, items: Sequence[tuple[str | None, Sequence[bytes]]], window: int
    ) -> None:
        self._edges: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for _, words in items:
            state = ROOT_STATE
            for word in words:
                state = self._extend(state, word)

        # Maps state -> window length -> items containing that window, for the states that represent windows.
        self._windows: dict[int, dict[int, set]] = defaultdict(dict)
        window_state = self._nearest(
            lambda state: self._longest[self._link[state]] < window
        )
        for item, words in items:
            length = min(window, len(words))
            for end, state, _ in self._longest_matches(words, window_state):
                if end >= length:
                    self._windows[window_state[state]].setdefault(length, set()).add(
                        item
                    )
        self._reporting = self._nearest(self._windows.__contains__)

    def find(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Return the ``start, end`` span of every window match in ``words``, and the items containing those windows."""
        spans, matched_windows = [], set()
        for end, state, match_length in self._longest_matches(words, self._reporting):
            while state := self._reporting[state]:
                for length in self._windows[state]:
                    if length <= match_length:
                        spans.append((end - length, end))
                        matched_windows.add((state, length))
                state = self._link[state]
        return spans, set().union(
            *(self._windows[state][length] for state, length in matched_windows)
        )

    def _longest_matches(
        self, words: Iterable[bytes], state_filter: Sequence[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``end, state, length`` of the longest match ending at each word, if ``state_filter[state]`` is nonzero."""
        edges = self._edges
        link = self._link
        longest = self._longest
        vocabulary = self._edges[ROOT_STATE]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in edges[state]:
                state = link[state]
                length = longest[state]
            state = edges[state][word]
            length += 1
            if state_filter[state]:
                yield end, state, length

    def _nearest(self, predicate) -> list[int]:
        """Map each state to the first on its suffix-link path (itself included) that satisfies ``predicate``, or the root."""
        nearest = [ROOT_STATE] * len(self._link)
        for state in sorted(range(1, len(nearest)), key=self._longest.__getitem__):
            nearest[state] = state if predicate(state) else nearest[self._link[state]]
        return nearest

    def _extend(self, state: int, word: bytes) -> int:
        """Get or create the state whose longest substring is that of ``state`` followed by ``word``."""
        if word in self._edges[state]:
            return self._solid_target(state, word)
        new_state = self._add_state({}, ROOT_STATE, self._longest[state] + 1)
        while state >= 0 and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: bytes) -> int:
        """Return the edge's target, cloning it first if it has longer substrings than those reached through this edge."""
        target = self._edges[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._edges[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, edges: dict[bytes, int], link: int, longest: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._longest.append(longest)
        return len(self._link) - 1
