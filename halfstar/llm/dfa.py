"""Compile multiple regular expressions into a single minimal DFA over bytes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import IGNORECASE
from re import _parser as syntax

import numpy as np

START_STATE = 0

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR_BYTE = b"\xff"
TEXT_BYTES = frozenset(range(255))

LANE_BYTES = 256


@dataclass(frozen=True)
class Dfa:
    """A deterministic finite automaton over bytes.

    ``transitions[state, byte]`` is the next state. Bit ``i`` of ``accepts[state]`` is set if pattern ``i`` matched.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def anchored(cls, patterns: Sequence[str]) -> Dfa:
        """Build a DFA that accepts a pattern when it matches the entire input consumed so far."""
        return _Nfa(patterns, backwards=False).determinise(restart=False).minimised()

    @classmethod
    def reverse_search(cls, patterns: Sequence[str]) -> Dfa:
        """Build a DFA that reads text in reverse and accepts a pattern at every byte where a match starts."""
        return _Nfa(patterns, backwards=True).determinise(restart=True).minimised()

    def minimised(self) -> Dfa:
        """Minimise with Moore's algorithm: partition states by accept mask, then refine by transitions until stable."""
        distinct_transitions = np.unique(self.transitions, axis=1)
        representatives, block_ids = _factorize_rows(self.accepts[:, None])
        while True:
            n_blocks = len(representatives)
            representatives, block_ids = _factorize_rows(
                np.column_stack([block_ids, block_ids[distinct_transitions]])
            )
            if len(representatives) == n_blocks:
                return Dfa(
                    block_ids[self.transitions[representatives]].astype(np.int32),
                    self.accepts[representatives],
                )

    def walk(
        self, data: bytes, start: int, state: int = START_STATE
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, state)`` after consuming each byte, beginning at ``start``."""
        next_state = self.transitions.item
        for offset in range(start, len(data)):
            state = next_state(state, data[offset])
            yield offset, state

    def scan(self, data: bytes) -> np.ndarray:
        """Return the state after each byte.

        The data is split into fixed-size lanes that are scanned together with vectorised operations, each
        speculatively from the start state. The beginning of each lane is then rescanned from its actual state until
        the two scans converge, which takes a few bytes.
        """
        lanes = np.frombuffer(
            data + SEPARATOR_BYTE * (-len(data) % LANE_BYTES), np.uint8
        ).reshape(-1, LANE_BYTES)
        lane_states = np.full(len(lanes), START_STATE, np.int32)
        states_by_step = np.empty(lanes.shape[::-1], np.int32)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            states_by_step[step] = lane_states = self.transitions.take(
                (lane_states << 8) + column
            )
        states = states_by_step.T.ravel()[: len(data)]

        verified_offset = 0
        for lane_start in range(LANE_BYTES, len(data), LANE_BYTES):
            if lane_start > verified_offset and states[lane_start - 1] != START_STATE:
                for verified_offset, actual_state in self.walk(
                    data, lane_start, states[lane_start - 1]
                ):
                    if states[verified_offset] == actual_state:
                        break
                    states[verified_offset] = actual_state
        return states

    def reachable_accepts(self) -> np.ndarray:
        """Return, for each state, a bitmask of the patterns it accepts now or could accept after more input."""
        reachable = self.accepts
        while (
            (
                updated := reachable
                | np.bitwise_or.reduce(reachable[self.transitions], axis=1)
            )
            != reachable
        ).any():
            reachable = updated
        return reachable


class _Nfa:
    """An NFA built with Thompson's construction.

    Supports literals, character classes, groups, ``(?i:...)``, alternation and greedy quantifiers.
    """

    def __init__(self, patterns: Sequence[str], backwards: bool) -> None:
        if len(patterns) > 63:
            raise ValueError("An automaton holds 63 patterns at most")
        self._backwards = backwards
        self._free_moves: list[list[int]] = [[]]
        self._byte_moves: dict[int, tuple[frozenset[int], int]] = {}
        self._accepts: dict[int, int] = {}
        for index, pattern in enumerate(patterns):
            parsed = syntax.parse(pattern.encode())
            accept_state = self._sequence(
                parsed, self._after(START_STATE), bool(parsed.state.flags & IGNORECASE)
            )
            self._accepts[accept_state] = 1 << index

    def determinise(self, restart: bool) -> Dfa:
        """Convert to a DFA by subset construction over byte equivalence classes."""
        byte_sets = {allowed for allowed, _ in self._byte_moves.values()} | {TEXT_BYTES}
        examples, byte_class = _factorize_rows(
            np.array([[b in allowed for allowed in byte_sets] for b in range(256)])
        )
        classes = {
            allowed: set(byte_class[list(allowed)].tolist()) for allowed in byte_sets
        }
        edges = {
            state: (classes[allowed], self._closure(dst))
            for state, (allowed, dst) in self._byte_moves.items()
        }

        subsets = [self._closure(START_STATE)]
        restart_states = subsets[0] if restart else frozenset()
        subset_ids = {subsets[0]: START_STATE}
        transition_rows = []
        for subset in subsets:
            closures_by_class = defaultdict(list)
            for state in subset & edges.keys():
                for class_id in edges[state][0]:
                    closures_by_class[class_id].append(edges[state][1])
            targets = [
                restart_states.union(*closures_by_class[class_id])
                for class_id in range(len(examples))
            ]
            for target in targets:
                if subset_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            transition_rows.append([subset_ids[target] for target in targets])
        accepts = [
            sum(self._accepts.get(state, 0) for state in subset) for subset in subsets
        ]
        return Dfa(
            np.array(transition_rows)[:, byte_class], np.array(accepts, np.int64)
        )

    def _closure(self, state: int) -> frozenset[int]:
        visited, stack = set(), [state]
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self._free_moves[state]
        return frozenset(
            state
            for state in visited
            if state in self._byte_moves or state in self._accepts
        )

    def _after(self, *states: int) -> int:
        """Add and return a new state with an epsilon transition from each of ``states``."""
        self._free_moves.append([])
        for state in states:
            self._free_moves[state].append(len(self._free_moves) - 1)
        return len(self._free_moves) - 1

    def _sequence(self, nodes: Sequence, state: int, ignore_case: bool) -> int:
        for operator, operand in reversed(nodes) if self._backwards else nodes:
            state = self._part(operator, operand, self._after(state), ignore_case)
        return state

    def _part(self, operator, operand, state: int, ignore_case: bool) -> int:
        match operator:
            case syntax.SUBPATTERN:
                _, add_flags, del_flags, nodes = operand
                return self._sequence(
                    nodes,
                    state,
                    bool(ignore_case or add_flags & IGNORECASE)
                    and not del_flags & IGNORECASE,
                )
            case syntax.BRANCH:
                return self._after(
                    *(self._sequence(nodes, state, ignore_case) for nodes in operand[1])
                )
            case syntax.MAX_REPEAT:
                min_repeats, max_repeats, nodes = operand
                for _ in range(min_repeats):
                    state = self._sequence(nodes, state, ignore_case)
                if max_repeats == syntax.MAXREPEAT:
                    loop_state = self._after(state)
                    self._free_moves[
                        self._sequence(nodes, loop_state, ignore_case)
                    ].append(loop_state)
                    return self._after(loop_state)
                for _ in range(max_repeats - min_repeats):
                    state = self._after(
                        state, self._sequence(nodes, state, ignore_case)
                    )
                return state
        self._byte_moves[state] = (
            _byte_set(operator, operand, ignore_case),
            self._after(),
        )
        return self._byte_moves[state][1]


def _byte_set(operator, operand, ignore_case: bool) -> frozenset[int]:
    match operator:
        case syntax.LITERAL:
            return _byte_set(syntax.RANGE, (operand, operand), ignore_case)
        case syntax.NOT_LITERAL:
            return TEXT_BYTES - _byte_set(syntax.LITERAL, operand, ignore_case)
        case syntax.ANY:
            return TEXT_BYTES - set(b"\n")
        case syntax.RANGE:
            range_bytes = bytes(range(operand[0], operand[1] + 1))
            return TEXT_BYTES.intersection(
                range_bytes + range_bytes.swapcase() if ignore_case else range_bytes
            )
        case syntax.IN if operand[0][0] == syntax.NEGATE:
            return TEXT_BYTES - _byte_set(syntax.IN, operand[1:], ignore_case)
        case syntax.IN:
            return frozenset().union(
                *(_byte_set(*member, ignore_case) for member in operand)
            )
    raise ValueError(f"{operator} cannot be compiled into an automaton")


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct rows in order of appearance, returning the first index of each code and the code of each row."""
    code_by_row: dict[bytes, int] = {}
    codes = np.array(
        [code_by_row.setdefault(row.tobytes(), len(code_by_row)) for row in rows]
    )
    return np.unique(codes, return_index=True)[1], codes
