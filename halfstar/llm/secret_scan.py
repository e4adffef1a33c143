"""Detect and redact credentials, with all rules compiled into a single automaton.

A single reverse pass over the bytes finds every position where a match of any rule starts. An anchored automaton then
scans forward from only those positions to find where each match ends. Neither pass slows down as rules are added, and
no input can cause backtracking.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import nest_row, unnest_row_with_text
from halfstar.llm.dfa import SEPARATOR_BYTE, Dfa
from halfstar.llm.tasks import apply_text_kernel
from halfstar.llm.words import code_point_offsets, merge_spans

PLACEHOLDER = "[REDACTED]"

FINDINGS_SCHEMA = (
    "secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>, redacted STRING"
)


@dataclass(frozen=True)
class SecretRule:
    """Matches ``context`` followed by ``secret``. A match is reported if the secret is at least ``min_bytes`` long.

    Length is checked separately because each counted repetition multiplies the number of automaton states.
    """

    kind: str
    secret: str
    min_bytes: int = 1
    context: str = ""


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n\t ]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 32),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", 24, "Bearer "),
)


class SecretScanner:
    """Compiles rules into DFAs and finds each rule's non-overlapping, leftmost-longest matches."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = tuple(rules)
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self._search = Dfa.reverse_search(patterns)
        if self._search.accepts[0]:
            raise ValueError("A rule must not match the empty text")
        self._extent = Dfa.anchored([*patterns, *(rule.context for rule in rules)])
        self._alive = self._extent.reachable_accepts().tolist()

    def __call__(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield one :data:`FINDINGS_SCHEMA` row per text."""
        data = SEPARATOR_BYTE.join(texts)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        matches_by_text = [[] for _ in texts]
        for kind, *offsets in self._matches(data):
            text = np.searchsorted(text_starts, offsets[0], side="right") - 1
            matches_by_text[text].append(
                (kind, *(offset - text_starts[text] for offset in offsets))
            )
        for text, matches in zip(texts, matches_by_text):
            yield _build_result_row(text, matches) if matches else ([], None)

    def _matches(self, data: bytes) -> Iterator[tuple[str, int, int, int]]:
        """Yield ``kind, start, secret_start, end`` with byte offsets, sorted by start and then by rule order."""
        states = self._search.scan(data[::-1])[::-1]
        starts = np.flatnonzero((self._search.accepts != 0)[states])
        match_ends = [0] * len(self._rules)
        for start, rule_mask in zip(
            starts.tolist(), self._search.accepts[states[starts]].tolist()
        ):
            for rule_idx, rule in enumerate(self._rules):
                if rule_mask >> rule_idx & 1 and start >= match_ends[rule_idx]:
                    secret_start, match_ends[rule_idx] = self._longest(
                        data, start, rule_idx
                    )
                    if match_ends[rule_idx] - secret_start >= rule.min_bytes:
                        yield rule.kind, start, secret_start, match_ends[rule_idx]

    def _longest(self, data: bytes, start: int, rule_idx: int) -> tuple[int, int]:
        """Return the end offsets of the longest matches of a rule's context and of the full rule."""
        context_end = secret_start = end = start
        for offset, state in self._extent.walk(data, start):
            if not self._alive[state] >> rule_idx & 1:
                break
            accept_mask = self._extent.accepts.item(state) >> rule_idx
            if accept_mask & 1:
                secret_start, end = context_end, offset + 1
            if accept_mask >> len(self._rules) & 1:
                context_end = offset + 1
        return secret_start, end


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``, a list of ``kind, start, end`` with code point offsets, and ``redacted`` to each document.

    The list is sorted by start, with ties broken by rule order. Spans include their context, and spans from different
    rules may overlap. A match that is too short is not reported but still consumes its input for that rule.
    ``redacted`` is the text with each secret replaced by a placeholder, or null if no secrets were found.

    Texts are scanned in full, and null or empty texts have no secrets. Duplicate rows are preserved, existing
    ``secrets`` and ``redacted`` columns are overwritten, and empty input produces empty output.
    """
    return apply_text_kernel(docs, FINDINGS_SCHEMA, SecretScanner(rules))


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each secret with a placeholder. Rows without secrets, including null texts, are returned unchanged."""
    return unnest_row_with_text(
        find_secrets(nest_row(docs, "text"), rules), F.col("redacted")
    )


def _build_result_row(
    text: bytes, matches: list[tuple[str, int, int, int]]
) -> tuple[list[tuple], str]:
    char_offsets = code_point_offsets(text)
    secret_spans = merge_spans(
        (secret_start, end) for _, _, secret_start, end in matches
    )
    boundaries = [0, *(offset for span in secret_spans for offset in span), len(text)]
    redacted = PLACEHOLDER.join(
        text[start:end].decode(errors="ignore")
        for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return [
        (kind, char_offsets[start], char_offsets[end])
        for kind, start, _, end in matches
    ], redacted
