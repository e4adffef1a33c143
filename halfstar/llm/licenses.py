"""Detect license texts and notices using the Dice coefficient over word bigrams.

A notice is usually a few words in a long document, so templates are compared with spans rather than the whole text.
A candidate span runs from any of the template's bigrams to any later one. For sets of sizes a and b, the coefficient
is at most 2 min(a, b) / (a + b). This bound prunes most templates and spans before they are compared.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from halfstar.llm.license_templates import (
    SPELLING_NORMALIZATIONS,
    TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from halfstar.llm.tasks import apply_text_kernel
from halfstar.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    code_point_offsets,
    ngram_hashes,
)

MIN_DICE = 0.9

# Minimum number of shared bigrams for a match to count as quoted license text rather than just a mention.
MIN_WORDING = 20

PREFILTER_BITS = 20

FINDINGS_SCHEMA = (
    "license STRING, terms STRING, dice DOUBLE, "
    "matches ARRAY<STRUCT<license: STRING, start: BIGINT, end: BIGINT, dice: DOUBLE>>"
)

# Typographic quotes, dashes, the no-break space and the copyright sign are word separators, like ASCII punctuation.
UNICODE_PUNCTUATION = tuple(mark.encode() for mark in "‘’“”‐‑–— ©")

# Version prefixes and suffixes to ignore: "version 3", "v3.0" and the "v3" in "GPLv3" all normalize to "3".
VERSION_PREFIX_PATTERN = re.compile(
    rb"v(?:(?<![a-z0-9]v)|(?<=plv)|(?<=fdlv))(?:ersion)?(?=[.\s]*[0-9])"
)
POINT_ZERO_PATTERN = re.compile(rb"\.0(?<=[0-9]\.0)(?![0-9a-z])")


class LicenseMatch(NamedTuple):
    """A template match from word index ``first`` to ``last``, with ``shared`` bigrams in common."""

    template: LicenseTemplate
    first: int
    last: int
    shared: int
    dice: float


class LicenseMatcher:
    """Match texts against license templates, stored as sets of bigram hashes in ascending order of size."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float) -> None:
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        self._min_dice = min_dice
        self._size_ratio = (2 - min_dice) / min_dice + 1e-9
        self._spellings = TokenizedTexts.of(
            [" ".join(pair).encode() for pair in SPELLING_NORMALIZATIONS.items()],
            ALPHANUMERIC_TABLE,
        ).by_text()
        bigram_sets = [
            frozenset(self._bigrams([template.text.encode()])[1].tolist())
            for template in templates
        ]
        if not (bigram_sets and all(bigram_sets)):
            raise ValueError("There must be templates, each of two words or more")
        self._templates = sorted(
            zip(templates, bigram_sets), key=lambda entry: len(entry[1])
        )
        self._sizes = sorted(map(len, bigram_sets))
        self._known = np.array(sorted(frozenset().union(*bigram_sets)), np.uint64)

    def __call__(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield one :data:`FINDINGS_SCHEMA` row per text."""
        words, bigrams = self._bigrams(texts)
        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        prefilter[self._known >> np.uint64(64 - PREFILTER_BITS)] = True
        hits = np.flatnonzero(prefilter[bigrams >> np.uint64(64 - PREFILTER_BITS)])
        hits = hits[
            np.isin(bigrams[hits], self._known) & ~np.isin(hits + 1, words.bounds)
        ]
        for text_idx, text_hits in enumerate(
            np.split(hits, np.searchsorted(hits, words.bounds[1:-1]))
        ):
            yield _build_result_row(
                texts[text_idx],
                self._best_in(text_hits, bigrams),
                words,
                words.text_starts[text_idx],
            )

    def _bigrams(self, texts: list[bytes]) -> tuple[TokenizedTexts, np.ndarray]:
        words = TokenizedTexts.of(list(map(_normalize_text, texts)), ALPHANUMERIC_TABLE)
        for variant, canonical in self._spellings:
            words.hashes[words.hashes == variant] = canonical
        return words, ngram_hashes(words.hashes, 2)

    def _best_in(self, hits: np.ndarray, bigrams: np.ndarray) -> list[LicenseMatch]:
        """Return a text's non-overlapping matches, given the positions of its known bigrams.

        When matches overlap, keep the one with the highest ``shared * dice``.
        """
        bigram_by_position = dict(zip(hits.tolist(), bigrams[hits].tolist()))
        text_bigrams = set(bigram_by_position.values())
        n_candidates = bisect_right(self._sizes, len(text_bigrams) * self._size_ratio)
        matches = []
        for template, template_bigrams in self._templates[:n_candidates]:
            if len(template_bigrams & text_bigrams) * self._size_ratio < len(
                template_bigrams
            ):
                continue
            positions = [
                position
                for position, bigram in bigram_by_position.items()
                if bigram in template_bigrams
            ]
            for region in _split_candidate_regions(
                positions, bigrams, int(len(template_bigrams) * (self._size_ratio - 1))
            ):
                if len(region) * self._size_ratio >= len(template_bigrams):
                    matches += self._compare(
                        template,
                        template_bigrams,
                        region[0],
                        bigrams[region[0] : region[-1] + 1],
                    )
        covered_positions, selected = set(), []
        for match in sorted(
            matches,
            key=lambda match: (-match.shared * match.dice, match.last - match.first),
        ):
            if covered_positions.isdisjoint(range(match.first, match.last)):
                covered_positions.update(range(match.first, match.last))
                selected.append(match)
        return sorted(selected, key=lambda match: match.first)

    def _compare(
        self,
        template: LicenseTemplate,
        template_bigrams: frozenset[int],
        offset: int,
        region: np.ndarray,
    ) -> list[LicenseMatch]:
        """Return the spans in a region that match the template.

        Spans contain only complete runs of template bigrams, because a partial run never scores higher.
        """
        bigrams = region.tolist()
        max_size = int(len(template_bigrams) * self._size_ratio)
        # Distinct bigrams from ``start`` onward, nearest last. Template bigrams map to the end of their nearest run.
        lookahead, run_end, matches = {}, len(bigrams), {}
        for start in reversed(range(len(bigrams))):
            lookahead.pop(bigrams[start], None)
            lookahead[bigrams[start]] = run_end
            if bigrams[start] not in template_bigrams:
                run_end = start
            elif start == 0 or bigrams[start - 1] not in template_bigrams:
                nearest = enumerate(islice(reversed(lookahead), max_size), 1)
                candidates = (
                    (size, lookahead[bigram])
                    for size, bigram in nearest
                    if bigram in template_bigrams
                )
                for n_shared, (size, end) in enumerate(candidates, 1):
                    if (
                        dice := 2 * n_shared / (size + len(template_bigrams))
                    ) >= self._min_dice:
                        matches[start, end] = LicenseMatch(
                            template, offset + start, offset + end, n_shared, dice
                        )
        return list(matches.values())


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Annotate each document with its license matches and its primary license.

    ``matches`` is an array of ``license, start, end, dice``, with offsets in code points. Matching ignores case,
    punctuation, whitespace, version formatting and a few spelling variants. The ``license``, ``terms`` and ``dice``
    columns describe the license with the most quoted text. Ties, including those between mentions, go to the most
    restrictive license, then the closest match, then the first. "All rights reserved" is chosen only if no other
    license matches.

    Texts are searched in full. A text with no match, including a null or empty text, gets nulls and an empty array.
    Duplicate rows are preserved, the four output columns overwrite existing columns with the same names, and empty
    input produces empty output.
    """
    return apply_text_kernel(docs, FINDINGS_SCHEMA, LicenseMatcher(templates, min_dice))


def _split_candidate_regions(
    positions: list[int], bigrams: np.ndarray, max_gap: int
) -> Iterator[list[int]]:
    """Split sorted positions wherever more than ``max_gap`` distinct bigrams lie between two consecutive ones."""
    start = 0
    for end in range(1, len(positions) + 1):
        if (
            end == len(positions)
            or len(set(bigrams[positions[end - 1] + 1 : positions[end]].tolist()))
            > max_gap
        ):
            yield positions[start:end]
            start = end


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and replace ignored characters with spaces, preserving each word's byte offset."""
    for mark in () if text.isascii() else UNICODE_PUNCTUATION:
        text = text.replace(mark, b" " * len(mark))
    return POINT_ZERO_PATTERN.sub(
        b"  ",
        VERSION_PREFIX_PATTERN.sub(lambda match: b" " * len(match[0]), text.lower()),
    )


def _select_best_match(matches: list[LicenseMatch]) -> LicenseMatch:
    quoted_bigram_counts = Counter()
    for match in matches:
        quoted_bigram_counts[match.template.license] += match.shared * (
            match.shared >= MIN_WORDING
        )

    def ranking_key(match: LicenseMatch) -> tuple:
        spdx_id = match.template.license
        category = match.template.terms
        return (
            category != "reserved",
            quoted_bigram_counts[spdx_id],
            LICENSE_CATEGORIES.index(category),
            match.shared >= MIN_WORDING,
            match.dice,
        )

    return max(matches, key=ranking_key)


def _build_result_row(
    text: bytes, matches: list[LicenseMatch], words: TokenizedTexts, text_start: int
) -> tuple:
    if not matches:
        return None, None, None, []
    best_match = _select_best_match(matches)
    char_offsets = code_point_offsets(text)
    spans = []
    for template, first, last, _, dice in matches:
        start = words.starts[first] - text_start
        end = words.ends[last] - text_start
        if zero_suffix := POINT_ZERO_PATTERN.match(text, end):
            end = zero_suffix.end()
        spans.append((template.license, char_offsets[start], char_offsets[end], dice))
    return (
        best_match.template.license,
        best_match.template.terms,
        best_match.dice,
        spans,
    )
