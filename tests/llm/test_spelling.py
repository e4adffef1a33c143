"""Test spelling groups against a brute-force reference that tries every single edit of every word."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs, spelling
from halfstar.llm.position_index import PositionIndex
from halfstar.llm.spelling import count_words, group_spellings, extract_words
from halfstar.operators.frames import create_small_df
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    table,
    to_sorted_tuples,
)


def runs_of(content: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", content or "")
    ]


def generate_edits(word: str, alphabet: set[str]) -> set[str]:
    splits = [
        (word[:i], word[i + n_deleted :])
        for i in range(len(word) + 1)
        for n_deleted in (0, 1)
    ]
    return {
        prefix + letter + suffix
        for prefix, suffix in splits
        for letter in ("", *alphabet)
    } - {word}


def groups(counts: dict[str, int]) -> list[tuple]:
    alphabet = set("".join(counts))
    corrections = {}
    neighbor_counts = {}
    for word, n in counts.items():
        neighbors = [
            candidate
            for candidate in generate_edits(word, alphabet)
            if candidate in counts
        ]
        best, neighbor_counts[word] = min(
            neighbors, key=lambda neighbor: (-counts[neighbor], neighbor), default=None
        ), len(neighbors)
        corrections[word] = best if neighbors and counts[best] >= 5 * n else None

    def find_root(word: str) -> str:
        return word if corrections[word] is None else find_root(corrections[word])

    return to_sorted_tuples(
        (
            w,
            corrections[w],
            find_root(w),
            n,
            neighbor_counts[w],
            counts.get(corrections[w]),
        )
        for w, n in counts.items()
    )


def collect_spelling_groups(spark, rows, **options) -> list[tuple]:
    return to_sorted_tuples(
        group_spellings(
            create_small_df(spark, rows, "word STRING, n BIGINT"), **options
        )
    )


def test_job_matches_brute_force(spark, larger_dir):
    counts = Counter(word for row in table(larger_dir) for word in runs_of(row["text"]))
    expected = groups(
        {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    )
    assert any(correction for _, correction, *_ in expected)
    assert to_sorted_tuples(jobs.spelling_variants(spark, larger_dir)) == expected


@pytest.mark.parametrize("block_words", [3, 4096])
def test_counts_each_pair_once_in_dense_vocabulary(spark, either_join, block_words):
    rng = random.Random(1)
    words = [
        "".join(letters)
        for length in range(8)
        for letters in product("aé😀", repeat=length)
    ]
    counts = {
        word: 5 ** rng.randrange(6)
        for word in words
        if len(word) < 3 or rng.random() < 0.4
    }
    assert collect_spelling_groups(
        spark, counts.items(), block_words=block_words
    ) == groups(counts)


def test_block_size_is_bounded_for_words_with_common_affixes(spark):
    counts = {
        f"commonbeginning{''.join(letters)}end": 5
        for letters in product("abcde", repeat=5)
    }
    blocks_df = spelling._build_blocks(
        create_small_df(spark, counts.items(), "word STRING, n BIGINT"), block_words=100
    )
    assert (
        max(
            row["count"]
            for row in blocks_df.groupBy(*spelling.BLOCKING_KEYS).count().collect()
        )
        <= 100
    )
    assert collect_spelling_groups(spark, counts.items(), block_words=100) == groups(
        counts
    )


def test_long_correction_chain_resolves_to_single_root(spark):
    counts = {"b" * step + "a" * (20 - step): 5**step for step in range(21)}
    assert {row[2] for row in collect_spelling_groups(spark, counts.items())} == {
        "b" * 20
    }


def test_handles_ties_duplicates_nulls_and_very_long_words(spark):
    long_word = "xy" * 20_000
    rows = [
        ("cat", 2),
        ("bat", 4),
        ("bat", 6),
        ("äat", 10),
        (None, 9),
        ("hat", None),
        (long_word, 1),
        (long_word[1:], 5),
    ]
    assert collect_spelling_groups(spark, rows) == to_sorted_tuples(
        [
            ("cat", "bat", "bat", 2, 2, 10),
            ("bat", None, "bat", 10, 2, None),
            ("äat", None, "äat", 10, 2, None),
            (long_word, long_word[1:], long_word[1:], 1, 1, 5),
            (long_word[1:], None, long_word[1:], 5, 1, None),
        ]
    )


def test_extracts_words_from_edge_case_rows(spark, odd_docs, no_docs):
    expected = [
        (doc_id, word)
        for doc_id, content, *_ in make_edge_case_rows()
        for word in runs_of(content)
        if len(word) >= 3
    ]
    assert to_sorted_tuples(extract_words(odd_docs, min_letters=3)) == to_sorted_tuples(
        expected
    )
    assert to_sorted_tuples(
        extract_words(make_documents(spark, ["ÉCOLES×A1 short"]))
    ) == [(0, "Écoles×a")]
    assert group_spellings(count_words(extract_words(no_docs))).collect() == []


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.text("ab", max_size=6), min_size=1, max_size=80, unique=True))
def test_index_returns_exactly_the_words_at_edit_distance_one(words):
    index = PositionIndex(words)
    for word in words:
        neighbors = {
            candidate for i, candidate in enumerate(words) if index.near(word) >> i & 1
        }
        assert neighbors == generate_edits(word, set("ab")) & set(words)
