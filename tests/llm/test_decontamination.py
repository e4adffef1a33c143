"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs, window_sieve
from halfstar.llm.decontamination import decontaminate, find_contamination
from halfstar.llm.suffix_automaton import SuffixAutomaton
from halfstar.llm.window_sieve import WindowBloomFilter
from halfstar.operators.frames import create_small_df
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_rows,
    generate_words,
    table,
    text,
    to_sorted_tuples,
)


def reference_tokenize(content: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").encode().lower().decode()
    )


def build_ngram_index(items: list[tuple], window: int = 13) -> dict:
    ngram_index = defaultdict(lambda: defaultdict(set))
    for item_id, words in items:
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            ngram_index[length][tuple(words[start : start + length])].add(item_id)
    return ngram_index


def find_ngram_matches(words: list, ngram_index: dict) -> tuple[set, set]:
    positions, item_ids = set(), set()
    for length, ids_by_ngram in ngram_index.items():
        for start in range(len(words) - length + 1):
            if matched_ids := ids_by_ngram.get(tuple(words[start : start + length])):
                positions.update(range(start, start + length))
                item_ids |= matched_ids
    return positions, item_ids


def make_benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id BIGINT, text STRING")


def test_contamination_report_matches_brute_force(spark, larger_dir):
    ngram_index = build_ngram_index(
        [
            (str(row["item_id"]), reference_tokenize(row["text"]))
            for row in table(larger_dir, "benchmark")
        ]
    )
    expected = []
    for row in table(larger_dir):
        positions, item_ids = find_ngram_matches(
            words := reference_tokenize(row["text"]), ngram_index
        )
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        contaminated = 20 * len(positions) >= len(words) > 0
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(positions),
                len(item_ids),
                digest,
                contaminated,
            )
        )
    assert to_sorted_tuples(
        jobs.contamination_report(spark, larger_dir)
    ) == to_sorted_tuples(expected)
    assert any(row[-1] for row in expected)


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(st.text("abc", max_size=9), max_size=6),
    st.text("abcd", max_size=30),
    st.integers(1, 5),
)
def test_suffix_automaton_matches_brute_force(texts, document, window):
    items = list(enumerate(map(list, texts)))
    spans, item_ids = SuffixAutomaton(items, window).find(document)
    assert (
        {pos for span in spans for pos in range(*span)},
        item_ids,
    ) == find_ngram_matches(list(document), build_ngram_index(items, window))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_edge_cases_match_brute_force_for_any_shard_count(spark, odd_docs, shard_bytes):
    words = generate_words(80, 7)
    items = [
        (10, " ".join(words[:20])),
        (9, ", ".join(words[10:30]).upper()),
        (None, " ".join(words[50:64])),
    ]
    items += [
        (3, "One!"),
        (3, "One!"),
        (4, None),
        (5, "?!"),
        (6, "文字 😀"),
        (7, text(14, 10)),
        (8, text(14, 9)),
    ]
    ngram_index = build_ngram_index(
        [
            (item_id and str(item_id), reference_tokenize(content))
            for item_id, content in items
        ]
    )
    expected = []
    for doc_id, content, *_ in make_edge_case_rows():
        positions, matches = find_ngram_matches(
            reference_tokenize(content), ngram_index
        )
        expected.append(
            (
                doc_id,
                len(reference_tokenize(content)),
                len(positions),
                sorted(matches - {None}),
            )
        )
    matches = find_contamination(
        odd_docs, make_benchmark(spark, items), shard_bytes=shard_bytes
    )
    assert to_sorted_tuples(
        matches.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == to_sorted_tuples(expected)


def test_drops_document_at_five_percent_overlap_and_removes_only_passage_below_it(
    spark,
):
    item = text(13, 1)
    docs = make_documents(
        spark,
        [
            f"{item} {text(247, 2)}",
            f"(Intro)\n{item.title()}!\n{text(247, 2)}",
            text(12, 1),
            None,
        ],
    )
    cleaned = collect_by_doc_id(decontaminate(docs, make_benchmark(spark, [(1, item)])))
    original = collect_by_doc_id(docs)
    assert cleaned.keys() == {1, 2, 3} and (cleaned[2], cleaned[3]) == (
        original[2],
        original[3],
    )
    assert cleaned[1].text == f"(Intro)\n{text(247, 2)}" and cleaned[1].n_chars == len(
        cleaned[1].text
    )


def test_empty_benchmark_or_corpus_is_noop(spark, odd_docs, no_docs):
    assert to_sorted_tuples(
        decontaminate(odd_docs, make_benchmark(spark, []))
    ) == to_sorted_tuples(odd_docs)
    assert (
        decontaminate(no_docs, make_benchmark(spark, [(1, "an item")])).collect() == []
    )


def test_bloom_filter_returns_only_injected_passages(spark):
    passage = generate_words(40, 1)
    short_item = "Ünï, 文字"
    bloom_filter = WindowBloomFilter.of(
        make_benchmark(spark, [(1, " ".join(passage)), (2, short_item), (3, None)]),
        13,
        1 << 16,
    )
    excerpt = "; ".join(passage[5:25]).upper()
    docs = make_documents(
        spark,
        [
            f"{text(300, 2)} ({excerpt}) x {short_item}",
            text(5000, 3),
            " ".join(passage[:12]),
            "",
            None,
        ],
    )
    candidates_df = bloom_filter.stretches(docs.select("doc_id", "text"))
    assert to_sorted_tuples(candidates_df) == [(0, 300, excerpt), (0, 321, short_item)]


@pytest.mark.parametrize("max_cells", [1, 12, 1 << 16])
def test_sharded_result_is_independent_of_bloom_filter_saturation(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr(window_sieve, "MAX_CELLS", max_cells)
    benchmark_df = make_benchmark(
        spark, [(item_id, text(30, item_id)) for item_id in range(8)]
    )
    contaminated_texts = [
        f"{text(900, 20 + n)} {text(15, n)}. {text(30, n + 1)}\n{text(400, 9)} {text(13, n)}"
        for n in range(7)
    ]
    docs = make_documents(
        spark,
        [*contaminated_texts, contaminated_texts[0], text(30, 3), text(200, 50), None],
    )
    expected = to_sorted_tuples(decontaminate(docs, benchmark_df))
    assert (
        to_sorted_tuples(decontaminate(docs, benchmark_df, shard_bytes=500)) == expected
        and len(expected) == 10
    )
