"""Test tokenization against the underlying tokenizer, and packing against a piece-by-piece reference."""

import json
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import jobs, tokens
from halfstar.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_placements,
)
from halfstar.llm.tokens import Encoder, read_tokenizer, respects_word_boundaries
from tests.llm.support import make_edge_case_rows, table, to_sorted_tuples

WHITESPACE = [*" \n\t\r\x0b\x1c\x85\xa0\u2028\u3000\u1680", "  "]
FRAGMENTS = [
    *WHITESPACE,
    *"\x00.,:!?'",
    "'s",
    "'ll",
    "a",
    "Word",
    "12",
    "é",
    "×",
    "文",
    "😀",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=2)
).map("".join)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(read_tokenizer(), by_words=True)


def encode_text(tokenizer: Tokenizer, content: str | None) -> list[int]:
    return tokenizer.encode(content or "", add_special_tokens=False).ids


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def split_into_chunks(doc_id, ids: list[int], capacity: int) -> list[tuple]:
    starts = sorted({0, *range(len(ids) % capacity, len(ids), capacity)})
    spans = enumerate(zip(starts, [*starts[1:], len(ids)]))
    return [
        (doc_id, piece, start, end - start, serialize_token_ids(ids[start:end]))
        for piece, (start, end) in spans
    ]


def get_sequence_lengths(placements: list[tuple], capacity: int) -> list[int]:
    """Return sorted sequence lengths from ``(sequence_id, offset, length)``, asserting no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def reference_bin_packing(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append(large_lengths.pop())
        if best_fit := max(
            (length for length in large_lengths if bins[-1] + length <= capacity),
            default=0,
        ):
            large_lengths.remove(best_fit)
            bins[-1] += best_fit
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        bins.append(0)
        bins[
            bins.index(max(size for size in bins if size + length <= capacity))
        ] += length
    return sorted(filter(None, bins))


def test_job_packs_token_ids_with_minimal_padding(spark, larger_dir, tokenizer):
    rows = jobs.packed_pieces(spark, larger_dir).collect()
    pieces = [
        p
        for r in table(larger_dir)
        for p in split_into_chunks(
            r["doc_id"], [*encode_text(tokenizer, r["text"]), 0], 2048
        )
    ]
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    sequence_lengths = get_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert sequence_lengths == reference_bin_packing([row.length for row in rows], 2048)
    assert sum(sequence_lengths) > 0.995 * 2048 * len(sequence_lengths)


@settings(deadline=None, max_examples=1000, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1))
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.encode([content.encode() for content in texts]) == [
        serialize_token_ids(encode_text(tokenizer, t)) for t in texts
    ]


def test_spaces_before_special_token_are_not_split():
    config = json.loads(read_tokenizer())
    config["model"]["vocab"]["ĠĠ"] = 50_257
    config["model"]["merges"].append(
        "Ġ Ġ" if isinstance(config["model"]["merges"][0], str) else ["Ġ", "Ġ"]
    )
    tokenizer_json = json.dumps(config)
    texts = [b"one  <|endoftext|>  two"]
    assert respects_word_boundaries(tokenizer_json)
    assert Encoder(tokenizer_json, by_words=True).encode(texts) == Encoder(
        tokenizer_json, by_words=False
    ).encode(texts)


def test_encoding_is_correct_after_cache_eviction(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 0)
    expected = serialize_token_ids(encode_text(tokenizer, "to be or not to be"))
    assert [encoder.encode([b"to be or not to be"])[0] for _ in range(2)] == [
        expected
    ] * 2


def test_other_tokenizer_types_use_full_text_encoding():
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    assert respects_word_boundaries(read_tokenizer()) and not respects_word_boundaries(
        tokenizer_json
    )
    expected = serialize_token_ids(
        encode_text(Tokenizer.from_str(tokenizer_json), "Two  Words.")
    )
    assert Encoder(tokenizer_json, False).encode([b"Two  Words."]) == [expected]


@settings(deadline=None, max_examples=500, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)), st.integers(30, 33))
def test_histogram_plan_matches_reference_bin_packing(histogram, capacity):
    placements = {
        (run.length, run.first_rank + i): (
            run.first_sequence + i // run.per_sequence,
            run.base + i % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_placements(histogram, capacity)
        for i in range(run.n)
    }
    assert placements.keys() == {
        (length, rank) for length, count in histogram.items() for rank in range(count)
    }
    assert get_sequence_lengths(
        list(placements.values()), capacity
    ) == reference_bin_packing(list(Counter(histogram).elements()), capacity)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_placements(
                {length: 10**12 // (length + 100) for length in range(1, 2049)}, 2048
            )
        )
        < 10 * 2048
    )


def test_edge_case_rows_round_trip_through_sequences(odd_docs, no_docs, tokenizer):
    packed_df = pack_pieces(
        tokenize_into_pieces(odd_docs, read_tokenizer(), capacity=64), capacity=64
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    expected = [
        piece
        for row in make_edge_case_rows()
        for piece in split_into_chunks(row[0], [*encode_text(tokenizer, row[1]), 0], 64)
    ]
    restored = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    ]
    assert to_sorted_tuples(restored) == to_sorted_tuples(expected)
    assert get_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows], 64
    )
    assert pack_pieces(tokenize_into_pieces(no_docs, read_tokenizer())).collect() == []


@pytest.mark.parametrize("length", ["0", "65", "NULL"])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(
            spark.sql(
                f"SELECT 1L AS doc_id, 0 AS piece, CAST({length} AS INT) AS length"
            ),
            capacity=64,
        )
