"""Tests for fill-in-the-middle output against a pure-Python reference, and the chunk cache that finds split points."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.chunk_memo import MAX_CHUNK_BYTES, UNITS, ChunkCache, content_chunks
from halfstar.llm.fill_in_middle import FillInMiddle
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    text,
    to_sorted_tuples,
)
from tests.support.plans import get_plan_text

ADDED_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")
SENTINEL_TOKENS = [b"<P>", b"<S>", b"<M>"]
UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\s+|\S+\s*",
    "line": r"[^\n]*\n|[^\n]+",
}


def reference_fill_in_middle(
    doc_id: int | None, content: str | None, method: FillInMiddle = FillInMiddle()
) -> tuple:
    content, (prefix_token, suffix_token, middle_token) = content or "", method.markers
    units = re.findall(UNIT_PATTERNS[method.unit], content)
    digest = hashlib.sha256(
        f"{method.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not units
        or any(sentinel in content for sentinel in method.markers)
        or hash_values[2] % 100 >= method.percent
    ):
        return doc_id, len(units), "plain", None, None, content
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if hash_values[3] % 100 < method.spm_percent:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            suffix_token + suffix + prefix_token + prefix + middle_token + middle,
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        prefix_token + prefix + suffix_token + suffix + middle_token + middle,
    )


@pytest.mark.parametrize(
    "method",
    [
        FillInMiddle(),
        FillInMiddle(100, 50, "word", seed=7),
        FillInMiddle(50, 100, "line", 2, ("«a»", "«bb»", "§")),
    ],
)
def test_output_matches_reference_and_round_trips(spark, method):
    texts = [
        text(5 * seed, seed).replace("ba", "😀").replace("de ", "é\n")
        for seed in range(150)
    ]
    texts += ["a<P>b", "<S>", text(900, 1) + "<M>", "x § y", "<p>"] + [
        "<P",
        "S>",
        "<<M",
        "P><",
        "é",
        " \n",
    ] * 12
    result = method.transform(make_documents(spark, texts))
    assert to_sorted_tuples(
        result.select("doc_id", *ADDED_COLUMNS)
    ) == to_sorted_tuples(
        reference_fill_in_middle(*row, method) for row in enumerate(texts)
    )
    assert to_sorted_tuples(
        result.select("doc_id", method.restored())
    ) == to_sorted_tuples(enumerate(texts))


def test_edge_case_rows_preserve_other_columns(odd_docs, no_docs):
    result = FillInMiddle().transform(odd_docs.withColumn("form", odd_docs["lang"]))
    assert to_sorted_tuples(
        result.select("doc_id", *ADDED_COLUMNS)
    ) == to_sorted_tuples(
        reference_fill_in_middle(*row[:2]) for row in make_edge_case_rows()
    )
    assert to_sorted_tuples(result.drop(*ADDED_COLUMNS)) == to_sorted_tuples(odd_docs)
    assert FillInMiddle().transform(no_docs).collect() == []


def test_plan_has_single_python_udf_and_no_shuffle(spark, sample_dir):
    result = FillInMiddle().transform(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = get_plan_text(result.filter("form <> 'plain'"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.text("a \n<P>é😀", max_size=30), st.integers(1, 5), st.sampled_from(list(UNITS))
)
def test_merged_summaries_are_independent_of_chunk_boundaries(
    content, chunk_bytes, unit
):
    encoded = content.encode()
    units = re.findall(UNIT_PATTERNS[unit], content)
    chunks = [
        encoded[offset : offset + chunk_bytes]
        for offset in range(0, len(encoded), chunk_bytes)
    ]
    summary = ChunkCache(UNITS[unit], SENTINEL_TOKENS, max_bytes=1000).measure(chunks)
    assert (summary.n_units, summary.has_marker) == (len(units), "<P>" in content)
    for n in range(len(units) + 1):
        prefix = "".join(units[:n])
        assert summary.after(n) == (n, len(prefix), len(prefix.encode()))


@pytest.mark.parametrize(
    ("max_bytes", "least", "most"), [(1 << 20, 1, 2), (5_000, 19, 21)]
)
def test_shared_passage_is_summarised_once_if_it_fits_in_cache(
    monkeypatch, max_bytes, least, most
):
    passage = text(10_000, 0)
    cache = ChunkCache(UNITS["code_point"], SENTINEL_TOKENS, max_bytes)
    cache_misses = []
    monkeypatch.setattr(
        cache,
        "summarise",
        lambda chunk: cache_misses.append(chunk) or ChunkCache.summarise(cache, chunk),
    )
    for chunks in content_chunks(
        [f"{text(seed, seed)} {passage}".encode() for seed in range(1, 21)]
    ):
        cache.measure(chunks)
    assert least <= sum(map(len, cache_misses)) / len(passage) <= most


def test_chunking_is_lossless_and_independent_of_batching():
    texts = [b"", b"x" * 20_000, *(text(400, seed).encode() for seed in range(50)), b""]
    batched_chunks = list(content_chunks(texts))
    assert list(map(b"".join, batched_chunks)) == texts
    assert batched_chunks == [next(content_chunks([content])) for content in texts]
    assert all(
        0 < len(chunk) <= MAX_CHUNK_BYTES
        for chunks in batched_chunks
        for chunk in chunks
    )


@pytest.mark.parametrize(
    "markers", [("<P>", "<P>", "<M>"), ("|p|", "|s|", "|m|"), ("", "<S>", "<M>")]
)
def test_rejects_ambiguous_sentinel_tokens(markers):
    with pytest.raises(ValueError, match="overlap"):
        FillInMiddle(markers=markers)
