"""Detect and remove benchmark contamination by streaming each document through a suffix automaton.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased, so matching ignores ASCII case and
punctuation. The benchmark is sent to the executors in shards of bounded size. A typical benchmark fits in one shard
and needs a single pass with no shuffle. Any additional shards share a second pass, which keeps only the candidate
segments that pass the Bloom filter in :mod:`halfstar.llm.window_sieve`.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import (
    nest_row,
    unnest_row_with_text,
    sanitize_text,
    remove_spans,
)
from halfstar.llm.suffix_automaton import SuffixAutomaton
from halfstar.llm.tasks import apply_text_kernel
from halfstar.llm.window_sieve import WindowBloomFilter
from halfstar.llm.words import ALPHANUMERIC_TABLE, merge_spans
from halfstar.operators.frames import union_all
from halfstar.operators.lookup import Lookup
from halfstar.storage.scratch import release_stash, stash

WINDOW_WORDS = 13
MAX_CONTAMINATION_PERCENT = 5

# An automaton uses roughly 100x the size of its benchmark items in Python worker memory.
SHARD_BYTES = 4 << 20

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_percent: float = MAX_CONTAMINATION_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, spans, item_ids, n_hit, contaminated`` for each input row.

    ``spans`` are the word ranges that match at least ``window`` consecutive words of a benchmark item, or all of a
    shorter item. ``n_hit`` is the number of words they cover, and a document is contaminated if that is at least
    ``max_percent`` of its words. ``item_ids`` holds the distinct ids of the matched items as sorted strings. Items
    with no words never match, and items with a null id match but are not listed.

    Texts are never truncated, and null or empty texts have zero words. Extra columns are ignored regardless of name.
    Empty input returns no rows, and an empty benchmark produces no matches.
    """
    return _judge(
        docs.select("doc_id", "text"), benchmark, window, max_percent, shard_bytes
    ).drop("text")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_percent: float = MAX_CONTAMINATION_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop contaminated documents and remove the spans found by :func:`find_contamination` from the rest."""
    flagged_df = _judge(
        nest_row(docs, "doc_id", "text"), benchmark, window, max_percent, shard_bytes
    )
    cleaned_text = F.when(
        F.col("n_hit") > 0, remove_spans(sanitize_text(), SEPARATORS, F.col("spans"))
    )
    return unnest_row_with_text(flagged_df.filter("NOT contaminated"), cleaned_text)


def _judge(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_percent: float,
    shard_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    n_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), n_shards)
    first_shard, *remaining_shards = (
        items_df.filter(shard_id == i) for i in range(n_shards)
    )

    scanned_df = _scan_shard(docs, first_shard, window)
    if remaining_shards:
        bloom_filter = WindowBloomFilter.of(
            items_df.filter(shard_id > 0), window, n_cells=n_bytes
        )
        scanned_df = _add_shard_matches(
            remaining_shards, bloom_filter, scanned_df, docs, window
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= max_percent * F.col("n_words")
    )
    return scanned_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def _scan_shard(docs: DataFrame, shard: DataFrame, window: int) -> DataFrame:
    automaton = SuffixAutomaton(
        [(item_id, _split_words(text.encode())) for item_id, text in shard.collect()],
        window,
    )

    def find_matches(texts: list[bytes]) -> Iterator[tuple]:
        for words in map(_split_words, texts):
            spans, item_ids = automaton.find(words)
            yield len(words), merge_spans(spans), sorted(item_ids - {None})

    return apply_text_kernel(
        docs,
        f"n_words BIGINT, spans {SPANS_TYPE}, item_ids ARRAY<STRING>",
        find_matches,
    )


def _add_shard_matches(
    shards: list[DataFrame],
    bloom_filter: WindowBloomFilter,
    scanned_df: DataFrame,
    docs: DataFrame,
    window: int,
) -> DataFrame:
    """Merge in matches from the remaining shards, scanning only the segments that pass their Bloom filter."""
    join_keys = ("doc_id", "text_hash")
    keyed_df = docs.withColumn("text_hash", F.xxhash64("text"))
    candidates_df = stash(bloom_filter.stretches(keyed_df.select(*join_keys, "text")))
    shifted = "transform(spans, span -> struct(first_word + span.start AS start, first_word + span.end AS end)) AS spans"
    matches_df = union_all(
        stash(
            _scan_shard(candidates_df, shard, window)
            .filter("size(spans) > 0")
            .selectExpr(*join_keys, shifted, "item_ids")
        )
        for shard in shards
    )
    release_stash(candidates_df)
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(f"more_{name}")
        for name in ("spans", "item_ids")
    )
    match_lookup = Lookup.build(
        matches_df.groupBy(*join_keys).agg(*agg_exprs), *join_keys
    )

    def concat_sorted(name: str) -> Column:
        return F.sort_array(F.coalesce(F.concat(name, f"more_{name}"), name))

    joined_df = match_lookup.attach(
        scanned_df.withColumn("text_hash", F.xxhash64("text")), skewed_like=keyed_df
    )
    merged = {
        "spans": _merge_sorted_spans(concat_sorted("spans")),
        "item_ids": F.array_distinct(concat_sorted("item_ids")),
    }
    return joined_df.withColumns(merged).select(*scanned_df.columns)


def _merge_sorted_spans(sorted_spans: Column) -> Column:
    """Merge adjacent or overlapping spans in a sorted array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["start"] <= last["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(sorted_spans, F.array().cast(SPANS_TYPE), merge_span)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(ALPHANUMERIC_TABLE).split()
