"""Substring deduplication: remove passages that also occur in an earlier document, using sharded automata.

Streaming the whole corpus through every shard's automaton would take quadratic time, so each window of words is
routed to the only shard that can contain it:

1. A window's anchor is its minimizer, the lowest hash among its shorter n-grams. Equal windows have equal anchors,
   and adjacent windows usually share one.
2. An anchor's ``home`` is the first document that contains it. Windows whose anchor occurs in no other document
   cannot be duplicates. The rest are shuffled to their home's shard, and adjacent windows with the same home are
   merged into a single text segment.
3. :mod:`halfstar.llm.phrase_automata` compiles the shard's repeated passages and matches its segments against them.
4. A skewed home that receives too much text is salted into blocks, each with a copy of the home's own segments. A
   window that occurs first in its block may still occur in another block. These few windows go through a second pass
   as their own anchors. Their home is then their first occurrence, so that pass resolves them all.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    nest_row,
    evaluate_once,
    unnest_row_with_text,
    sanitize_text,
    remove_spans,
)
from halfstar.llm.phrase_automata import find_repeated_windows
from halfstar.llm.tasks import apply_text_kernel, map_groups
from halfstar.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    ngram_hashes,
    find_true_runs,
)
from halfstar.operators.lookup import HotKeys, Lookup
from halfstar.storage.scratch import release_stash, stash

# Composite key that identifies a document.
DOC_KEY = ("doc_id", "text_hash")

# Each mark is a run of ``n`` consecutive windows, beginning at ``start``, that share an anchor.
MARKS_SCHEMA = "marks ARRAY<STRUCT<anchor: BIGINT, start: INT, n: INT>>"
SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


@dataclass(frozen=True)
class PassageSearch:
    """Repeated-passage search settings. Only ``window`` affects the result.

    ``block_words`` is the threshold for salting a home, and ``shard_words`` is the target word count per automaton.
    """

    window: int = 50
    block_words: int = 20_000
    shard_words: int = 200_000

    def __post_init__(self) -> None:
        if min(self.window, self.block_words, self.shard_words) < 1:
            raise ValueError(f"Invalid settings: {self}")

    def repeated_spans(self, texts: DataFrame) -> Lookup:
        """Given ``doc_id, text_hash, text``, return the sorted repeated word ``spans`` of each document that has any."""
        anchored = apply_text_kernel(
            texts.filter("doc_id IS NOT NULL"),
            MARKS_SCHEMA,
            partial(_mark_anchors, self.window),
        )
        anchored = stash(anchored.select(*DOC_KEY, "marks"))
        candidates = stash(self._routes(anchored).matched(texts))
        release_stash(anchored)
        matches = self._search(candidates)
        unresolved = matches.filter("size(marks) > 0")
        if not unresolved.isEmpty():
            matches = matches.union(
                self._search(
                    self._routes(unresolved).matched(candidates.drop("routes"))
                )
            )
        release_stash(candidates)
        spans = matches.select(*DOC_KEY, F.explode("spans").alias("span"))
        return _collect_by_document(
            spans, F.sort_array(F.collect_set("span")).alias("spans")
        )

    def _routes(self, anchored: DataFrame) -> Lookup:
        """Return the ``routes`` of each document with a shared anchor: one ``home, n_blocks, start, n`` per segment."""
        marks = anchored.select(*DOC_KEY, F.inline("marks"))
        homes = marks.groupBy("anchor").agg(
            F.min("doc_id").alias("home"), F.max("doc_id").alias("last")
        )
        with_home = marks.join(
            stash(homes.filter("home < last").drop("last")), "anchor"
        )

        # Duplicate rows produce duplicate marks, so identify segments by the gaps between them, not by a running sum.
        by_start = Window.partitionBy(*DOC_KEY, "home").orderBy("start")
        with_breaks = with_home.withColumn(
            "breaks",
            F.col("start") > F.lag(F.expr("start + n"), default=-1).over(by_start),
        )
        segments = with_breaks.withColumn(
            "stretch", F.count_if("breaks").over(by_start)
        ).groupBy(*DOC_KEY, "home", "stretch")
        segments = stash(
            segments.agg(
                F.expr("min(start) AS start"),
                F.expr("max(start + n) - min(start) AS n"),
            )
        )

        n_words = F.col("n") + (self.window - 1)
        n_home_words = F.sum(F.when(F.col("doc_id") == F.col("home"), n_words))
        n_blocks = F.ceil(
            F.sum(n_words) / F.greatest(4 * n_home_words, F.lit(self.block_words))
        ).alias("n_blocks")
        skewed_homes = Lookup.build(
            segments.groupBy("home").agg(n_blocks).filter("n_blocks > 1"), "home"
        )
        route = F.struct(
            "home", F.coalesce("n_blocks", F.lit(1)).alias("n_blocks"), "start", "n"
        )
        return _collect_by_document(
            skewed_homes.counting("n_blocks").attach(segments),
            F.collect_list(route).alias("routes"),
        )

    def _search(self, routed: DataFrame) -> DataFrame:
        """Return each segment's repeated ``spans`` and ``marks`` for unresolved windows, omitting segments with neither."""

        def extract_segments(words: Column) -> Column:
            def with_text(route: Column) -> Column:
                segment = F.slice(
                    words, route["start"] + 1, route["n"] + (self.window - 1)
                )
                return route.withField("text", F.concat_ws(" ", segment))

            return F.transform("routes", with_text)

        segments = routed.select(
            *DOC_KEY,
            F.inline(
                evaluate_once(
                    F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
                    extract_segments,
                )
            ),
        )
        salt_expr = "IF(doc_id = home, sequence(0, n_blocks - 1), array(pmod(xxhash64(doc_id), n_blocks)))"
        schema = f"doc_id BIGINT, text_hash INT, spans {SPANS_TYPE}, {MARKS_SCHEMA}"
        salted = segments.withColumn("block", F.explode(F.expr(salt_expr)))
        search = partial(_search_blocks, self.window, self.shard_words)
        return stash(map_groups(salted, ("home", "block"), schema, search))


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return ``doc_id, text, spans, kept_text`` for each input row.

    Words are split on ASCII whitespace and compared without normalization. ``spans`` holds the ``start, end`` word
    positions, ascending and possibly overlapping, of all windows that also occur in a document with a lower id.
    ``kept_text`` is the text with those spans removed. Repeats within a document or across rows with the same id are
    kept, and rows with a null id are excluded from matching. A null text gives an empty ``text`` and ``kept_text``.
    Texts and passages may have any length. Other columns are ignored, and empty input returns no rows.
    """
    return _add_repeated_spans(
        docs.select("doc_id", sanitize_text().alias("text")), search
    ).select(
        "doc_id",
        "text",
        F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"),
        F.coalesce("cut", "text").alias("kept_text"),
    )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return all documents, replacing the text with ``kept_text`` where :func:`find_repeated_passages` finds spans."""
    return unnest_row_with_text(
        _add_repeated_spans(
            nest_row(docs, "doc_id", sanitize_text().alias("text")), search
        ),
        F.col("cut"),
    )


def _add_repeated_spans(docs: DataFrame, search: PassageSearch) -> DataFrame:
    keyed = docs.withColumn("text_hash", F.hash("text"))
    with_spans = search.repeated_spans(keyed.select(*DOC_KEY, "text")).attach(keyed)
    deduplicated_text = remove_spans(F.col("text"), WHITESPACE, F.col("spans"))
    return with_spans.withColumn(
        "cut", F.when(F.col("spans").isNotNull(), deduplicated_text)
    )


def _collect_by_document(df: DataFrame, agg_expr: Column) -> Lookup:
    """Aggregate one list per document. The size of each list is bounded by the document's length."""
    return Lookup.build(df.groupBy(*DOC_KEY).agg(agg_expr), *DOC_KEY).expecting(
        HotKeys()
    )


def _mark_anchors(window: int, texts: list[bytes]) -> Iterator[tuple]:
    ngram_size = (2 * window + 4) // 5
    for word_hashes in TokenizedTexts.of(texts, WHITESPACE_TABLE).by_text():
        anchors = _sliding_minimum(
            ngram_hashes(word_hashes, ngram_size), window - ngram_size + 1
        )
        yield (_merge_anchor_runs(anchors, np.arange(len(anchors))),)


def _search_blocks(
    window: int, shard_words: int, blocks: Iterator[list[dict]]
) -> Iterator[list[tuple]]:
    shard, n_words = [], 0
    for block in blocks:
        shard += block
        n_words += sum(segment["n"] + window for segment in block)
        if n_words >= shard_words:
            yield list(_search_shard(window, shard))
            shard, n_words = [], 0
    if shard:
        yield list(_search_shard(window, shard))


def _search_shard(window: int, segments: list[dict]) -> Iterator[tuple]:
    segments.sort(key=itemgetter("doc_id"))
    texts = [segment["text"].encode() for segment in segments]
    repeat_masks = find_repeated_windows(
        [segment["doc_id"] for segment in segments], texts, window
    )
    for segment, text, is_repeated in zip(segments, texts, repeat_masks):
        spans = find_true_runs(is_repeated) + [
            segment["start"],
            segment["start"] + window - 1,
        ]
        marks = []
        if (
            segment["n_blocks"] > 1
            and segment["doc_id"] != segment["home"]
            and not is_repeated.all()
        ):
            window_hashes = ngram_hashes(
                TokenizedTexts.of([text], WHITESPACE_TABLE).hashes, window
            )
            marks = _merge_anchor_runs(
                window_hashes[~is_repeated],
                np.flatnonzero(~is_repeated) + segment["start"],
            )
        if len(spans) or marks:
            yield segment["doc_id"], segment["text_hash"], list(
                map(tuple, spans.tolist())
            ), marks


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    if len(values) < width:
        return values[:0]
    return np.lib.stride_tricks.sliding_window_view(
        values, len(values) - width + 1
    ).min(axis=0)


def _merge_anchor_runs(
    anchors: np.ndarray, starts: np.ndarray
) -> list[tuple[int, int, int]]:
    """Run-length encode adjacent windows that share an anchor as ``anchor, start, n``. ``starts`` must be ascending."""
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(starts))
    return list(
        zip(
            anchors[run_starts].view(np.int64).tolist(),
            starts[run_starts].tolist(),
            run_lengths.tolist(),
        )
    )
