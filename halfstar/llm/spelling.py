"""Group rare spelling variants under much more frequent words at edit distance 1.

The vocabulary grows with the corpus, so it is indexed in blocks. Two neighbors (words one edit apart) are identical
except for a gap around their first difference. A block therefore contains the words that share a ``head`` and a
``tail`` around a ``gap`` of ``width`` or ``width + 1`` letters, and covers the pairs whose first difference lies in
that gap. Halving the gap splits a block without dropping or duplicating pairs, and is repeated until all are small.

:mod:`halfstar.llm.position_index` then finds each word's neighbors within a block as a bitset. Tasks emit only the
neighbor count and the most frequent neighbor, so pairs are never materialized.
"""

from collections.abc import Iterator
from itertools import batched, chain
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import sanitize_text
from halfstar.llm.position_index import PositionIndex, lowest_set_bit
from halfstar.llm.tasks import map_groups
from halfstar.operators.frames import union_all
from halfstar.operators.lookup import Lookup
from halfstar.storage.scratch import stash

LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
MIN_LETTERS = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5

BLOCKING_KEYS = ("head", "tail", "width")
BLOCK_WORDS = 4096
BATCH_ROWS = 10_000


def extract_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Return ``doc_id, word`` for every maximal run of at least ``min_letters`` Latin-1 letters, lowercasing A to Z.

    Texts are not truncated. Null or empty texts yield no words, and duplicate rows yield duplicate words. Other
    columns are ignored.
    """
    runs = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{LETTER_PATTERN}{{{min_letters},}}"), 0
    )
    is_ascii = F.octet_length("run") == F.length("run")
    word = F.when(is_ascii, F.lower("run")).otherwise(
        F.translate("run", ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return ``word, n`` for the non-null words that meet the minimum length and count."""
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter((F.col("n") >= min_count) & (F.length("word") >= min_letters))


def group_spellings(
    vocabulary: DataFrame,
    dominance: float = DOMINANCE_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Given ``word, n``, return one row of ``word, form, root, n, n_near, form_n`` per word.

    Words of any length are neighbors if they differ by one inserted, deleted or substituted code point. A word's
    ``form`` is the most frequent of its ``n_near`` neighbors, with ties broken by code-point order, provided it is at
    least ``dominance`` times as frequent as the word. Otherwise ``form`` and ``form_n`` are null. The ``root`` is the
    word reached by following ``form`` links transitively.

    Counts of duplicate words are summed. Rows with a null word or without a positive count are ignored, as are all
    other columns. Empty input returns no rows. ``block_words`` never affects the result.
    """
    if not dominance > 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    words = stash(
        vocabulary.filter("word IS NOT NULL AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    matches = map_groups(
        _build_blocks(words, block_words),
        BLOCKING_KEYS,
        "word STRING, n_near INT, best STRING, best_n LONG",
        _search,
    )
    neighbor_stats = matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.expr("min((-best_n, best_n, best)) AS top")
    )
    dominant = F.when(F.col("top.best_n") >= dominance * F.col("n"), F.col("top"))
    with_forms = words.join(neighbor_stats, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        dominant["best"].alias("form"),
        dominant["best_n"].alias("form_n"),
    )
    with_forms = stash(with_forms)
    with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _build_blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Return block entries as ``n, head, gap, tail, width``, splitting oversized blocks.

    A one-letter gap cannot be halved, but the size of such a block is bounded by the alphabet.
    """
    widths = "explode(array(length(word) - 1, length(word))) AS width"
    entries = words.selectExpr("n", "'' AS head", "word AS gap", "'' AS tail", widths)
    finalized = [entries.filter("width IN (0, 1)")]
    entries = _split_blocks(entries.filter("width > 1"))
    while True:
        block_sizes = entries.filter("width > 1").groupBy(*BLOCKING_KEYS).count()
        oversized = Lookup.build(
            block_sizes.filter(F.col("count") > block_words), *BLOCKING_KEYS
        ).counting("count")
        finalized.append(oversized.unmatched(entries))
        if not oversized.n_rows:
            return union_all(finalized)
        entries = stash(_split_blocks(oversized.matched(entries)))


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Emit each entry twice: with the second half of its gap moved to the tail, and with the first half to the head."""
    left_width = "INT(width DIV 2)"
    right_width = "INT(width - width DIV 2)"
    halves = (
        (
            "head",
            f"left(gap, length(gap) - {right_width})",
            f"right(gap, {right_width}) || tail",
            left_width,
        ),
        (
            f"head || left(gap, {left_width})",
            f"substring(gap, {left_width} + 1)",
            "tail",
            right_width,
        ),
    )
    struct_exprs = (
        "struct({} AS head, {} AS gap, {} AS tail, {} AS width)".format(*half)
        for half in halves
    )
    return entries.selectExpr("n", f"inline(array({', '.join(struct_exprs)}))")


def _search(blocks: Iterator[list[dict]]) -> Iterator[list[tuple]]:
    matches = chain.from_iterable(
        _search_block(entries) for entries in blocks if len(entries) > 1
    )
    return map(list, batched(matches, BATCH_ROWS))


def _search_block(entries: list[dict]) -> Iterator[tuple]:
    """Yield ``word, n_near, best, best_n`` for each word that has neighbors in the block.

    Words are indexed by descending frequency, so the lowest set bit identifies the best neighbor. Two words that both
    have the extra letter are compared in a block of their own length instead.
    """
    head, tail, width = (entries[0][name] for name in BLOCKING_KEYS)
    entries.sort(key=lambda entry: (-entry["n"], entry["gap"] + tail))
    gaps = [entry["gap"] for entry in entries]
    index = PositionIndex(gaps)
    for gap in gaps:
        neighbors = index.near(gap, at_end=not tail)
        if len(gap) > width:
            neighbors &= index.of_length[width]
        if neighbors:
            best = entries[lowest_set_bit(neighbors)]
            yield head + gap + tail, neighbors.bit_count(), head + best[
                "gap"
            ] + tail, best["n"]


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Return ``word, root`` for the words that have a form, using pointer jumping.

    Few iterations are needed: counts grow geometrically along a chain, and each iteration halves its length.
    """
    links = Lookup.build(
        with_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root"), "word"
    )
    while True:
        with_next_hop = (
            links.select("root AS further")
            .renamed(word="root")
            .attach(links.table.select("word", "root"))
        )
        updated_links = with_next_hop.selectExpr(
            "word",
            "coalesce(further, root) AS root",
            "further IS NOT NULL AS has_moved",
        )
        links = Lookup.build(updated_links, "word", n_moved=F.count_if("has_moved"))
        if not links.totals["n_moved"]:
            return links.table.select("word", "root")
