"""Quality filters with adaptive thresholds per language and source, using only built-in DataFrame functions.

A value that is unusual for English prose can be normal for German or for a code forum. Each signal's distribution is
therefore sketched per language and source, and a document is rejected if it falls far outside its group's quartiles.
Unlike a fixed percentile cutoff, these outlier fences reject nothing from a group that has no outliers. Both their
position and their width are derived from the sketches, so no signal has a hard-coded threshold.

The sketch is a DDSketch (Masson, Rim and Lee, 2019) stored as rows of counts in buckets of equal relative width.
Sketches merge by summing counts, so thresholds are independent of partitioning and skewed sources are aggregated
map-side.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.columns import WORD_PATTERN, nest_row, evaluate_once, sanitize_text
from halfstar.operators.lookup import Lookup
from halfstar.storage.scratch import stash

SYMBOLS = "[#*$%&|<>]+"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
)
GROUP = ("lang", "source")

RELATIVE_ERROR = 0.005
GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Smaller values are clamped to the lowest bucket, which keeps a sketch under 4,000 buckets for any text length.
SMALLEST_VALUE = 1e-6

FENCE = 4.0
PRIOR_DOCUMENTS = 50

# Quantiles estimated from each sketch.
QUANTILES = {"short": 0.01, "o1": 0.125, "q1": 0.25, "q3": 0.75, "o7": 0.875}

# Ratio of the interquartile range to the range between the outer octiles for a normal distribution.
QUARTILES_PER_OCTILES = NormalDist().inv_cdf(QUANTILES["q3"]) / NormalDist().inv_cdf(
    QUANTILES["o7"]
)


@dataclass(frozen=True)
class QualitySignal:
    """SQL expressions for a ``ratio`` of text counts and its change per unit count (``step``) at a given ``n_words``."""

    name: str
    ratio: str
    step: str = "1 / n_words"
    rejects_low: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", rejects_low=True),
    QualitySignal("symbols", "n_symbols / n_words"),
    QualitySignal("duplicate_lines", "n_dup_lines / n_words"),
    # By Heaps' law, this ratio is nearly independent of text length, unlike the fraction of distinct words.
    QualitySignal(
        "word_reuse",
        "ln(n_words + 1) / ln(n_distinct_words + 1) - 1",
        "1 / (n_words * ln(n_words))",
    ),
)

# Text length is also sketched, at the index after the last signal.
LENGTHS = len(SIGNALS)


def text_counts(text: Column) -> Column:
    """Return a struct of :data:`COUNTS`. Words are split on ASCII whitespace, and lines without words are ignored."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.octet_length(text) - F.octet_length(F.regexp_replace(text, SYMBOLS, "")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
            F.size(F.array_distinct(words)),
        )
        return F.struct(
            *(value.cast("long").alias(name) for name, value in zip(COUNTS, counts))
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def sketch_signals(doc_stats: DataFrame) -> DataFrame:
    """Build ``lang, source, signal, bucket, n`` sketches of the rows that pass the base rules. Merge them by union."""
    values = doc_stats.filter("NOT base_failed").select(
        *GROUP, F.posexplode(_signal_values()).alias("signal", "value")
    )
    bucket = F.ceil(F.ln(F.greatest("value", F.lit(SMALLEST_VALUE))) / math.log(GROWTH))
    return values.groupBy(*GROUP, "signal", bucket.alias("bucket")).agg(
        F.count("*").alias("n")
    )


def adaptive_thresholds(
    sketches: DataFrame, fence: float = FENCE, n_prior: int = PRIOR_DOCUMENTS
) -> DataFrame:
    """Return ``lang, source, lows, highs``: per-signal thresholds ``fence`` spreads outside each group's quartiles.

    The spread is the largest of the interquartile range (IQR), the IQR implied by the outer octiles, and the signal's
    step in the group's short texts. The last two matter when the quartiles are close or equal, as for a signal that
    is zero in most texts. As a result, a value seen in an eighth of a group is not treated as an outlier.

    Each group's sketch is smoothed with ``n_prior`` pseudo-documents at evenly spaced quantiles of its language, and
    each language's sketch with as many from the corpus. The prior's relative weight shrinks as the group grows.
    """
    corpus_cdf = _cumulative_counts(sketches, [])
    language_cdf = _cumulative_counts(
        _add_prior_counts(sketches, ["lang"], corpus_cdf, n_prior), ["lang"]
    )
    group_cdf = _cumulative_counts(
        _add_prior_counts(sketches, GROUP, language_cdf, n_prior), GROUP
    )

    def estimate_quantile(q: float) -> Column:
        bucket = F.min(
            F.when(F.col("n_through") >= q * F.col("n_all"), F.col("bucket"))
        )
        return 2 * F.pow(F.lit(GROWTH), bucket) / (1 + GROWTH)

    quantiles = group_cdf.groupBy(*GROUP, "signal").agg(
        *(estimate_quantile(q).alias(name) for name, q in QUANTILES.items())
    )
    quantiles = quantiles.groupBy(*GROUP).agg(
        F.sort_array(F.collect_list(F.struct("signal", *QUANTILES))).alias("read")
    )
    lows, highs = [], []
    for signal_idx, signal in enumerate(SIGNALS):
        stats = F.col("read")[signal_idx]
        margin = fence * F.greatest(
            stats.q3 - stats.q1,
            (stats.o7 - stats.o1) * QUARTILES_PER_OCTILES,
            F.expr(signal.step),
        )
        lows.append(stats.q1 - margin)
        highs.append(stats.q3 + margin)
    with_length = quantiles.withColumn("n_words", F.col("read")[LENGTHS].short)
    return with_length.select(
        *GROUP, F.array(*lows).alias("lows"), F.array(*highs).alias("highs")
    )


def assess_quality(
    docs: DataFrame, fence: float = FENCE, n_prior: int = PRIOR_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, the :data:`COUNTS`, ``base_failed``, ``outliers`` and ``kept`` for each input row.

    A text fails the base rules if it is null, has fewer than 20 words, or has over 30% of its words in repeated
    8-word windows. For the remaining texts, ``outliers`` lists the signals outside the thresholds for the document's
    ``lang`` and ``source``, with null treated as a regular group value. A value equal to a threshold is kept.
    Texts are deduplicated within each group before computing thresholds, so exact duplicates cannot skew them.
    Texts are never truncated, extra columns are ignored regardless of name, and empty input produces no rows.
    """
    hashed = docs.select("doc_id", *GROUP, _text_hash(), "text")
    return _judge(hashed, fence, n_prior).drop(*GROUP, "text_hash")


def keep_good_documents(
    docs: DataFrame, fence: float = FENCE, n_prior: int = PRIOR_DOCUMENTS
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, including duplicates, with all columns unchanged."""
    join_keys = ("doc_id", *GROUP, "text_hash")
    keyed = nest_row(docs, "doc_id", *GROUP, _text_hash())
    assessed = _judge(keyed.select(*join_keys, "doc.text"), fence, n_prior)
    rejected = Lookup.build(
        assessed.filter("NOT kept").select(*join_keys).distinct(), *join_keys
    )
    return rejected.unmatched(keyed, skewed_like=assessed).select("doc.*")


def _judge(docs: DataFrame, fence: float, n_prior: int) -> DataFrame:
    passthrough_cols = [name for name in docs.columns if name != "text"]
    doc_stats = docs.select(
        *passthrough_cols,
        F.inline(F.array(evaluate_once(sanitize_text(), text_counts))),
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    doc_stats = stash(doc_stats.withColumn("base_failed", base_failed))
    deduplicated = doc_stats.select(
        *GROUP, "text_hash", *COUNTS, "base_failed"
    ).distinct()
    thresholds = Lookup.build(
        adaptive_thresholds(stash(sketch_signals(deduplicated)), fence, n_prior), *GROUP
    )

    outliers = []
    for signal_idx, signal in enumerate(SIGNALS):
        value = F.when(~F.col("base_failed"), F.expr(signal.ratio))
        too_low = F.lit(signal.rejects_low) & (value < F.col("lows")[signal_idx])
        outliers.append(
            F.when(too_low | (value > F.col("highs")[signal_idx]), signal.name)
        )
    assessed = thresholds.attach(doc_stats).withColumn(
        "outliers", F.array_compact(F.array(*outliers))
    )
    return assessed.withColumn(
        "kept", F.expr("NOT base_failed AND size(outliers) = 0")
    ).drop("lows", "highs")


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _signal_values() -> Column:
    return F.array(
        *(F.expr(signal.ratio) for signal in SIGNALS), F.col("n_words").cast("double")
    )


def _cumulative_counts(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by key and signal, and add cumulative (``n_through``) and total (``n_all``) document counts."""
    merged = sketches.groupBy(*keys, "signal", "bucket").agg(F.sum("n").alias("n"))
    window = Window.partitionBy(*keys, "signal")
    sum_n = F.sum("n")
    return merged.withColumns(
        {"n_through": sum_n.over(window.orderBy("bucket")), "n_all": sum_n.over(window)}
    )


def _add_prior_counts(
    sketches: DataFrame, keys: Sequence[str], parent_cdf: DataFrame, n_prior: int
) -> DataFrame:
    """Add ``n_prior`` pseudo-documents to each sketch by ``keys``, taken from the cumulative counts by ``keys[:-1]``."""
    join_keys = [*keys[:-1], "signal"]
    count_expr = f"floor({n_prior} * n_through / n_all + 0.5) - floor({n_prior} * (n_through - n) / n_all + 0.5)"
    prior_buckets = (
        parent_cdf.withColumn("n", F.expr(count_expr))
        .filter("n > 0")
        .groupBy(*join_keys)
    )
    prior_lookup = Lookup.build(
        prior_buckets.agg(F.collect_list(F.struct("bucket", "n")).alias("points")),
        *join_keys,
    )
    priors = prior_lookup.matched(
        sketches.select(*keys, "signal").distinct(), skewed_like=sketches
    )
    return sketches.select(*keys, "signal", "bucket", "n").union(
        priors.select(*keys, "signal", F.inline("points"))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    A hash check rules out repeats for most texts. Window strings are only built and compared for the rest.
    """

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("at"),
        )

    sorted_windows = F.sort_array(
        F.transform(
            F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1)), build_window
        )
    )
    may_repeat = (F.size(words) > REPEAT_WINDOW) & (
        F.size(F.array_distinct(_window_hashes(words))) < F.size(words)
    )
    return F.when(
        may_repeat,
        evaluate_once(
            evaluate_once(sorted_windows, _repeated_starts), _count_covered_words
        ),
    ).otherwise(0)


def _window_hashes(ngrams: Column, length: int = 1) -> Column:
    """Hash the window starting at each word by combining n-grams, doubling their length at each step."""
    if length == REPEAT_WINDOW:
        return ngrams
    step = min(length, REPEAT_WINDOW - length)
    combined = F.zip_with(
        ngrams,
        F.slice(ngrams, step + 1, F.size(ngrams)),
        lambda left, right: F.xxhash64(left, right),
    )
    return evaluate_once(combined, lambda hashes: _window_hashes(hashes, length + step))


def _repeated_starts(ordered: Column) -> Column:
    """Return the sorted start positions of duplicate windows, given windows sorted by text."""

    def is_duplicate(window: Column, idx: Column) -> Column:
        window_text = window["text"]
        return (F.get(ordered, idx - 1)["text"] == window_text) | (
            F.get(ordered, idx + 1)["text"] == window_text
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    newly_covered = F.transform(
        starts,
        lambda start, idx: F.least(
            start - F.get(starts, idx - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(newly_covered, F.lit(0), lambda total, n: total + n)
