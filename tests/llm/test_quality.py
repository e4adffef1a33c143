"""Test quality counts against a pure Python reference, and thresholds against exact quantiles."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from halfstar.llm import jobs, quality
from halfstar.llm.quality import (
    adaptive_thresholds,
    assess_quality,
    keep_good_documents,
    sketch_signals,
)
from halfstar.operators.frames import union_all
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_rows,
    generate_words,
    table,
    text,
    to_sorted_tuples,
    split_words,
)
from tests.support.plans import get_plan_text

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_counts(doc_id, content) -> tuple:
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", content or ""))
    failed = len(words) < 20 or 100 * n_repeat > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_report_matches_reference_counts_and_labels_without_python_udfs(
    spark, larger_dir
):
    report_df = jobs.quality_report(spark, larger_dir)
    assert to_sorted_tuples(report_df.select(*BASE_COLUMNS)) == to_sorted_tuples(
        reference_base_counts(r["doc_id"], r["text"]) for r in table(larger_dir)
    )
    assert not any(
        node in get_plan_text(report_df) for node in ("Python", "Arrow", "Pandas")
    )
    rows = collect_by_doc_id(report_df)
    labels = table(larger_dir, "labels")
    outcomes = [
        (r["quality"], rows[r["doc_id"]].kept)
        for r in labels
        if not rows[r["doc_id"]].base_failed
    ]
    assert np.mean([is_kept for is_good, is_kept in outcomes if is_good]) > 0.99
    assert np.mean([is_kept for is_good, is_kept in outcomes if not is_good]) < 0.1
    assert not any(row.kept and row.base_failed for row in rows.values())


def compute_exact_thresholds(
    docs: pd.DataFrame, lang: str, source: str
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one group's lower and upper thresholds from exact quantiles instead of sketches."""

    def quantiles(values: np.ndarray, probabilities) -> np.ndarray:
        return np.quantile(values, probabilities, axis=0, method="inverted_cdf")

    values = np.stack(docs.signals)
    for group in (
        docs[docs.lang == lang],
        docs[(docs.lang == lang) & (docs.source == source)],
    ):
        values = np.vstack(
            [*group.signals, quantiles(values, (np.arange(50) + 0.5) / 50)]
        )
    (*_, p01_words), (o1, q1, q3, o7) = quantiles(values, 0.01), quantiles(
        values[:, :4], [1 / 8, 1 / 4, 3 / 4, 7 / 8]
    )
    spread = np.max(
        [
            q3 - q1,
            (o7 - o1) / 1.7055,
            np.array([1, 1, 1, 1 / math.log(p01_words)]) / p01_words,
        ],
        axis=0,
    )
    return q1 - 4 * spread, q3 + 4 * spread


def test_filter_decisions_match_exact_quantiles_within_sketch_error(spark, larger_dir):
    def compute_signals(content: str) -> np.ndarray:
        _, n_words, word_chars, n_symbols, n_dup_lines, *_ = reference_base_counts(
            0, content
        )
        word_reuse = (
            math.log(n_words + 1) / math.log(len(set(split_words(content))) + 1) - 1
        )
        return np.array(
            [
                word_chars / n_words,
                n_symbols / n_words,
                n_dup_lines / n_words,
                word_reuse,
                n_words,
            ]
        )

    docs = pd.DataFrame(
        row
        for row in table(larger_dir)
        if not reference_base_counts(0, row["text"])[-1]
    )
    docs["signals"] = docs.text.map(compute_signals)
    report = collect_by_doc_id(jobs.quality_report(spark, larger_dir))
    confusion_matrix = Counter()
    for (lang, source), group in docs.groupby(["lang", "source"]):
        lows, highs = compute_exact_thresholds(
            docs.drop_duplicates(["lang", "source", "text"]), lang, source
        )
        for doc_id, values in zip(group.doc_id, group.signals):
            threshold_ratio = max(*values[:4] / highs, lows[0] / values[0])
            if abs(threshold_ratio - 1) > 10 * quality.RELATIVE_ERROR:
                confusion_matrix[bool(threshold_ratio < 1), report[doc_id].kept] += 1
    assert set(confusion_matrix) == {
        (True, True),
        (False, False),
    } and confusion_matrix.total() > 0.98 * len(docs)


def make_count_rows(spark, source: str, n_rows: int, **overrides: str):
    """Build count rows for one source. Overrides are SQL expressions over ``u``, evenly spaced from -1 to 1."""
    defaults = {
        "n_words": "1000",
        "word_chars": "5000",
        "n_symbols": "0",
        "n_dup_lines": "0",
        "n_distinct_words": "20",
    }
    df = spark.range(n_rows).selectExpr(f"(2 * id + 1) / {n_rows} - 1 AS u")
    constant_exprs = ("'en' AS lang", f"'{source}' AS source", "false AS base_failed")
    return df.selectExpr(
        *constant_exprs,
        *(f"BIGINT({sql}) AS {name}" for name, sql in (defaults | overrides).items()),
    )


def test_thresholds_scale_with_spread_for_groups_with_equal_median(spark):
    groups = {
        "narrow": {"word_chars": "5000 + 200 * u"},
        "wide": {"word_chars": "5000 + 1000 * u"},
        "some_code": {"n_symbols": "IF(u > 0.6, 300, 0)"},
        "short": {"n_words": "40", "word_chars": "200"},
    }
    counts_df = union_all(
        make_count_rows(spark, source, 20_000, **overrides)
        for source, overrides in groups.items()
    )
    highs = {
        row.source: row.highs
        for row in adaptive_thresholds(sketch_signals(counts_df)).collect()
    }
    assert (highs["narrow"][0], highs["wide"][0]) == pytest.approx(
        (5.1 + 4 * 0.2, 5.5 + 4 * 1.0), rel=0.04
    )
    symbol_thresholds = [
        highs[source][1] for source in ("narrow", "short", "some_code")
    ]
    assert symbol_thresholds == pytest.approx(
        [4 / 1000, 4 / 40, 4 * 0.3 / 1.7055], rel=0.01
    )


def test_quartiles_shift_smoothly_from_language_prior_as_group_grows(spark):
    small_df = make_count_rows(spark, "", 1, word_chars="0").drop(
        "source", "word_chars"
    )
    small_df = small_df.selectExpr("*", "explode(sequence(1, 200)) AS size").selectExpr(
        "*", "explode(sequence(1, size))"
    )
    small_df = small_df.selectExpr(
        "* EXCEPT (size, col)",
        "STRING(size) AS source",
        "6000 + 3000 * col DIV size word_chars",
    )
    counts_df = make_count_rows(
        spark, "large", 200_000, word_chars="5000 + 3000 * u"
    ).unionByName(small_df)
    lows = {
        row.source: row.lows[0]
        for row in adaptive_thresholds(sketch_signals(counts_df), fence=0).collect()
    }
    quartiles = np.array([lows[str(size)] for size in range(1, 201)])
    assert (
        quartiles[0] < 3.8
        and quartiles[-1] > 6.2
        and np.abs(np.diff(quartiles)).max() < 0.25
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    rows = [
        (100 + n, "".join(rng.choices(["a ", "b\n", "\n", "é <\r"], [9, 4, 1, 1], k=n)))
        for n in range(120)
    ]
    rows += [
        *make_edge_case_rows(),
        (
            300,
            " ".join(
                [*generate_words(15, 1), *generate_words(70, 2), *generate_words(15, 1)]
            ),
        ),
        (301, "la " * 50_000),
    ]
    counts_df = assess_quality(make_documents(spark, rows)).select(*BASE_COLUMNS)
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(
        reference_base_counts(*row[:2]) for row in rows
    )


def test_applies_per_group_thresholds(spark, either_join):
    def make_code_text(seed: int) -> str:
        return " <> ".join(generate_words(60, seed))

    rows = [(n, text(120, n), "en", "news") for n in range(900)]
    rows += [(1000 + n, make_code_text(n), "en", None) for n in range(80)]
    rows += [
        (2000, make_code_text(100), "en", "news"),
        (2001, make_code_text(101), "en", "rare"),
        (2002, make_code_text(102), None, "rare"),
    ]
    rows += [(3000 + n, make_code_text(103), "en", "news") for n in range(1500)]
    results = collect_by_doc_id(assess_quality(make_documents(spark, rows)))
    assert {doc_id for doc_id, row in results.items() if row.kept} == {
        row[0] for row in rows if row[0] < 2000
    }
    assert "symbols" in results[2000].outliers


def test_short_text_thresholds_are_independent_of_source_size(spark, monkeypatch):
    calls = []

    def spy_adaptive_thresholds(sketches, *args):
        thresholds = adaptive_thresholds(sketches, *args)
        calls.append(
            (
                sum(row.n for row in sketches.where("signal = 0").collect()),
                thresholds.first(),
            )
        )
        return thresholds

    monkeypatch.setattr(quality, "adaptive_thresholds", spy_adaptive_thresholds)
    # Distinct synthetic texts: the clean ones have matching counts, and 7% are junk with a run of symbols.
    words_sql = (
        "transform(sequence(10, 29 + id % 5), n -> concat(n, lpad(hex(id), 5, '0')))"
    )
    junk_sql = "IF(id % 100 < 7, repeat('#', 10 + id % 97), '')"
    for n_rows in (10_000, 300_000):
        docs = spark.range(n_rows).selectExpr(
            "id AS doc_id",
            "'en' AS lang",
            "'web' AS source",
            f"concat_ws(' ', {words_sql}, {junk_sql}) AS text",
        )
        assert assess_quality(docs).where("kept = (doc_id % 100 < 7)").count() == 0
    (n_small, small_thresholds), (n_large, large_thresholds) = calls
    assert (n_small, n_large) == (
        10_000,
        300_000,
    ) and small_thresholds == large_thresholds


def test_merged_sketches_match_full_dataset_thresholds(spark):
    counts_df = spark.range(1000).selectExpr(
        *(
            "id",
            "'en' AS lang",
            "'web' AS source",
            "false AS base_failed",
            "100L AS n_words",
            "300 + id AS word_chars",
        ),
        *(
            "0L AS n_symbols",
            "0L AS n_dup_lines",
            "0L AS n_repeat_words",
            "5L AS n_lines",
            "90L AS n_distinct_words",
        ),
    )
    partial_sketches = sketch_signals(counts_df.where("id < 400")).union(
        sketch_signals(counts_df.where("id >= 400"))
    )
    full_sketch = sketch_signals(counts_df)
    (merged,), (expected,) = (
        adaptive_thresholds(sketch, fence=0).collect()
        for sketch in (partial_sketches, full_sketch)
    )
    assert merged == expected
    assert (merged.lows[0], merged.highs[0]) == pytest.approx((5.49, 10.49), rel=0.005)


def test_kept_rows_are_unchanged(odd_docs, no_docs):
    expected = [
        row
        for row in to_sorted_tuples(odd_docs)
        if row[0] in (7, 8) or (row[0] is None and row[1])
    ]
    assert (
        to_sorted_tuples(keep_good_documents(odd_docs.where("NOT doc_id <=> 5")))
        == expected
    )
    assert keep_good_documents(no_docs).collect() == []
