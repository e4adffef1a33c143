"""Exact order statistics and quantiles, computed in a few scans without sorting.

Spark's exact ``percentile`` collects every distinct value in one task. Here each scan builds a fixed-size
histogram, and the next scan subdivides the bin containing the target rank. All queries share the same scans.
"""

import math
import sys
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import double_sql

DEFAULT_BINS = 4096
QUARTILES = (0.25, 0.5, 0.75)


class ValueRange(NamedTuple):
    """A SQL expression with finite numeric values, and the range to divide into bins. Nulls are ignored.

    The range is only an initial estimate: a poor one adds scans but does not affect accuracy.
    """

    value: str
    low: float
    high: float


@dataclass(frozen=True)
class RankQuery:
    """A query for the ``rank(n)``-th smallest (1-based) of the ``n`` values of the expression in ``span``."""

    span: ValueRange
    rank: Callable[[int], int]


@dataclass(frozen=True)
class RankResult:
    """The value at a rank, with the count of values at or below it (``n_through``) and the total count (``n``)."""

    value: float
    rank: int
    n_through: int
    n: int


def compute_order_statistics(
    df: DataFrame, queries: Mapping[Hashable, RankQuery], n_bins: int = DEFAULT_BINS
) -> dict[Hashable, RankResult]:
    """Return each query's result, keyed by name. Queries with no non-null values are omitted."""
    results = {}
    while queries:
        histograms = _compute_histograms(
            df, list(dict.fromkeys(q.span for q in queries.values())), n_bins
        )
        outcomes = {
            name: _refine_query(query, histograms[query.span])
            for name, query in queries.items()
            if histograms[query.span].num_rows
        }
        results.update(
            {
                name: outcome
                for name, outcome in outcomes.items()
                if isinstance(outcome, RankResult)
            }
        )
        queries = {
            name: outcome
            for name, outcome in outcomes.items()
            if isinstance(outcome, RankQuery)
        }
    return results


def compute_exact_quantiles(
    df: DataFrame,
    ranges: Mapping[str, ValueRange],
    probabilities: tuple[float, ...] = QUARTILES,
) -> dict[str, list[float]]:
    """Return the linearly interpolated quantiles of each expression that has non-null values."""
    queries = {
        (name, prob, round_fn): RankQuery(
            value_range,
            lambda n, prob=prob, round_fn=round_fn: round_fn((n - 1) * prob) + 1,
        )
        for name, value_range in ranges.items()
        for prob in probabilities
        for round_fn in (math.floor, math.ceil)
    }
    results = compute_order_statistics(df, queries)

    def interpolate(name: str, prob: float) -> float:
        lower = results[name, prob, math.floor]
        upper = results[name, prob, math.ceil]
        weight = (lower.n - 1) * prob % 1
        return lower.value + (weight * upper.value - weight * lower.value)

    non_empty_names = {name for name, _, _ in results}
    return {
        name: [interpolate(name, prob) for prob in probabilities]
        for name in ranges
        if name in non_empty_names
    }


def _compute_histograms(
    df: DataFrame, ranges: list[ValueRange], n_bins: int
) -> dict[ValueRange, pa.Table]:
    """Build a sorted histogram per range in one scan, with at most ``n_bins`` bins plus underflow and overflow."""

    def range_lookup_sql(constants: list[float]) -> str:
        return f"array({', '.join(map(double_sql, constants))})[span]"

    values_sql = ", ".join(f"CAST({r.value} AS DOUBLE)" for r in ranges)
    low = range_lookup_sql([r.low for r in ranges])
    high = range_lookup_sql([r.high for r in ranges])
    # Halve before subtracting so the difference between two extreme doubles does not overflow.
    half_width = range_lookup_sql(
        [max(r.high / 2 - r.low / 2, sys.float_info.min) for r in ranges]
    )
    inner_bin_sql = f"floor((value / 2 - {low} / 2) / {half_width} * {n_bins - 1})"
    bin_sql = f"CASE WHEN value < {low} THEN -1 WHEN value >= {high} THEN {n_bins} ELSE {inner_bin_sql} END"
    bin_stats = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (span, value)")
        .filter("value IS NOT NULL")
        .groupBy("span", F.expr(f"{bin_sql} AS bin"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .toArrow()
        .sort_by("bin")
    )
    return {
        r: bin_stats.filter(bin_stats["span"].to_numpy() == index)
        for index, r in enumerate(ranges)
    }


def _refine_query(query: RankQuery, histogram: pa.Table) -> RankResult | RankQuery:
    """Return the result if the bin containing the rank determines it, otherwise narrow the query to that bin."""
    cumulative_counts = np.cumsum(histogram["n"].to_numpy())
    n = int(cumulative_counts[-1])
    rank = query.rank(n)
    bin_index = int(np.searchsorted(cumulative_counts, rank))
    bin_count, low, high = (
        histogram[column][bin_index].as_py() for column in ("n", "low", "high")
    )
    if low == high or rank == cumulative_counts[bin_index]:
        return RankResult(high, rank, int(cumulative_counts[bin_index]), n)
    if bin_count == 2:
        return RankResult(low, rank, rank, n)
    return replace(query, span=ValueRange(query.span.value, low, high))
