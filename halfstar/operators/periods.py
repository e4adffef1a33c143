"""Change point detection for shifts in the mean, using optimal partitioning with pruning (PELT; Killick et al., 2012).

The squared error of any segmentation can be computed from daily totals. Spark aggregates the rows to those first, so
the cost of the search depends on the number of days rather than the number of rows.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import epoch_day
from halfstar.operators.frames import create_small_df

DEFAULT_PENALTY = 2.0

# Segmentations whose costs differ by at most this much are treated as tied.
TIE_TOLERANCE = 1e-6


def segment_by_change_points(
    df: DataFrame, value_col: str, *extra_cols: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Segment at shifts in ``value_col``, returning ``first_date, last_date, n`` and ``avg_<name>`` for each column.

    ``df`` must contain ``ts``, ``value_col`` and ``extra_cols``. The cost of a segmentation is the sum of squared
    deviations from the segment means, plus ``penalty * variance * log(n)`` per segment, using all ``n`` values.
    """
    columns = (value_col, *extra_cols)
    daily_df = df.groupBy(epoch_day().alias("day")).agg(
        F.count("*"), F.var_pop(value_col), *map(F.sum, columns)
    )
    days, counts, daily_variances, *totals = map(
        np.asarray, daily_df.toArrow().sort_by("day").columns
    )
    segments = []
    if n := int(counts.sum()):
        centered_totals = totals[0] - counts * (totals[0].sum() / n)
        variance = (counts * daily_variances + centered_totals**2 / counts).sum() / n
        starts = find_optimal_starts(
            counts, centered_totals, penalty * variance * math.log(n)
        )
        sizes = np.add.reduceat(counts, starts)
        means = (np.add.reduceat(total, starts) / sizes for total in totals)
        segments = zip(days[starts], np.maximum.reduceat(days, starts), sizes, *means)
    schema = ", ".join(
        [
            "first_date INT, last_date INT, n BIGINT",
            *(f"avg_{name} DOUBLE" for name in columns),
        ]
    )
    date_cols = {
        name: F.date_from_unix_date(name) for name in ("first_date", "last_date")
    }
    return create_small_df(df.sparkSession, segments, schema).withColumns(date_cols)


def find_optimal_starts(
    counts: np.ndarray, totals: np.ndarray, segment_penalty: float
) -> list[int]:
    """Return the start indices of the minimum-cost segmentation. Ties favor the fewest, then earliest, change points."""
    n_days = len(counts)
    cum_counts = np.append(0, np.cumsum(counts))
    cum_totals = np.append(0, np.cumsum(totals))
    if (totals**2 / counts).sum() - cum_totals[-1] ** 2 / cum_counts[
        -1
    ] <= TIE_TOLERANCE:
        return [0]

    # Dynamic programming state per start day: the minimum cost, the first-segment ends that tie with it (each with
    # its gap above the minimum), and the smallest such gap for each number of segments.
    min_cost = np.zeros(n_days + 1)
    tied_ends = {}
    gap_by_count = {n_days: {0: 0.0}}
    ends = np.array([n_days])
    for start in reversed(range(n_days)):
        explained_ss = (cum_totals[ends] - cum_totals[start]) ** 2 / (
            cum_counts[ends] - cum_counts[start]
        )
        costs = min_cost[ends] + segment_penalty - explained_ss
        min_cost[start] = costs.min()
        gaps = costs - min_cost[start]
        tied_ends[start] = list(
            zip(
                ends[gaps <= TIE_TOLERANCE].tolist(),
                gaps[gaps <= TIE_TOLERANCE].tolist(),
            )
        )
        candidates = [
            (count + 1, gap + suffix_gap)
            for end, gap in tied_ends[start]
            for count, suffix_gap in gap_by_count[end].items()
        ]
        gap_by_count[start] = {
            count: gap
            for count, gap in sorted(candidates, reverse=True)
            if gap <= TIE_TOLERANCE
        }
        # Prune ends whose gap exceeds the segment penalty, since they cannot be optimal for any earlier start.
        ends = np.append(start, ends[gaps <= segment_penalty + TIE_TOLERANCE])

    starts, slack = [0], TIE_TOLERANCE
    for n_remaining in reversed(range(1, min(gap_by_count[0]))):
        feasible_ends = (
            (end, gap)
            for end, gap in tied_ends[starts[-1]]
            if gap + gap_by_count[end].get(n_remaining, 1.0) <= slack
        )
        end, gap = next(feasible_ends)
        starts, slack = [*starts, end], slack - gap
    return starts
