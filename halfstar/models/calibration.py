"""Monotonic calibration and prediction intervals for any rating model.

Calibration uses isotonic regression on predictions binned to 0.01 stars. Its input is a 451-level histogram, which is
aggregated map-side before the shuffle. Intervals are split conformal: the radius is an exact order statistic of the
absolute errors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import MAX_RATING, MIN_RATING
from halfstar.functions.numbers import EPSILON, double_sql
from halfstar.functions.ratings import clamp, clamp_sql
from halfstar.operators.quantiles import RankQuery, ValueRange, compute_order_statistics

TARGET_COVERAGE = Fraction(9, 10)
RATING_SCALE_WIDTH = MAX_RATING - MIN_RATING

LEVELS_PER_STAR = 100
LEVELS = range(
    round(LEVELS_PER_STAR * MIN_RATING), round(LEVELS_PER_STAR * MAX_RATING) + 1
)
LEVEL_SQL = f"INT(floor({LEVELS_PER_STAR} * {clamp_sql('raw_prediction')} + {double_sql(0.5 + EPSILON)}))"


@dataclass(frozen=True)
class Calibration:
    """The calibrated ``values`` per level (None leaves predictions unchanged) and the interval ``radius``."""

    values: list[float] | None = None
    radius: float = RATING_SCALE_WIDTH

    @classmethod
    def fit(
        cls, scored: DataFrame, coverage: Fraction = TARGET_COVERAGE
    ) -> Calibration:
        """Fit on the ``rating, raw_prediction`` columns of held-out rows. ``scored`` is scanned several times.

        Empty levels are interpolated. With too few rows to guarantee the coverage, intervals span the rating scale.
        """
        if not 0 < coverage < 1:
            raise ValueError("coverage must lie between 0 and 1")
        histogram = (
            scored.groupBy(F.expr(LEVEL_SQL).alias("level"))
            .agg(F.count("rating"), F.sum("rating"))
            .dropna()
        )
        levels, counts, rating_sums = map(
            np.asarray, histogram.toArrow().sort_by("level").columns
        )
        if not len(levels):
            return cls()
        calibration = cls(
            np.interp(LEVELS, levels, isotonic_means(counts, rating_sums)).tolist()
        )
        n = int(counts.sum())
        if (rank := math.ceil(Fraction(str(coverage)) * (n + 1))) > n:
            return calibration
        errors = calibration.apply(scored).selectExpr(
            "abs(rating - prediction) AS error"
        )
        stats = compute_order_statistics(
            errors,
            {
                "radius": RankQuery(
                    ValueRange("error", 0.0, RATING_SCALE_WIDTH), lambda _: rank
                )
            },
        )
        return replace(calibration, radius=float(stats["radius"].value))

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add the calibrated ``prediction`` and its interval ``rating_low, rating_high`` from ``raw_prediction``."""
        prediction_sql = "raw_prediction"
        if self.values:
            prediction_sql = f"array({', '.join(map(double_sql, self.values))})[{LEVEL_SQL} - {LEVELS.start}]"
        radius = double_sql(self.radius)
        interval = {
            "rating_low": clamp(f"prediction - {radius}"),
            "rating_high": clamp(f"prediction + {radius}"),
        }
        return scored.withColumn("prediction", F.expr(prediction_sql)).withColumns(
            interval
        )


def isotonic_means(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fit non-decreasing least-squares means to ordered groups with the pool adjacent violators algorithm (PAVA)."""
    pools: list[tuple[int, int, float]] = []
    for count, total in zip(counts.tolist(), totals.tolist()):
        width = 1
        while pools and pools[-1][2] / pools[-1][1] > total / count:
            width, count, total = (
                curr + prev for curr, prev in zip((width, count, total), pools.pop())
            )
        pools.append((width, count, total))
    return np.repeat(
        [total / count for _, count, total in pools], [width for width, _, _ in pools]
    )
