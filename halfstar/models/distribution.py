"""Estimate the rating distribution conditional on any model's prediction (Henzi, Ziegel and Gneiting, 2021).

Errors are skewed and heteroscedastic: a prediction of 4.8 can be far too high but only slightly too low. Isotonic
distributional regression assumes only that the probability of reaching each rating is non-decreasing in the
prediction. It fits one isotonic regression per half-star threshold, on a histogram of the 451 prediction levels
defined in :mod:`halfstar.models.calibration`.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import MAX_RATING, LIKE_THRESHOLD, MIN_RATING
from halfstar.functions.numbers import EPSILON, double_sql
from halfstar.models.calibration import (
    TARGET_COVERAGE,
    LEVEL_SQL,
    LEVELS,
    isotonic_means,
)
from halfstar.operators.frames import create_small_df

RATING_STEP = 0.5
RATING_THRESHOLDS = np.arange(
    MIN_RATING + RATING_STEP, MAX_RATING + RATING_STEP, RATING_STEP
).tolist()

FORECAST_SCHEMA = (
    "_level INT, at_least ARRAY<DOUBLE>, like_chance DOUBLE, median_rating DOUBLE, "
    "rating_low DOUBLE, rating_high DOUBLE, interval_chance DOUBLE"
)

# Continuous ranked probability score (CRPS) per row. For a point forecast it equals the absolute error.
CRPS_SQL = " + ".join(
    f"{double_sql(RATING_STEP)} * pow(at_least[{i}] - INT(rating >= {double_sql(threshold)}), 2)"
    for i, threshold in enumerate(RATING_THRESHOLDS)
)


@dataclass(frozen=True)
class RatingDistribution:
    """Conditional rating distribution for each prediction level.

    ``at_least[level][i]`` is ``P(rating >= RATING_THRESHOLDS[i])``. It is empty if there was no training data.
    """

    at_least: list[list[float]]

    @classmethod
    def fit(cls, scored: DataFrame) -> RatingDistribution:
        """Fit in a single pass on the ``rating, raw_prediction`` columns of held-out rows.

        Rows with a null in either column are ignored, ratings are rounded down to half stars, and levels without rows
        are interpolated.
        """
        count_exprs = (
            F.count_if(F.col("rating") >= threshold) for threshold in RATING_THRESHOLDS
        )
        by_level = scored.dropna(subset=["rating", "raw_prediction"]).groupBy(
            F.expr(LEVEL_SQL).alias("level")
        )
        histogram = by_level.agg(F.count("*"), *count_exprs).toArrow().sort_by("level")
        levels, counts, *n_at_least = map(np.asarray, histogram.columns)
        if not len(levels):
            return cls([])
        return cls(
            np.transpose(
                [
                    np.interp(LEVELS, levels, isotonic_means(counts, n))
                    for n in n_at_least
                ]
            ).tolist()
        )

    def apply(
        self,
        scored: DataFrame,
        coverage: Fraction = TARGET_COVERAGE,
        liked_stars: float = LIKE_THRESHOLD,
    ) -> DataFrame:
        """Add ``at_least, like_chance, median_rating, rating_low, rating_high, interval_chance`` without a shuffle.

        The prediction interval excludes at most ``(1 - coverage) / 2`` in each tail. Its bounds are half stars, so its
        actual probability, ``interval_chance``, usually exceeds ``coverage``. All added columns are null if
        ``raw_prediction`` is null or the distribution is empty.
        """
        if not 0 < coverage < 1 or liked_stars not in RATING_THRESHOLDS:
            raise ValueError(
                f"coverage must lie between 0 and 1, and liked_stars be one of {RATING_THRESHOLDS}"
            )
        tail_prob = float(1 - coverage) / 2

        def build_forecast_row(level: int, probs: list[float]) -> tuple:
            indices = [
                sum(prob > cutoff + EPSILON for prob in probs)
                for cutoff in (0.5, 1 - tail_prob, tail_prob)
            ]
            quantiles = (MIN_RATING + RATING_STEP * i for i in indices)
            survival = [1.0, *probs, 0.0]
            return (
                level,
                probs,
                probs[RATING_THRESHOLDS.index(liked_stars)],
                *quantiles,
                survival[indices[1]] - survival[indices[2] + 1],
            )

        forecasts = create_small_df(
            scored.sparkSession,
            map(build_forecast_row, LEVELS, self.at_least),
            FORECAST_SCHEMA,
        )
        return (
            scored.withColumn("_level", F.expr(LEVEL_SQL))
            .join(F.broadcast(forecasts), "_level", "left")
            .drop("_level")
        )
