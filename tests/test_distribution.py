"""Tests for predicted rating probabilities on data with a known distribution."""

from fractions import Fraction

import numpy as np
import pytest

from halfstar.models.distribution import CRPS_SQL, RatingDistribution
from halfstar.operators.frames import create_small_df
from tests.support.plans import get_plan_text

SCORED_SCHEMA = "rating DOUBLE, raw_prediction DOUBLE"


def make_binomial_ratings(spark, seed: int):
    """Sample ratings from nine Bernoulli trials worth half a star each.

    The variance shrinks and the skewness grows towards both ends of the rating scale.
    """
    rng = np.random.default_rng(seed)
    p = rng.random(40_000)
    return create_small_df(
        spark, zip(0.5 + rng.binomial(9, p) / 2, 0.5 + 4.5 * p), SCORED_SCHEMA
    )


def test_probabilities_are_monotonic_and_calibrated_on_holdout_across_rating_scale(
    spark,
):
    model = RatingDistribution.fit(make_binomial_ratings(spark, 1))
    assert (
        np.diff(model.at_least, axis=0).min() > -1e-12
        and np.diff(model.at_least, axis=1).max() < 1e-12
    )

    forecasts_df = model.apply(make_binomial_ratings(spark, 2))
    assert "Exchange hashpartitioning" not in get_plan_text(forecasts_df)
    rows = forecasts_df.drop("at_least").toPandas()
    in_interval = rows.rating.between(rows.rating_low, rows.rating_high)
    width = rows.rating_high - rows.rating_low
    bins = (
        rows.assign(inside=in_interval, width=width, liked=rows.rating >= 4)
        .groupby(rows.raw_prediction // 0.5)
        .mean()
    )
    np.testing.assert_allclose(bins.inside, bins.interval_chance, atol=0.02)
    np.testing.assert_allclose(bins.liked, bins.like_chance, atol=0.03)
    assert (
        rows.interval_chance.min() >= 0.9 - 1e-8
        and bins.width.iloc[[0, -1]].max() < bins.width.iloc[4] / 2
    )


def test_point_mass_crps_equals_absolute_error_and_fit_ignores_nulls(spark):
    model = RatingDistribution.fit(
        create_small_df(
            spark, [(3.0, 2.0), (3.2, 4.0), (None, 3.0), (5.0, None)], SCORED_SCHEMA
        )
    )
    forecasts_df = model.apply(
        create_small_df(spark, [(4.5, 9.0), (0.5, -1.0), (1.0, None)], SCORED_SCHEMA)
    )
    columns = (
        "rating",
        "rating_low",
        "median_rating",
        "rating_high",
        "interval_chance",
        CRPS_SQL,
    )
    expected = [
        (0.5, 3.0, 3.0, 3.0, 1.0, 2.5),
        (1.0, *[None] * 5),
        (4.5, 3.0, 3.0, 3.0, 1.0, 1.5),
    ]
    assert sorted(forecasts_df.selectExpr(*columns).collect()) == expected


def test_empty_training_set_yields_null_forecasts_and_invalid_parameters_raise(spark):
    model = RatingDistribution.fit(create_small_df(spark, [], SCORED_SCHEMA))
    scored_df = create_small_df(spark, [(4.0, 3.0)], SCORED_SCHEMA)
    assert model.apply(scored_df).collect() == [(4.0, 3.0, *[None] * 6)]
    for invalid_kwargs in ({"coverage": Fraction(1)}, {"liked_stars": 3.7}):
        with pytest.raises(ValueError, match="must lie"):
            model.apply(scored_df, **invalid_kwargs)
