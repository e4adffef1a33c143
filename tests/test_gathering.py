"""Tests for fitting and scoring many regularisation strengths on ratings partitioned by user."""

import pytest

from halfstar.models.bias import BiasModel
from halfstar.models.effects import ALL_EFFECTS, EffectFit, ModelSpec
from halfstar.operators.lookup import BROADCAST_SETTING
from halfstar.storage.scratch import stash
from tests.support.compare import assert_same_rows
from tests.support.plans import settings
from tests.support.shuffles import measure_remaining_shuffle_bytes

N_RATINGS = 60_000
LOW_BROADCAST_CONFIG = {
    BROADCAST_SETTING: "20000",
    "spark.sql.autoBroadcastJoinThreshold": "1",
}


@pytest.fixture(scope="module")
def site(spark):
    """Return skewed synthetic data: one user has 10% of the ratings, and 20 of 3,000 movies have half of them."""
    columns = (
        "IF(id % 10 = 0, -1, id DIV 4) AS user_id",
        "pmod(xxhash64(id), IF(id % 2 = 0, 20, 3000)) AS movie_id",
        "1D + pmod(xxhash64(id, 1), 5) AS rating",
        "INT(2020 + pmod(xxhash64(id, 2), 2)) AS rating_year",
        "IF(id % 7 = 0, pmod(xxhash64(id, 3), 10), -1) AS week",
    )
    ratings_df = stash(spark.range(0, N_RATINGS, numPartitions=2).selectExpr(*columns))
    return ratings_df, spark.range(2990).selectExpr(
        "id AS movie_id", "STRING(id % 7) AS genres"
    )


def test_multi_lambda_fit_avoids_shuffling_wide_rows_and_matches_single_fit(
    spark, site
):
    ratings_df, movies_df = site
    specs = [ModelSpec.of(ALL_EFFECTS, step / 2, "week < 4") for step in range(21)]
    fits = []
    with settings(spark, LOW_BROADCAST_CONFIG):
        shuffle_bytes = measure_remaining_shuffle_bytes(
            spark, lambda: fits.append(EffectFit(ratings_df, specs, movies_df))
        )
    assert shuffle_bytes < 50 * N_RATINGS
    effects_df = BiasModel.from_fit(fits[0], specs[9]).effect_rows().filter("n > 0")
    assert_same_rows(
        effects_df,
        BiasModel.fit(ratings_df.filter("week < 4"), movies_df, lam=4.5)
        .effect_rows()
        .toArrow(),
    )


def test_multi_lambda_scoring_does_not_shuffle_all_user_aggregates(spark, site):
    ratings_df, movies_df = site
    specs = [ModelSpec.of(ALL_EFFECTS, step / 2) for step in range(21)]
    results = []
    cold_start_df = spark.sql(
        "SELECT * FROM VALUES (-5L, 1L, 3D, 2020, 0L), (NULL, 1L, 3D, 2020, 0L), (1, -5, 3, 2020, 0)"
    )
    test_df = stash(ratings_df.filter("week = 3").union(cold_start_df))
    with settings(spark, LOW_BROADCAST_CONFIG):
        fit = EffectFit(ratings_df, specs, movies_df)
        prediction_exprs = (
            f"{fit.raw_sql(spec)} AS p{i}" for i, spec in enumerate(specs)
        )
        scored_df = fit.attach(test_df).selectExpr(*test_df.columns, *prediction_exprs)
        assert (
            measure_remaining_shuffle_bytes(
                spark, lambda: results.append(scored_df.toArrow())
            )
            < 12 * N_RATINGS
        )
    single_fit_df = (
        BiasModel.fit(ratings_df, movies_df, lam=4.5)
        .predict(test_df)
        .selectExpr(*test_df.columns, "raw_prediction AS p9")
    )
    assert_same_rows(single_fit_df, results[0].select(single_fit_df.columns))
