"""Tests that join prefilters drop non-matching rows before the shuffle without losing any matches."""

import pytest

from halfstar.models.bias import BiasModel
from halfstar.models.effects import ALL_EFFECTS, MOVIE_USER, EffectFit, ModelSpec
from halfstar.operators.lookup import BROADCAST_SETTING, Lookup
from halfstar.storage.scratch import stash
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import settings
from tests.support.shuffles import (
    N_RATINGS,
    make_random_ratings,
    measure_remaining_shuffle_bytes,
)

USER_MOVIE_KEYS = ["user_id", "movie_id"]
LOW_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "1",
    BROADCAST_SETTING: "8000",
}


def measure_shuffle_with_low_broadcast_limits(spark, job):
    expected, results = job().toArrow(), []
    with settings(spark, LOW_BROADCAST_CONFIG):
        shuffle_bytes = measure_remaining_shuffle_bytes(
            spark, lambda: results.append(job().toArrow())
        )
    assert_same_rows(results[0], expected)
    return shuffle_bytes


@pytest.mark.parametrize(
    "key_type, n_keys", [("BIGINT", 1000), ("INT", 1000), ("BIGINT", 9000)]
)
def test_prefilter_keeps_all_matches_with_nulls_mixed_types_or_too_many_keys(
    spark, key_type, n_keys
):
    lookup = Lookup.build(
        spark.range(n_keys).selectExpr(
            "nullif(7 * id - 700, 0) AS key", "-id AS value"
        ),
        "key",
    )
    df = spark.range(20_000).selectExpr(
        "id", f"CAST(nullif(id DIV 2 - 700, 1) AS {key_type}) AS key"
    )
    expected = collect_sorted_rows(lookup.matched(df))
    with settings(spark, LOW_BROADCAST_CONFIG):
        assert collect_sorted_rows(lookup.picked(df)) == expected


def test_scoring_small_batch_does_not_shuffle_entire_model(spark):
    ratings_df = make_random_ratings(spark, 40).selectExpr(
        "user_id * 40 + movie_id AS user_id", "movie_id", "rating"
    )
    model = BiasModel.fit(ratings_df, effects=MOVIE_USER)
    requests_df = stash(
        spark.range(100).selectExpr("nullif(id * 900, 0) AS user_id", "id AS movie_id")
    )
    assert (
        measure_shuffle_with_low_broadcast_limits(
            spark, lambda: model.narrowed_to(requests_df).predict_new(requests_df)
        )
        < N_RATINGS
    )


def test_multi_spec_fit_does_not_shuffle_movie_effects_with_each_rating(spark):
    ratings_df = stash(
        make_random_ratings(spark, 4000).selectExpr(
            "* EXCEPT (remainder)", "INT(5 * remainder + 5) AS week"
        )
    )
    movies_df = spark.range(3990).selectExpr(
        "id AS movie_id", "STRING(id % 7) AS genres"
    )
    specs = [ModelSpec.of(ALL_EFFECTS, 4.5, f"week <= {week}") for week in range(10)]

    def fit_effects():
        return BiasModel.from_fit(
            EffectFit(ratings_df, specs, movies_df), specs[1]
        ).effect_rows()

    assert (
        measure_shuffle_with_low_broadcast_limits(spark, fit_effects) < 150 * N_RATINGS
    )
