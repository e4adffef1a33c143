"""Tests for the shuffle footprint of the Newton iterations in the Bradley-Terry fit."""

from halfstar.models.paired import fit_bradley_terry
from tests.support.shuffles import (
    N_RATINGS,
    make_random_ratings,
    measure_remaining_shuffle_bytes,
)


def test_newton_iterations_do_not_retain_shuffle_data_per_movie_and_block(spark):
    ratings = make_random_ratings(spark, 40_000)
    assert (
        measure_remaining_shuffle_bytes(
            spark, lambda: fit_bradley_terry(ratings).collect()
        )
        < 70 * N_RATINGS
    )


def test_returns_no_strengths_when_each_user_rated_one_movie(spark):
    assert (
        fit_bradley_terry(
            make_random_ratings(spark, 400).filter("movie_id < 10")
        ).collect()
        == []
    )
