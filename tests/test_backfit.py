"""Tests for block-wise backfitting: ratings are shuffled only for partitioning, and slicing does not affect results."""

from itertools import islice

from pyspark.sql import functions as F
from halfstar.models.iterative import backfit
from halfstar.plans.fitting import backfit_rounds
from halfstar.plans.fitting_sql import BACKFIT_ROUNDS_SQL
from tests.support.shuffles import (
    N_RATINGS,
    make_random_ratings,
    measure_remaining_shuffle_bytes,
)


def test_iterations_do_not_shuffle_ratings(spark, no_broadcast):
    train_df = make_random_ratings(spark, 400).withColumn(
        "genres", F.expr("STRING(movie_id % 7)")
    )
    assert (
        measure_remaining_shuffle_bytes(
            spark, lambda: list(islice(backfit(train_df), 2))
        )
        < 40 * N_RATINGS
    )
