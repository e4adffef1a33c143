"""Tests for holdout split properties not covered by the reference SQL comparison."""

import pytest

from halfstar.operators import splits
from halfstar.operators.splits import (
    split_holdout,
    split_three_ways,
    mark_stratified_sample,
)
from halfstar.plans.holdouts_sql import THREE_WAY_SPLIT_SQL, WARM_HOLDOUT_SQL
from halfstar.sources.tables import Tables
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql


def ratings(spark, n_rows, rating_expr, user="id % 5"):
    columns = [
        "id AS rating_id",
        f"{user} AS user_id",
        "id % 3 AS movie_id",
        f"{rating_expr} AS rating",
    ]
    return spark.range(n_rows).selectExpr(*columns)


def test_split_is_independent_of_input_partitioning_and_order(spark, sample_dir):
    shuffled_df = (
        Tables(spark, sample_dir).ratings().repartition(13).sortWithinPartitions("ts")
    )
    labelled_df = (
        split_three_ways(shuffled_df).labelled().select("rating_id", "split_name")
    )
    assert_same_rows(labelled_df, run_sql(THREE_WAY_SPLIT_SQL, sample_dir))


def test_full_hash_breaks_ties_at_cutoff_hash_prefix(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(splits, "LOT_DIGITS", 1)
    holdout_df = split_holdout(Tables(spark, sample_dir).ratings()).held.select(
        "rating_id"
    )
    expected_sql = (
        f"SELECT rating_id FROM ({WARM_HOLDOUT_SQL}) WHERE split_name = 'validation'"
    )
    assert_same_rows(holdout_df, run_sql(expected_sql, sample_dir))


def test_identical_ratings_form_one_stratum_with_exact_sample_fraction(spark):
    marked_df = mark_stratified_sample(ratings(spark, 100, "4D"), share=0.07)
    assert collect_sorted_rows(marked_df.groupBy("stratum", "drawn").count()) == [
        (0, False, 93),
        (0, True, 7),
    ]


def test_distinct_ratings_form_four_equal_strata(spark):
    sampled_df = mark_stratified_sample(
        ratings(spark, 40_004, "0.5D + id / 10000")
    ).filter("drawn")
    assert collect_sorted_rows(sampled_df.groupBy("stratum").count()) == [
        (stratum, 1001) for stratum in range(4)
    ]


def test_single_rating_users_are_moved_back_to_training_set(spark):
    holdout = split_holdout(ratings(spark, 50, "4D", user="id"))
    assert holdout.held.isEmpty()
    assert collect_sorted_rows(holdout.kept.groupBy("moved_back").count()) == [
        (False, 45),
        (True, 5),
    ]


def test_rejects_out_of_range_sample_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        mark_stratified_sample(ratings(spark, 5, "4D"), share=1)
