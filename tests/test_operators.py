"""Tests for the correctness and skew handling of the general-purpose operators."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators import ranking
from halfstar.operators.frames import create_small_df
from halfstar.operators.history import predict_point_in_time
from halfstar.operators.lookup import BROADCAST_SETTING, Lookup
from halfstar.operators.quantiles import ValueRange, compute_exact_quantiles
from halfstar.operators.summary import summarize_numeric
from halfstar.plans.exploration import year_profile
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_plan_text, settings


def get_largest_task_share(df):
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_ratings_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_plan_text(year_profile(spark, sample_dir), "formatted")
    assert "GreaterThanOrEqual(rating,0.5)" in plan and "IsNotNull(user_id)" in plan
    assert "rating_id" not in plan


def test_lookup_join_is_null_safe(spark, either_join):
    lookup = Lookup.build(
        create_small_df(spark, [("a", 1), (None, 2)], "key STRING, value INT"), "key"
    )
    df = create_small_df(spark, zip(["a", "a", "b", None]), "key STRING")
    assert collect_sorted_rows(lookup.attach(df)) == [
        ("a", 1),
        ("a", 1),
        ("b", None),
        (None, 2),
    ]
    assert collect_sorted_rows(lookup.matched(df)) == [("a", 1), ("a", 1), (None, 2)]
    assert collect_sorted_rows(lookup.unmatched(df)) == [("b",)]


@pytest.mark.parametrize(
    "setting", [BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"]
)
def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(spark, setting):
    df = spark.range(100)
    small_lookup, large_lookup = (
        Lookup.build(df.selectExpr("id", f"repeat('x', {n}) AS text"), "id")
        for n in (1, 10_000)
    )
    with settings(spark, {setting: "100000"}):
        assert "BroadcastHashJoin" in get_plan_text(small_lookup.attach(df))
        assert "Broadcast" not in get_plan_text(large_lookup.attach(df))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_shuffle_lookup_spreads_hot_key_across_partitions(spark, no_broadcast, hot_key):
    df = spark.range(0, 80_000, numPartitions=16).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id % 5001) AS key"
    )
    joined_df = Lookup.build(
        spark.range(5001).selectExpr("id AS key", "-id AS value"), "key"
    ).attach(df)
    assert joined_df.filter("value <=> -key").count() == 80_000
    assert get_largest_task_share(joined_df) < 0.25


def test_attach_regrouped_colocates_regular_users_and_spreads_hot_user(
    spark, no_broadcast
):
    df = spark.range(0, 80_000, numPartitions=16).selectExpr(
        "id % 501 AS key", "id % 4001 * (id % 2) AS rater"
    )
    repartitioned_df = Lookup.build(
        spark.range(501).toDF("key"), "key"
    ).attach_regrouped(df, "rater")
    assert get_largest_task_share(repartitioned_df) < 0.25
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        n_user_partition_pairs = (
            repartitioned_df.select("rater", F.spark_partition_id()).distinct().count()
        )
    assert 4001 < n_user_partition_pairs < 1.5 * 4001


def test_running_totals_handle_skewed_movie_and_timestamp(spark):
    ratings_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS rating_id",
        "IF(id % 3 = 0, 1, id % 500) AS movie_id",
        "3D AS rating",
        "IF(id % 2 = 0, 0, id) AS ts",
    )
    assert get_largest_task_share(predict_point_in_time(ratings_df)) < 0.35


def test_global_rank_is_contiguous_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", 10)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = ranking.add_global_rank(
            spark.range(1000).repartition(5), [F.desc("id")]
        )
    assert ranked_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(ranked_df) == [(i, 1000 - i) for i in range(1000)]


def test_top_k_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS side", "id")
    top_k_df = ranking.top_k_per_group(df, ["side"], [F.desc("id")], 2)
    assert get_plan_text(top_k_df).count("WindowGroupLimit") == 2
    assert collect_sorted_rows(top_k_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]


def test_quartiles_interpolate_and_ignore_non_finite_values(spark):
    df = create_small_df(
        spark, zip([4.0, 1.0, 3.0, 2.0, None, math.nan, -math.inf]), "x DOUBLE"
    )
    assert collect_sorted_rows(summarize_numeric(df, ["x"])) == [
        ("x", "numeric", 7, 3, 1.0, 1.75, 2.5, 2.5, 3.25, 4.0)
    ]


def test_quantiles_are_exact_regardless_of_distribution_and_initial_range(spark):
    rng = random.Random(2)
    columns = {
        "heavy_tail": [rng.lognormvariate(0, 9) for _ in range(20_000)],
        "mostly_zero": [rng.choice([0.0, 0.0, rng.gauss(0, 1)]) for _ in range(20_000)],
        "outliers": [-1e308, 1e308, *(1 + rng.random() * 1e-9 for _ in range(19_998))],
    }
    df = create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{name} DOUBLE" for name in columns)
    )
    quantiles = compute_exact_quantiles(
        df, {name: ValueRange(name, 50, 60) for name in columns}
    )
    for name, values in columns.items():
        assert quantiles[name] == pytest.approx(
            np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-15, abs=0
        )
