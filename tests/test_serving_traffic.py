"""Tests that scoring avoids redundant shuffles when the model is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel
from halfstar.operators import lookup
from halfstar.plans.evaluation import cold_start_evaluation
from halfstar.plans.releasing import gated_model_release
from halfstar.plans.serving import score_requested_pairs
from halfstar.sources.tables import Tables
from halfstar.storage.folder import Folder
from halfstar.streaming.feed import stream_error_monitor
from tests.support.plans import get_plan_text, settings
from tests.support.shuffles import (
    N_RATINGS,
    make_random_ratings,
    measure_remaining_shuffle_bytes,
)
from tests.support.tables import to_arrival_time, write_tables


@pytest.fixture
def probes(monkeypatch, no_broadcast):
    """Record the join keys and query plan of each DataFrame sampled for hot keys."""
    plans = []
    original_sample_counts = lookup._sample_counts

    def spy_sample_counts(df, keys):
        plans.append((*keys, get_plan_text(df)))
        return original_sample_counts(df, keys)

    monkeypatch.setattr(lookup, "_sample_counts", spy_sample_counts)
    return plans


def assert_id_lookups_avoid_exchange(probes):
    plans = [plan for key, plan in probes if key in ("user_id", "movie_id")]
    assert plans and not any("Exchange" in plan for plan in plans)


def test_cold_start_evaluation_detects_hot_keys_without_shuffling_feed(
    spark, odd_dir, probes
):
    cold_start_evaluation(spark, odd_dir)
    assert_id_lookups_avoid_exchange(probes)


def test_scoring_detects_hot_keys_without_shuffling_requests(spark, odd_dir, probes):
    score_requested_pairs(spark, odd_dir)
    assert_id_lookups_avoid_exchange(probes)


def test_model_release_detects_hot_keys_without_shuffling_feed(spark, tmp_path, probes):
    feed = [(1, 1, 1, 4.0, 0, to_arrival_time(0))] * 2
    gated_model_release(
        spark, write_tables(tmp_path, ratings=[(1, 1, 1, 3.0, 0)], rating_feed=feed)
    )
    assert_id_lookups_avoid_exchange(probes)


def test_micro_batch_does_not_shuffle_all_user_effects(spark, odd_dir, tmp_path):
    ratings_df = make_random_ratings(spark, 40).withColumn(
        "user_id", F.expr("user_id * 40 + movie_id")
    )
    model_dir = str(tmp_path / "model")
    BiasModel.fit(ratings_df, Tables(spark, odd_dir).movies()).save(
        Folder(spark, model_dir)
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            lookup.BROADCAST_SETTING: "100000",
        },
    ):
        shuffle_bytes = measure_remaining_shuffle_bytes(
            spark, lambda: stream_error_monitor(spark, odd_dir, model_dir=model_dir)
        )
    assert shuffle_bytes < 2 * N_RATINGS
