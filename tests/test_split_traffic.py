"""Tests for the scratch storage and shuffle volume of holdout splits."""

from halfstar.operators.lookup import BROADCAST_SETTING, Lookup
from halfstar.operators.splits import split_three_ways
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import stash
from tests.support.compare import assert_same_rows
from tests.support.plans import settings
from tests.support.shuffles import N_RATINGS, measure_remaining_shuffle_bytes


def test_split_writes_few_scratch_bytes_per_rating(spark):
    columns = (
        "id AS rating_id",
        "id DIV 40 AS user_id",
        "id % 40 AS movie_id",
        "1D + id % 5 AS rating",
    )
    splits = split_three_ways(
        spark.range(0, N_RATINGS, numPartitions=2).selectExpr(*columns)
    )
    assert [
        split_df.count() for split_df in (splits.train, splits.test, splits.validation)
    ] == [57_600, 14_400, 8_000]
    assert sum(Folder(spark, path).n_bytes() for path in splits.scratch) < 8 * N_RATINGS


def test_attach_rare_does_not_shuffle_unmatched_rows(spark):
    df = stash(
        spark.range(0, N_RATINGS, numPartitions=2).selectExpr(
            "nullif(id, 0) AS key", "xxhash64(id) AS load"
        )
    )
    lookup = Lookup.build(
        spark.range(0, N_RATINGS, 80).selectExpr("nullif(id, 0) AS key", "id"), "key"
    )
    results = []
    with settings(
        spark, {BROADCAST_SETTING: "20000", "spark.sql.autoBroadcastJoinThreshold": "1"}
    ):
        assert (
            measure_remaining_shuffle_bytes(
                spark, lambda: results.append(lookup.attach_rare(df).toArrow())
            )
            < 2 * N_RATINGS
        )
    assert_same_rows(lookup.attach(df), results[0])
