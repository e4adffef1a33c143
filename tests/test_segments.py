"""Tests for partition sizing in k-means user segmentation."""

from pyspark.sql import functions as F

from halfstar.models import affinity


def test_partition_size_stays_bounded_as_user_count_grows(spark, monkeypatch):
    monkeypatch.setattr(affinity, "TASK_AFFINITIES", 1000)
    columns = (
        "id DIV 2 AS user_id",
        "STRING(id % 2) AS genre_label",
        "DOUBLE(id % 12) AS affinity",
    )
    segments_df = affinity.segment_users(spark.range(20_000).selectExpr(*columns))
    partition_sizes = [
        n for _, n in segments_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 700
