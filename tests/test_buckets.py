"""Tests for bucketed tables and the rating blocks built on them: balanced buckets and no shuffle of stored rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from halfstar.plans.warehouse import bucketed_split_tables
from halfstar.plans.warehouse_sql import BUCKETED_SPLIT_TABLES_SQL
from halfstar.storage.buckets import BucketedTable
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import checkpoint
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import get_plan_text
from tests.support.stops import get_file_mtimes, stopped_before


def test_bucketed_tables_are_balanced_and_join_and_group_without_shuffle(
    spark, odd_dir, tmp_path, no_broadcast
):
    with stopped_before("user_effects"):
        bucketed_split_tables(
            spark, odd_dir, str(tmp_path), n_buckets=6, table_prefix="spring_"
        )
    mtimes_before = get_file_mtimes(tmp_path / "ratings")
    joined_df = bucketed_split_tables(
        spark, odd_dir, str(tmp_path), n_buckets=6, table_prefix="spring_"
    )
    assert get_file_mtimes(tmp_path / "ratings") == mtimes_before
    assert_same_rows(joined_df, run_sql(BUCKETED_SPLIT_TABLES_SQL, odd_dir))

    grouped_df = spark.sql(
        "SELECT avg(rating - user_effect) FROM spring_ratings JOIN spring_user_effects USING (user_id, slice) "
        "GROUP BY user_id, slice"
    )
    assert "Exchange" not in get_plan_text(joined_df) + get_plan_text(grouped_df)
    bucket_sizes = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("ratings/*.parquet")
    ]
    assert len(bucket_sizes) == 6 and max(bucket_sizes) < 0.25 * sum(bucket_sizes)


def test_table_keeps_bucketing_with_special_characters_in_path_and_rejects_name_collision(
    spark, tmp_path
):
    tables_before = {table.name for table in spark.catalog.listTables()}
    first, second = (
        BucketedTable(Folder(spark, str(tmp_path / name)))
        for name in ("it's 100% odd", "other")
    )
    first.save(spark.range(50), ["id"], 4)
    assert second.save(spark.range(0), ["id"], 4).isEmpty()
    counts_df = first.read().groupBy("id").count()
    assert counts_df.count() == 50 and "Exchange" not in get_plan_text(counts_df)
    assert {table.name for table in spark.catalog.listTables()} == tables_before

    first.register("taken")
    with pytest.raises(ValueError, match="is taken"):
        second.register("taken")
