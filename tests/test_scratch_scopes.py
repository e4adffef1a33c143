"""Tests that jobs clean up their own intermediate files as they run and leave other jobs' files intact."""

from concurrent.futures import ThreadPoolExecutor
from halfstar.operators.partitions import run_concurrently
from halfstar.storage.scratch import scratch_scope, stash
from tests.support.shuffles import list_scratch_tables, measure_remaining_shuffle_bytes


def assert_no_scratch_leaks(spark, job):
    tables_before = list_scratch_tables(spark)
    results = []
    shuffle_bytes = measure_remaining_shuffle_bytes(
        spark, lambda: results.append(job())
    )
    assert list_scratch_tables(spark) == tables_before and shuffle_bytes < 50_000
    assert results[0].collect()


def test_scope_cleans_up_only_tables_created_by_its_own_threads(spark):
    tables_before = list_scratch_tables(spark)
    with scratch_scope(spark):
        outer_df = stash(spark.range(2))
        with scratch_scope(spark), ThreadPoolExecutor(1) as unscoped_pool:
            run_concurrently(spark, stash, [spark.range(3), spark.range(4)])
            unscoped_df = unscoped_pool.submit(stash, spark.range(5)).result()
        assert (
            len(list_scratch_tables(spark) - tables_before) == 2
            and outer_df.count() == 2
        )
    assert (
        len(list_scratch_tables(spark) - tables_before) == 1
        and unscoped_df.count() == 5
    )
