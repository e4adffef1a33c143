"""Test shard balance, row ordering and output files."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import jobs, sharding
from halfstar.llm.sharding import assign_shards, text_size, write_shards
from tests.llm.support import make_documents, table, text, to_sorted_tuples
from tests.support.plans import get_plan_text


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def assert_balanced(rows, n_shards: int) -> None:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    mean_size = shard_sizes.total() / n_shards
    assert shard_sizes.keys() == set(range(n_shards))
    assert max(
        abs(size - mean_size) for size in shard_sizes.values()
    ) <= mean_size / 64 + max(row.size for row in rows)


def by_text(docs, n_shards: int = 4):
    return assign_shards(
        docs, n_shards, text_size(), F.xxhash64("text"), F.col("doc_id")
    )


def test_job_assigns_all_documents_to_balanced_shards_without_python_udfs(
    spark, larger_dir
):
    sharded_df = jobs.balanced_shards(spark, larger_dir)
    rows = sharded_df.collect()
    texts = {row["doc_id"]: row["text"].encode() for row in table(larger_dir)}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in texts.items()
    ]
    assert to_sorted_tuples(
        (*row[:4], row.grown_shard) for row in rows
    ) == to_sorted_tuples(expected)
    assert_contiguous_slots(rows)
    assert_balanced(rows, 16)
    assert not any(
        node in get_plan_text(sharded_df)
        for node in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_shard_boundaries_approximate_exact_weighted_quantiles(spark):
    df = spark.range(40_000).selectExpr(
        "xxhash64(id) AS key", "IF(key > 0, 1, 1 + id % 400) AS size"
    )
    rows = sorted(assign_shards(df, 8, F.col("size"), F.col("key"), F.lit(0)).collect())
    sizes, shards = np.array([(row.size, row.shard) for row in rows]).T
    exact_positions = 8 * (np.cumsum(sizes) - sizes / 2) / sizes.sum()
    is_far_from_boundary = np.abs(exact_positions - exact_positions.round()) > 1 / 128
    assert (shards == np.floor(exact_positions))[
        is_far_from_boundary
    ].all() and np.bincount(shards).max() > len(rows) / 2


def test_splits_hot_key_and_keeps_small_groups_together(spark):
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 77, id DIV 6) AS kin", "1 + id % 50 AS size"
    )
    rows = assign_shards(df, 8, F.col("size"), F.col("kin"), F.col("id")).collect()
    assert_contiguous_slots(rows)
    assert_balanced(rows, 8)
    assert sorted(rows, key=lambda row: (row.shard, row.slot)) == sorted(
        rows, key=lambda row: (row.kin, row.id)
    )
    assert [
        key
        for key, n_shards in Counter(
            key for key, _ in {(r.kin, r.shard) for r in rows}
        ).items()
        if n_shards > 1
    ] == [77]


def test_resplits_oversized_ranges_after_skewed_sample(spark, monkeypatch):
    seeds = []
    original_sample = sharding._weighted_sample

    def truncate_first_sample(keys, step, seed):
        seeds.append(seed)
        return original_sample(keys, step, seed)[: None if seed else 100]

    monkeypatch.setattr(sharding, "_weighted_sample", truncate_first_sample)
    df = spark.range(20_000).selectExpr("id", "10 AS size")
    assert_balanced(
        assign_shards(df, 4, F.col("size"), F.col("id"), F.lit(0)).collect(), 4
    )
    assert len(seeds) > 1


def test_assignment_is_independent_of_input_partitioning(spark):
    texts = [text(5 + i % 40, i % 150) for i in range(200)]
    assert to_sorted_tuples(
        by_text(make_documents(spark, texts, 1))
    ) == to_sorted_tuples(by_text(make_documents(spark, texts, 7)))


def test_assigns_edge_case_rows_and_preserves_columns(odd_docs, no_docs):
    sharded_df = by_text(odd_docs)
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == to_sorted_tuples(
        odd_docs.drop("shard")
    )
    assert_contiguous_slots(sharded_df.collect())
    assert by_text(no_docs).collect() == []
    with pytest.raises(ValueError):
        by_text(odd_docs, 0)


def test_written_shards_contain_each_document_exactly_once(spark, tmp_path):
    docs = make_documents(spark, [text(30, seed) for seed in range(60)])
    assert to_sorted_tuples(
        write_shards(docs, 3, str(tmp_path / "shards")).select(docs.columns)
    ) == to_sorted_tuples(docs)
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
