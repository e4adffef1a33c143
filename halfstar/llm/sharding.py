"""Size-balanced sharding by range partitioning on sampled splitters, using only DataFrame functions.

A size-weighted sample of the keys provides quantile boundaries for many more ranges than there are shards. Exact range
sizes are then computed, and oversized ranges are resampled and split again. A shard consists of consecutive ranges,
so its size is exact rather than estimated, and no task ever sorts more than a few ranges.
"""

import json
from collections.abc import Sequence
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from halfstar.llm.columns import nest_row
from halfstar.operators.frames import create_small_df
from halfstar.operators.partitions import get_shuffle_partitions
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import release_stash, stash

RANGES_PER_SHARD = 128
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 16

# A range is oversized if, excluding its first key, it exceeds this multiple of the target size.
OVERFULL = 2

LOWEST = -(1 << 63)

SortKey = tuple[int, int]


def text_size() -> Column:
    """Return the size of a document's full text in UTF-8 bytes (0 if null), plus one for its separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group_key: Column, member_key: Column
) -> DataFrame:
    """Add each row's ``shard`` and its consecutive ``slot`` within that shard, ordered by ``group_key, member_key``.

    Both keys are integers, and nulls sort first. A group is split only if it is too large for one range, so using a
    text hash as ``group_key`` shuffles a corpus while keeping duplicates adjacent. Rows with equal keys share a shard
    and get consecutive slots. A size that is null or below 1 counts as 1. Each shard's size differs from the mean by
    at most 1/64 of the mean plus the size of one key, so small inputs can leave some shards empty.
    The input is scanned twice. Existing ``shard`` and ``slot`` columns are overwritten. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    spark = df.sparkSession
    keyed = nest_row(
        df,
        F.coalesce(group_key.cast("long"), F.lit(LOWEST)).alias("major"),
        F.coalesce(member_key.cast("long"), F.lit(LOWEST)).alias("minor"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
    )
    keys = stash(
        keyed.groupBy("major", "minor").agg(
            F.sum("size").alias("size"), F.count("*").alias("n")
        )
    )
    splitters, ranges = _compute_range_partitions(
        keys,
        max(
            RANGES_PER_SHARD * n_shards, RANGES_PER_TASK * get_shuffle_partitions(spark)
        ),
    )
    release_stash(keys)

    layout = create_small_df(
        spark,
        _assign_ranges_to_shards(ranges, n_shards),
        "range INT, shard INT, first_slot BIGINT",
    )
    sharded = keyed.withColumn("range", _range_index(splitters)).join(
        F.broadcast(layout), "range", "left"
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy("major", "minor"))
        - 1
    )
    doc = (
        F.col("doc").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return sharded.withColumn("slot", slot).select(doc.alias("doc")).select("doc.*")


def write_shards(docs: DataFrame, n_shards: int, out_dir: str) -> DataFrame:
    """Write the documents as Parquet partitioned by shard and return the table. Each file holds consecutive slots."""

    def build() -> DataFrame:
        sharded = assign_shards(
            docs, n_shards, text_size(), F.xxhash64("text"), F.col("doc_id")
        )
        return sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )

    return Folder(docs.sparkSession, out_dir).stage(build, partition_by=["shard"])


def _compute_range_partitions(
    keys: DataFrame, n_ranges: int
) -> tuple[list[SortKey], list[Row]]:
    """Return splitters that leave no range oversized, along with the totals of each non-empty range."""
    target_size = max(1.0, (keys.agg(F.sum("size")).first()[0] or 0) / n_ranges)
    splitters: list[SortKey] = []
    keys_to_split = keys.withColumn("range", F.lit(0))
    for seed in count():
        sample = _weighted_sample(keys_to_split, target_size / SAMPLES_PER_RANGE, seed)
        splitters = sorted(
            {*splitters, *_quantile_keys(sample, splitters, target_size)}
        )
        with_range = keys.withColumn("range", _range_index(splitters))
        first_size = F.min_by("size", F.struct("major", "minor")).alias("first_size")
        ranges = (
            with_range.groupBy("range")
            .agg(F.sum("size").alias("size"), F.sum("n").alias("n"), first_size)
            .collect()
        )
        oversized = [
            stats.range
            for stats in ranges
            if stats.size - stats.first_size > OVERFULL * target_size
        ]
        if not oversized:
            return splitters, sorted(ranges)
        keys_to_split = with_range.filter(F.col("range").isin(oversized))


def _weighted_sample(keys: DataFrame, step: float, seed: int) -> list[tuple]:
    """Sample about one key per ``step`` of size, as sorted ``range, major, minor, weight`` rows with unbiased weights."""
    uniform = F.shiftrightunsigned(
        F.xxhash64("major", "minor", F.lit(seed)), 11
    ) / float(1 << 53)
    sampled = keys.filter(uniform * step < F.col("size"))
    return sorted(
        sampled.select(
            "range", "major", "minor", F.greatest("size", F.lit(step))
        ).collect()
    )


def _quantile_keys(
    sample: Sequence[tuple], splitters: Sequence[SortKey], target_size: float
) -> list[SortKey]:
    """Return the keys at which the cumulative weight of each sampled range crosses a multiple of ``target_size``.

    The first boundary within a group is moved to the start of that group; only later boundaries split it.
    """
    boundaries = []
    for range_id, range_sample in groupby(sample, itemgetter(0)):
        last_group = splitters[range_id - 1][0] if range_id else None
        cumulative_weight = 0.0
        for _, major, minor, weight in range_sample:
            cumulative_weight += weight
            if cumulative_weight > target_size:
                boundaries.append((major, minor if major == last_group else LOWEST))
                last_group = major
                cumulative_weight = cumulative_weight % target_size
    return boundaries


def _range_index(splitters: Sequence[SortKey]) -> Column:
    """Count the splitters less than or equal to the row's key, using binary search."""
    splitters_json = json.dumps(
        [{"major": major, "minor": minor} for major, minor in splitters]
    )
    splitter_array = F.from_json(
        F.lit(splitters_json), "ARRAY<STRUCT<major: BIGINT, minor: BIGINT>>"
    )
    key = F.struct("major", "minor")
    steps = F.lit([1 << bit for bit in range(len(splitters).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(splitter_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _assign_ranges_to_shards(
    ranges: Sequence[Row], n_shards: int
) -> list[tuple[int, int, int]]:
    """Return ``range, shard, first_slot``, assigning each range to the shard that covers its midpoint by cumulative size."""
    total_size = sum(stats.size for stats in ranges)
    layout = []
    cumulative_size = 0
    next_slots = [0] * n_shards
    for stats in ranges:
        shard = (2 * cumulative_size + stats.size) * n_shards // (2 * total_size)
        layout.append((stats.range, shard, next_slots[shard]))
        cumulative_size += stats.size
        next_slots[shard] += stats.n
    return layout
