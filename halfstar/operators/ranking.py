"""Ranking and top-k operators that never sort an unbounded table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup
from halfstar.storage.scratch import checkpoint, checkpoint_with_aggregates

ONE_TASK_ROWS = 1_000_000

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
POSITION_BITS = 33

SortOrder = Sequence[Column | str]


def top(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with their rank in ``place``. Each task outputs at most ``k`` rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank in ``place``.

    Spark applies the limit in each task before the shuffle, so skewed groups are never shuffled in full.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("place", F.row_number().over(window)).filter(f"place <= {k}")


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    return top_k_per_group(df, keys, order, 1).drop("place")


def add_global_rank(
    df: DataFrame, order: SortOrder, at_most: int | None = None, data_type: str = "INT"
) -> DataFrame:
    """Add each row's global rank as ``place``. ``at_most`` is a known upper bound on the row count.

    Large tables are range-partitioned, and each partition's ranks are offset by the number of preceding rows.
    """
    if at_most is None or at_most > ONE_TASK_ROWS:
        df, totals = checkpoint_with_aggregates(df, n=F.count("*"))
        at_most = totals["n"]
    if at_most <= ONE_TASK_ROWS:
        return df.withColumn(
            "place", F.row_number().over(Window.orderBy(*order)).cast(data_type)
        )

    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", F.shiftright("_id", POSITION_BITS))
    partition_sizes = sorted_df.groupBy("_range").count()
    partition_offsets = partition_sizes.selectExpr(
        "_range", "sum(count) OVER (ORDER BY _range) - count + 1 AS _start"
    )
    rank_sql = f"CAST(_start + _id - shiftleft(_range, {POSITION_BITS}) AS {data_type}) AS place"
    return (
        Lookup.build(partition_offsets, "_range")
        .attach(sorted_df)
        .selectExpr(*df.columns, rank_sql)
    )
