"""Approximate counting with fixed-size sketches, which avoids shuffling every distinct value."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers use at most 16 KB and give a standard error of 0.8%.
HLL_BITS = 14

# A frequent-items sketch that tracks m values overcounts by at most 3.5 / m of the total row count.
FREQUENT_ITEMS_ERROR = Fraction(7, 2)
MERGE_GROUPS = 256


def build_user_sketches(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's exact row count (``n``) and a HyperLogLog sketch of its user IDs (``users``)."""
    return ratings.groupBy(*keys).agg(
        F.expr("count(*) AS n"), F.hll_sketch_agg("user_id", HLL_BITS).alias("users")
    )


def merge_user_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll sketches up to ``keys``. A user who appears in several merged groups is counted once."""
    return sketches.groupBy(*keys).agg(
        F.expr("sum(n) AS n"), F.hll_union_agg("users").alias("users")
    )


def find_frequent_values(
    df: DataFrame, column: str, min_support: Fraction, max_error: Fraction
) -> DataFrame:
    """Return ``<column>, n_estimate, n_total`` for each value with a relative frequency of at least ``min_support``.

    Estimates never undercount, and overcount by at most ``max_error`` times the row count, so values within
    that margin of the threshold may be false positives. Per-task sketches are merged in two stages, which
    keeps the final merge small regardless of the number of tasks.
    """
    top_k = math.ceil(1 / (min_support - max_error))
    max_items_tracked = max(top_k, math.ceil(FREQUENT_ITEMS_ERROR / max_error))
    return (
        df.selectExpr(column, f"spark_partition_id() % {MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS n"),
        )
        # Combining zero sketches raises an error. Group by a constant so that empty input returns no rows.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(n) AS n_total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS ({column}, n_estimate)",
            "n_total",
        )
        .filter(
            f"n_estimate * {min_support.denominator} >= n_total * {min_support.numerator}"
        )
    )
