"""Point-in-time running totals for each rating, computed without a single-partition sort.

The timeline is split at quantiles into periods of equal row count. The totals before a rating are those of all
earlier periods, joined from a small table, plus a window over its own period. Partitioning by period spreads even
the most rated movie over all tasks, and one shuffle of the ratings serves both the global and per-movie windows.

Each split point gets its own one-second period, and a heavily skewed timestamp is always a split point. Ratings with
the same timestamp are excluded from each other's totals, so these periods need no ordering and are spread over tasks.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import DEFAULT_LAMBDA
from halfstar.functions.numbers import double_sql
from halfstar.operators.lookup import Lookup
from halfstar.operators.partitions import run_concurrently, get_shuffle_partitions


def predict_point_in_time(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Add ``mu``, ``n_earlier`` and ``prediction``: the movie's shrunk mean over strictly earlier ratings."""
    n_partitions = get_shuffle_partitions(ratings.sparkSession)
    period_df = _assign_periods(ratings, n_partitions)
    scopes = {"all": [], "movie": ["movie_id"]}
    df = period_df.repartitionById(n_partitions, "task")
    for scope, keys in scopes.items():
        partition_cols = ", ".join(["task", "period", *keys])
        window = f"OVER (PARTITION BY {partition_cols} ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        df = df.selectExpr(
            "*",
            f"count(*) {window} AS {scope}_n",
            f"sum(rating) {window} AS {scope}_stars",
        )
    for prior_totals in run_concurrently(
        ratings.sparkSession,
        lambda item: _compute_prior_totals(period_df, *item),
        scopes.items(),
    ):
        df = prior_totals.attach(df, skewed_like=period_df)

    def total_sql(name: str) -> str:
        return f"(coalesce({name}, 0) + coalesce({name}_carried, 0))"

    shrinkage = double_sql(lam)
    mu = f"try_divide({total_sql('all_stars')}, {total_sql('all_n')})"
    prediction = f"try_divide({total_sql('movie_stars')} + {shrinkage} * {mu}, {total_sql('movie_n')} + {shrinkage})"
    return df.selectExpr(
        *ratings.columns,
        f"{mu} AS mu",
        f"{total_sql('movie_n')} AS n_earlier",
        f"{prediction} AS prediction",
    )


def _assign_periods(ratings: DataFrame, n_partitions: int) -> DataFrame:
    """Add ``period`` and the partition id ``task``: fixed per long period, hashed per row for one-second periods."""
    quantiles = set(
        ratings.approxQuantile(
            "ts", [i / n_partitions for i in range(n_partitions)], 0.25 / n_partitions
        )
    ) or {0.0}
    splits = sorted({-math.inf, *quantiles, *(ts + 1 for ts in quantiles), math.inf})
    period_df = Bucketizer(splits=splits, inputCol="ts", outputCol="period").transform(
        ratings
    )
    is_split_point = f"ts IN ({', '.join(f'{int(ts)}L' for ts in quantiles)})"
    partition_id = f"pmod(IF({is_split_point}, hash(rating_id), CAST(period / 2 AS INT)), {n_partitions}) AS task"
    return period_df.selectExpr(
        *ratings.columns, "CAST(period AS INT) AS period", partition_id
    )


def _compute_prior_totals(
    period_df: DataFrame, scope: str, keys: Sequence[str]
) -> Lookup:
    """For each group and period, compute the count and sum of the group's ratings in all earlier periods."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window = f"OVER ({partition_clause} ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    totals = period_df.groupBy(*keys, "period").agg(
        F.expr(f"sum(count(*)) {window} AS {scope}_n_carried"),
        F.expr(f"sum(sum(rating)) {window} AS {scope}_stars_carried"),
    )
    return Lookup.build(totals.dropna(), *keys, "period")
