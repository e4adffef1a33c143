"""Bootstrap confidence intervals for prediction error."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import double_sql


def compute_poisson_cdf() -> list[float]:
    """Return the Poisson(1) CDF at 0, 1, 2, ... until it stops increasing in double precision."""
    cdf = [math.exp(-1)]
    while (next_prob := cdf[-1] + math.exp(-1) / math.factorial(len(cdf))) > cdf[-1]:
        cdf.append(next_prob)
    return cdf


def bootstrap_rmse(
    predictions: DataFrame, n_resamples: int, confidence: float, seed: int = 0
) -> DataFrame:
    """Return the RMSE of ``prediction`` and its percentile bootstrap interval as ``n, rmse, rmse_low, rmse_high``.

    Each resample gives each row a Poisson(1) weight, which needs no coordination between tasks. Weights are
    derived from a hash of ``rating_id``, so they are deterministic across reruns and task retries. Resample 0
    is the original sample. Only two sums per resample are shuffled.
    """
    uniform_sql = f"xxhash64({seed}, rating_id, resample) / pow(2, 64) + 0.5D AS lot"
    cdf = compute_poisson_cdf()
    when_clauses = " ".join(
        f"WHEN lot < {double_sql(prob)} THEN {weight}"
        for weight, prob in enumerate(cdf)
    )
    resamples = (
        predictions.selectExpr("rating_id", "pow(rating - prediction, 2) AS square")
        .selectExpr("*", f"explode(sequence(0, {n_resamples})) AS resample")
        .selectExpr("*", uniform_sql)
        .selectExpr(
            "*",
            f"CASE WHEN resample = 0 THEN 1 {when_clauses} ELSE {len(cdf)} END AS draws",
        )
        .groupBy("resample")
        .agg(
            F.expr("sum(draws) AS n"),
            F.expr("sqrt(try_divide(sum(draws * square), sum(draws))) AS error"),
        )
    )
    tail_prob = (1 - confidence) / 2
    return resamples.selectExpr(
        "coalesce(max(n) FILTER (WHERE resample = 0), 0) AS n",
        "max(error) FILTER (WHERE resample = 0) AS rmse",
        f"percentile(error, {double_sql(tail_prob)}) FILTER (WHERE resample > 0) AS rmse_low",
        f"percentile(error, {double_sql(1 - tail_prob)}) FILTER (WHERE resample > 0) AS rmse_high",
    )
