"""Fit movie and user effects, and their variances, as a crossed random-effects model.

A single-pass fit would treat between-user variance as noise and over-shrink the movie effects. This module instead
alternates between the two sides using variational EM: each side is fitted on the ratings minus the other side's
effects, with those effects' posterior variances added to its sum of squares. Each step also updates ``mu`` to its
maximum-likelihood estimate; otherwise the intercept would converge slowly (Ghosh, Hastie and Owen, 2022).

Ratings are partitioned once with :mod:`halfstar.models.blocks`, so each step shuffles only effects and sums.
Variances are estimated from aggregates per group size, as in :mod:`halfstar.models.shrinkage`.
"""

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import double_sql
from halfstar.models.bias import BiasModel
from halfstar.models.blocks import Block, Blocks
from halfstar.models.effects import EFFECT_KEYS, MOVIE_USER
from halfstar.models.shrinkage import (
    EmpiricalBayesModel,
    VarianceComponents,
    estimate_variance_components,
    merge_residual_groups,
)
from halfstar.operators.frames import collect_aggregates
from halfstar.operators.lookup import Lookup
from halfstar.operators.partitions import run_concurrently
from halfstar.storage.scratch import release_stash, stash

log = logging.getLogger(__name__)

TOLERANCE = 5e-4
MAX_CYCLES = 50
LEVEL_STEPS = 3


def fit_crossed_effects(
    ratings: DataFrame, tolerance: float = TOLERANCE, max_cycles: int = MAX_CYCLES
) -> EmpiricalBayesModel:
    """Fit on valid ratings, including duplicates, until ``mu`` and the variances change by at most ``tolerance``.

    ``mu`` is a typical user's rating of a typical movie, so unlike the mean it is not dominated by popular movies.
    If the fit has not converged after ``max_cycles``, log a warning and return the latest estimates.
    """
    if not tolerance > 0 or max_cycles < 1:
        raise ValueError("tolerance and max_cycles must be positive")
    keys = [EFFECT_KEYS[side] for side in MOVIE_USER]
    rating_stats = ratings.selectExpr(
        *keys, "1L AS n", "rating AS total", "rating * rating AS squares"
    )
    pairs = stash(merge_residual_groups(rating_stats, *keys))
    n_train, mu = collect_aggregates(
        pairs, ["coalesce(sum(n), 0)", "coalesce(sum(total) / sum(n), 0D)"]
    )
    blocks_by_side = run_concurrently(
        ratings.sparkSession, partial(Blocks.lay_out, pairs), keys
    )

    tables = {}
    variances = {}
    posteriors = None
    prev_params = np.inf
    for cycle in range(1, max_cycles + 1):
        for side, blocks in zip(MOVIE_USER, blocks_by_side):
            residual_stats = (
                pairs
                if posteriors is None
                else _compute_residual_stats(blocks, posteriors)
            )
            groups = Lookup.build(
                merge_residual_groups(residual_stats, blocks.key), blocks.key
            ).counting("n")
            mu, variances[side] = _estimate_mean_and_variances(groups.table, mu)
            mean_sql, variance_sql = _posterior_sql(mu, variances[side])
            tables[side] = groups.select(
                f"n AS {side}_n", f"{mean_sql} AS {side}_effect"
            )
            posteriors = groups.table.selectExpr(
                blocks.key, f"{mean_sql} AS effect", f"{variance_sql} AS doubt"
            )
        params = np.append(mu, list(variances.values()))
        max_change = np.abs(params - prev_params).max()
        prev_params = params
        log.info("Cycle %d: mu %s, %s", cycle, mu, variances)
        if max_change <= tolerance:
            break
    else:
        log.warning(
            "The variances still moved by %s in cycle %d", max_change, max_cycles
        )
    release_stash(pairs)
    return EmpiricalBayesModel(
        BiasModel(mu if n_train else None, n_train, None, tables), variances
    )


def _posterior_sql(mu: float, variances: VarianceComponents) -> tuple[str, str]:
    """Return SQL for an effect's posterior mean and variance, given its group's ``n`` and ``total``."""
    weight = f"(n + {double_sql(variances.lam)})"
    mean = f"(total - n * {double_sql(mu)}) / {weight}"
    variance = f"{double_sql(variances.noise_var)} / {weight}"
    return f"coalesce({mean}, 0D)", f"coalesce({variance}, 0D)"


def _estimate_mean_and_variances(
    groups: DataFrame, mu: float
) -> tuple[float, VarianceComponents]:
    """Alternately re-estimate the variance components and ``mu``, and return both."""
    agg_exprs = (
        "count(*)",
        "sum(total)",
        "sum(total * total / n)",
        "sum(squares - total * total / n)",
    )
    by_size = groups.groupBy("n").agg(*map(F.expr, agg_exprs)).toArrow().sort_by("n")
    sizes, n_groups, rating_sums, explained_ss, within_ss = map(
        np.asarray, by_size.columns
    )
    variances = VarianceComponents(0.0, 0.0)
    for _ in range(LEVEL_STEPS if len(sizes) else 0):
        between_ss = np.maximum(
            explained_ss - mu * (2 * rating_sums - mu * sizes * n_groups), 0
        )
        variances = estimate_variance_components(
            sizes, n_groups, between_ss, within_ss.sum()
        )
        weights = 1 / (1 + sizes / (variances.lam or np.inf))
        mu = float(weights @ rating_sums / (weights @ (sizes * n_groups)))
    return mu, variances


def _compute_residual_stats(blocks: Blocks, posteriors: DataFrame) -> DataFrame:
    """Compute partial ``n, total, squares`` per block and key.

    ``posteriors`` holds the other side's posterior means (``effect``) and variances (``doubt``).
    """
    schema = f"{blocks.key} BIGINT, n BIGINT, total DOUBLE, squares DOUBLE"
    return blocks.visit(
        blocks.addressed(posteriors),
        partial(_compute_expected_sums, key=blocks.key),
        schema,
    )


def _compute_expected_sums(
    pairs: pa.Table, partners: pa.Table, *, key: str
) -> pa.Table:
    block = Block.of(key, pairs, partners)
    n, total, squares = (
        block.pairs[name].to_numpy() for name in ("n", "total", "squares")
    )
    effect, variance = (
        partners[name].to_numpy()[block.partner] for name in ("effect", "doubt")
    )
    stats = {
        "n": n,
        "total": total - n * effect,
        "squares": squares - effect * (2 * total - n * effect) + n * variance,
    }
    return pa.table(
        {key: block.members}
        | {
            name: np.add.reduceat(values, block.firsts)
            for name, values in stats.items()
        }
    )
