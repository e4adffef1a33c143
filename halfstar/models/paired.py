"""Bradley-Terry movie strengths, fitted from within-user pairwise preferences without materializing the pairs.

A movie beats another with probability ``sigmoid(strength - other_strength)``. Only the ranking within each user
matters, so unlike a mean rating, the result is not biased by harsh or lenient users, or by movies rated only by their
fans. A tie is half a win, and each rating's comparisons have a total weight of 1, so very active users do not dominate.

A user with ``n`` movies implies ``n (n - 1) / 2`` comparisons, but the computation is linear in ``n``:

- A movie's wins for a user are derived from its rank among that user's ratings.
- Its expected wins are a sum of a smooth function of the other movies' strengths. With a Chebyshev expansion, that sum
  needs only the per-user sums of the polynomials: a few *moments*, which are additive across slices of a user's rows.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.polynomial.chebyshev import chebpts1, chebvander
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.numbers import double_sql, quantize_score
from halfstar.models.blocks import Block
from halfstar.models.crates import Crate, Crates, Parcel, added_up
from halfstar.operators.lookup import Lookup
from halfstar.storage.scratch import release_stash, stash

log = logging.getLogger(__name__)

PRIOR_GAMES = 4.0
TOLERANCE = 1e-4
MAX_STEPS = 60

# All strengths are updated simultaneously, so each takes only this fraction of its single-coordinate Newton step.
DAMPING = 0.85

# Relative error tolerance for the series approximation of expected wins.
SERIES_ERROR = 1e-9

COMPARISON_STATS = ("n", "wins", "expected", "slope")


def fit_bradley_terry(
    ratings: DataFrame, prior_games: float = PRIOR_GAMES, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``movie_id, n, wins, strength`` for movies rated by users who have rated at least two movies.

    Repeated ratings of a movie by one user are averaged. As a prior, each movie also ties ``prior_games`` games against
    an opponent of strength 0, which keeps undefeated movies finite. Iterates until no Newton step exceeds ``tolerance``.
    """
    if not prior_games > 0:
        raise ValueError("prior_games must be positive")
    outcomes = _compute_pairwise_outcomes(ratings)
    crates = Crates.pack(outcomes)
    release_stash(outcomes)

    # Each movie's vector is [strength, last step, n, wins].
    prior_gradient = f"{double_sql(prior_games / 2)} * tanh(vector[0] / 2)"
    prior_hessian = f"{double_sql(prior_games / 4)} / pow(cosh(vector[0] / 2), 2)"
    drift_sql = f"sum({prior_gradient}) / sum({prior_hessian})"
    metrics = {
        "change": "max(abs(vector[1]))",
        "reach": "max(abs(vector[0]))",
        "drift": drift_sql,
    }
    metrics = {name: F.expr(f"coalesce({sql}, 0D)") for name, sql in metrics.items()}
    update_fn = partial(_newton_step, prior_games=prior_games)
    messages = crates.start("array(0D)")
    state = None
    drift = 0.0
    reach = 1.0
    for _ in range(MAX_STEPS):
        inputs = crates.with_user_totals(
            messages,
            partial(_compute_moments, drift=drift, reach=reach),
            _count_series_terms(reach),
        )
        prev_state = state
        state = crates.step(
            inputs,
            partial(_emit_movie_stats, drift=drift, reach=reach),
            update_fn,
            1,
            **metrics,
        )
        if prev_state:
            release_stash(prev_state.stored)
        # Comparisons are invariant to a constant shift of all strengths, so only the prior determines the offset.
        messages = state.inbox
        drift = state.totals["drift"]
        if state.totals["change"] + abs(drift) <= tolerance:
            break
        reach = max(1.0, state.totals["reach"] + abs(drift))
    else:
        log.warning(
            "The strengths still moved by %g in step %d",
            state.totals["change"],
            MAX_STEPS,
        )
    strength_sql = f"vector[0] - {double_sql(drift)} AS strength"
    return state.movies.selectExpr(
        "movie_id", "BIGINT(vector[2]) AS n", "vector[3] AS wins", strength_sql
    )


def _compute_pairwise_outcomes(ratings: DataFrame) -> DataFrame:
    """Materialize ``user_id, movie_id, weight, wins``: the weight per comparison and the fraction of comparisons won."""
    mean_ratings = stash(
        ratings.groupBy("user_id", "movie_id").agg(
            quantize_score("avg(rating)").alias("stars")
        )
    )
    user_window = Window.partitionBy("user_id")
    count_sum = F.sum("count")
    histogram = mean_ratings.groupBy("user_id", "stars").count()
    histogram = histogram.withColumns(
        {
            "n_through": count_sum.over(user_window.orderBy("stars")),
            "n_others": count_sum.over(user_window) - 1,
        }
    )
    outcome_exprs = (
        "1 / n_others AS weight",
        "(n_through - (count + 1) / 2) / n_others AS wins",
    )
    histogram = (
        Lookup.build(histogram.filter("n_others > 0"), "user_id", "stars")
        .counting("count")
        .select(*outcome_exprs)
    )
    outcomes = stash(histogram.matched(mean_ratings).drop("stars"))
    release_stash(mean_ratings)
    return outcomes


def _count_series_terms(reach: float) -> int:
    """Return the number of Chebyshev terms needed. The sigmoid's poles at +/- pi i determine the convergence rate."""
    return math.ceil(-math.log(SERIES_ERROR) / math.asinh(math.pi / reach)) + 1


def _compute_moments(
    block: Block, vectors: np.ndarray, *, drift: float, reach: float
) -> np.ndarray:
    """Sum each Chebyshev polynomial over each user's movies, one row per user. ``reach`` bounds the absolute strengths."""
    polynomials = chebvander(
        (vectors[:, 0] - drift) / reach, _count_series_terms(reach) - 1
    ).T
    return np.array(
        [np.add.reduceat(values[block.partner], block.firsts) for values in polynomials]
    ).T


def _emit_movie_stats(crate: Crate, *, drift: float, reach: float) -> Iterator[Parcel]:
    """Emit this crate's partial :data:`COMPARISON_STATS` and the current strengths for each movie partition."""

    def compute_stats(block: Block, vectors: np.ndarray) -> np.ndarray:
        moments = crate.completed(
            block, _compute_moments(block, vectors, drift=drift, reach=reach)
        )
        return _compute_block_stats(block, vectors[:, 0] - drift, moments, reach)

    totals = crate.movie_totals(compute_stats, len(COMPARISON_STATS))
    return (
        (totals[indices], crate.vectors[indices, 0] - drift)
        for indices in crate.homes.values()
    )


def _compute_block_stats(
    block: Block, strengths: np.ndarray, moments: np.ndarray, reach: float
) -> np.ndarray:
    # Represent each movie's opponents, including itself, as masses at the Chebyshev nodes. Weight is constant per user.
    weight = block.pairs["weight"].to_numpy()
    nodes = chebpts1(_count_series_terms(reach))
    masses_by_node = (
        np.linalg.inv(chebvander(nodes, len(nodes) - 1).T)
        @ moments.T
        * weight[block.firsts]
    )
    self_weight = np.bincount(block.partner, weight)
    expected = -self_weight / 2
    slope = -self_weight / 4
    for node, user_masses in zip(nodes, masses_by_node):
        mass = np.bincount(block.partner, user_masses[block.member])
        win_prob = 1 / (1 + np.exp(reach * node - strengths))
        expected += mass * win_prob
        slope += mass * win_prob * (1 - win_prob)
    wins = np.bincount(block.partner, block.pairs["wins"].to_numpy())
    return np.column_stack([np.bincount(block.partner), wins, expected, slope])


def _newton_step(
    n_movies: int, parcels: Sequence[Parcel], *, prior_games: float
) -> np.ndarray:
    (n, wins, expected, slope), strength = added_up(n_movies, parcels).T, np.empty(
        n_movies
    )
    for indices, _, strengths in parcels:
        strength[indices] = strengths
    prior_gradient = prior_games / 2 * np.tanh(strength / 2)
    prior_hessian = prior_games / 4 / np.cosh(strength / 2) ** 2
    step = np.clip(
        DAMPING * (wins - expected - prior_gradient) / (slope + prior_hessian), -1, 1
    )
    return np.column_stack([strength + step, step, n, wins])
