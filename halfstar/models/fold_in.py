"""Fold in users with new ratings by fitting their vectors against a preference model's fixed movie factors.

Triplets and update steps follow :mod:`halfstar.models.preferences`, but negatives are drawn from a sampling table
weighted by the model's like counts, so a user's vector is independent of other users' new ratings. The normal
equations are plain sums, so they are aggregated map-side however many ratings a user has. Each like is stored and
joined as one row with its negatives' sampling-table indices (``tickets``), and is exploded into triplets only in the
task that aggregates them.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import double_sql
from halfstar.models.factors import TasteFactors
from halfstar.models.preferences import (
    POPULARITY,
    USER_CURVATURE,
    USER_STEPS,
    Training,
    rated_pairs,
)
from halfstar.models.ridge import solve_totals
from halfstar.operators.frames import collect_aggregates
from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import add_global_rank
from halfstar.operators.slices import busy_keys, with_slice
from halfstar.storage.scratch import stash

SAMPLING_TABLE_SIZE = 1 << 17
LIKES_PER_SLICE = 50_000


def fold_in_users(
    model: TasteFactors, ratings: DataFrame, training: Training = Training()
) -> DataFrame:
    """Return ``user_id, user_vector`` for every user in ``ratings``, which should hold all of their valid ratings.

    Movies unknown to the model are ignored. Users who like no known movie get a zero vector.
    """
    if training.n_factors != model.n_factors:
        raise ValueError(
            f"The model has {model.n_factors} factors, not {training.n_factors}"
        )
    pairs = stash(rated_pairs(ratings, training))
    sample = _NegativeSample(model, pairs, training.n_rivals)
    zero_vector = F.array_repeat(F.lit(0.0), model.n_factors)
    likes_with_vectors = sample.likes.withColumn("user_vector", zero_vector)
    for _ in range(USER_STEPS):
        equations = _build_normal_equations(
            sample.duels(likes_with_vectors), model.n_factors
        )
        user_vectors = Lookup.build(
            solve_totals(equations, "user_id", "user_vector", [training.user_shape]),
            "user_id",
        )
        likes_with_vectors = user_vectors.attach(sample.likes)
    all_users = (
        pairs.select("user_id").distinct().join(user_vectors.table, "user_id", "left")
    )
    return stash(
        all_users.withColumn("user_vector", F.coalesce("user_vector", zero_vector))
    )


def sample_triplets(
    model: TasteFactors, pairs: DataFrame, n_negatives: int
) -> DataFrame:
    """Sample ``user_id, movie_id, rival_id`` triplets, where ``rival_id`` is the negative movie.

    ``bias_gap`` and ``gap`` are the liked movie's bias and vector minus those of the negative.
    """
    sample = _NegativeSample(model, pairs, n_negatives)
    return sample.duels(sample.likes).select(
        "user_id", "movie_id", "rival_id", "bias_gap", "gap"
    )


class _NegativeSample:
    """Materialized ``likes``, each with the indices (``tickets``) of sampled negatives that the user has not rated."""

    def __init__(self, model: TasteFactors, pairs: DataFrame, n_negatives: int):
        movie_factors = model.movies.counting("likes").select(
            f"score - {POPULARITY} AS bias", "likes", "movie_vector"
        )
        self._traits = movie_factors.weighted("likes")
        self._urn = _urn(movie_factors.table)
        self._n_factors = model.n_factors
        likes = pairs.filter("is_like").select("user_id", "movie_id")
        table_size = max(1, self._urn.n_rows)
        indices_sql = ", ".join(
            f"pmod(xxhash64(user_id, movie_id, {draw}), {table_size}) + 1"
            for draw in range(n_negatives)
        )
        candidates = self._urn.matched(
            likes.selectExpr("*", f"posexplode(array({indices_sql})) AS (draw, ticket)")
        )
        rated = pairs.selectExpr("user_id", "movie_id AS rival_id")
        unrated = candidates.join(rated, rated.columns, "left_anti")
        # Co-locate each user's likes so that map-side aggregation reduces them to one row of sums per task.
        salted = with_slice(
            unrated, busy_keys(likes, "user_id", LIKES_PER_SLICE), "movie_id"
        )
        valid_indices_sql = ", ".join(
            f"max(IF(draw = {draw}, ticket, NULL))" for draw in range(n_negatives)
        )
        by_like = salted.repartition("user_id", "slice").groupBy(
            "user_id", "slice", "movie_id"
        )
        self.likes = stash(
            by_like.agg(F.expr(f"array({valid_indices_sql}) AS tickets")).drop("slice")
        )

    def duels(self, likes: DataFrame) -> DataFrame:
        """Explode ``likes`` into one triplet per negative, adding ``bias_gap`` and ``gap`` and keeping extra columns."""
        explode_sql = "explode(tickets) AS ticket"
        exploded = self._traits.matched(likes).selectExpr(
            "* EXCEPT (tickets)", explode_sql
        )
        vector_diff_sql = ", ".join(
            f"movie_vector[{dim}] - rival_vector[{dim}]"
            for dim in range(self._n_factors)
        )
        triplets = self._urn.matched(
            exploded, skewed_like=self.likes.selectExpr(explode_sql)
        )
        return triplets.selectExpr(
            "*", "bias - rival_bias AS bias_gap", f"array({vector_diff_sql}) AS gap"
        )


def _urn(movies: DataFrame) -> Lookup:
    """Build an indexed negative sampling table of up to about ``SAMPLING_TABLE_SIZE`` rows.

    Each movie is repeated in proportion to its like count, using hash-based stochastic rounding.
    """
    (n_likes,) = collect_aggregates(movies, ["greatest(sum(likes), 1)"])
    expected_copies = f"likes * {double_sql(min(1.0, SAMPLING_TABLE_SIZE / n_likes))}"
    with_counts = movies.selectExpr(
        "*", f"INT({expected_copies} + pmod(xxhash64(movie_id), 1000000) / 1e6) AS n"
    ).filter("n > 0")
    copies = with_counts.selectExpr(
        "movie_id AS rival_id",
        "bias AS rival_bias",
        "movie_vector AS rival_vector",
        "explode(sequence(1, n)) AS copy",
    )
    indexed = add_global_rank(
        copies, ["rival_id", "copy"], data_type="BIGINT"
    ).withColumnRenamed("place", "ticket")
    return Lookup.build(indexed.drop("copy"), "ticket")


def _build_normal_equations(triplets: DataFrame, n_factors: int) -> DataFrame:
    """Return each triplet's normal equation terms as ``sums``, in the layout of :func:`halfstar.models.ridge.equations`."""
    dot_product_sql = " + ".join(
        f"gap[{dim}] * user_vector[{dim}]" for dim in range(n_factors)
    )
    target_sql = f"by_taste + (0.5D - 0.5D * tanh((bias_gap + by_taste) / 2)) / {double_sql(USER_CURVATURE)}"
    terms = [f"target * gap[{dim}]" for dim in range(n_factors)]
    terms += [f"gap[{i}] * gap[{j}]" for i, j in zip(*np.triu_indices(n_factors))]
    with_target = triplets.withColumn("by_taste", F.expr(dot_product_sql)).withColumn(
        "target", F.expr(target_sql)
    )
    return with_target.selectExpr("user_id", f"array({', '.join(terms)}) AS sums")
