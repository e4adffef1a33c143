"""Backtest a refresh of the recommendation lists, measuring the improvement on subsequent likes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.factors import TasteFactors
from halfstar.models.fold_in import fold_in_users
from halfstar.models.list_comparison import compare_lists
from halfstar.models.preferences import Training
from halfstar.models.taste_search import best_by_vectors
from halfstar.operators.lookup import Lookup
from halfstar.operators.merges import rows_not_in
from halfstar.operators.partitions import run_concurrently
from halfstar.storage.scratch import stash

PAIR_KEYS = ["user_id", "movie_id"]


def evaluate_list_refresh(
    model: TasteFactors,
    movies: DataFrame,
    history: DataFrame,
    new_ratings: DataFrame,
    holdout: DataFrame,
    k: int,
    training: Training = Training(),
) -> DataFrame:
    """Compare three list variants for the users in ``new_ratings``, using :func:`compare_lists` on ``holdout`` likes.

    ``stored`` is based on the ``history`` the model was trained on, with a zero vector for ``new`` users. ``filtered``
    only excludes movies the user has rated since, and ``refreshed`` also folds in those ratings. A like counts only if
    all three could have recommended it. The later ``holdout`` ratings select the users to evaluate but affect no list.
    """
    new_ratings = new_ratings.select(*PAIR_KEYS, "rating")
    stale_vector_sql = (
        f"coalesce(user_vector, array_repeat(0D, {model.n_factors})) AS user_vector"
    )
    active_users = (
        new_ratings.select("user_id")
        .distinct()
        .join(model.users.table, "user_id", "left")
    )
    active_users = Lookup.build(
        active_users.selectExpr(
            "user_id", "isnull(user_vector) AS is_new", stale_vector_sql
        ),
        "user_id",
    )
    history = history.select(new_ratings.columns)

    candidates = Lookup.build(
        model.movies.table.join(movies, "movie_id", "left_semi"), "movie_id"
    ).counting("likes")
    holdout_likes = holdout.filter(F.col("rating") >= training.liked_stars).select(
        PAIR_KEYS
    )
    holdout_likes = stash(
        candidates.select()
        .matched(active_users.select("is_new").matched(holdout_likes))
        .distinct()
    )
    unseen_likes = rows_not_in(holdout_likes, history.union(new_ratings), PAIR_KEYS)
    ground_truth = stash(
        unseen_likes.selectExpr(*PAIR_KEYS, "IF(is_new, 'new', 'returning') AS cohort")
    )
    eval_users = Lookup.build(ground_truth.select("user_id").distinct(), "user_id")
    history = stash(eval_users.picked(history))
    known_ratings = history.union(stash(eval_users.picked(new_ratings)))

    def recommend(variant: str) -> DataFrame:
        users = (
            fold_in_users(model, known_ratings, training)
            if variant == "refreshed"
            else eval_users.matched(active_users.table)
        )
        return best_by_vectors(
            users,
            candidates.table,
            history if variant == "stored" else known_ratings,
            k,
        )

    variants = ("stored", "filtered", "refreshed")
    return compare_lists(
        dict(zip(variants, run_concurrently(movies.sparkSession, recommend, variants))),
        ground_truth,
        k,
    )
