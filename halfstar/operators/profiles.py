"""Per-group rating statistics: counts, means and standard errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import FULL_SIZE_HISTORY, DEFAULT_LAMBDA
from halfstar.functions.numbers import double_sql
from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import SortOrder, add_global_rank
from halfstar.storage.scratch import checkpoint_with_aggregates

# Half-width of the error band around the mean, in standard errors.
BAND_STD_ERRORS = 2


def profile_ratings(
    ratings: DataFrame, keys: Sequence[str], *extra_aggs: Column, copies: str = "1L"
) -> DataFrame:
    """Compute ``n``, ``avg_rating``, ``se_rating``, ``band_low``, ``band_high`` and any extra aggregates per group.

    The standard error and the band are null for a group with one rating. If the input is pre-aggregated by rating
    value, ``copies`` names the count column.
    """
    n, rating_sum, sum_squares = (
        f"sum({copies}{factors})" for factors in ("", " * rating", " * rating * rating")
    )
    squared_deviations = f"IF(min(rating) = max(rating), 0D, greatest({sum_squares} - {rating_sum} * {rating_sum} / {n}, 0D))"
    stats_df = ratings.groupBy(*keys).agg(
        *extra_aggs,
        F.expr(f"{n} AS n"),
        F.expr(f"{rating_sum} / {n} AS avg_rating"),
        F.expr(f"sqrt(try_divide({squared_deviations}, {n} - 1) / {n}) AS se_rating"),
    )
    margin = f"{BAND_STD_ERRORS} * se_rating"
    return stats_df.selectExpr(
        "*", f"avg_rating - {margin} AS band_low", f"avg_rating + {margin} AS band_high"
    )


def scale_min_support(min_support: int, n_ratings: int) -> int:
    """Return the minimum ratings per group, scaled down proportionally for datasets below ``FULL_SIZE_HISTORY``."""
    return max(
        1, -(-min_support * min(n_ratings, FULL_SIZE_HISTORY) // FULL_SIZE_HISTORY)
    )


def rank_supported_groups(
    groups: DataFrame, min_support: int, order: SortOrder
) -> DataFrame:
    """Filter a complete profile to the groups that meet the scaled minimum support, and add their rank as ``place``."""
    groups, totals = checkpoint_with_aggregates(groups, n=F.expr("coalesce(sum(n), 0)"))
    n_ratings = totals["n"]
    threshold = scale_min_support(min_support, n_ratings)
    return add_global_rank(
        groups.filter(f"n >= {threshold}"), order, at_most=n_ratings // threshold
    )


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Return ``movie_id, n, stars``: the count and sum of each movie's ratings."""
    return ratings.groupBy("movie_id").agg(
        F.expr("count(*) AS n"), F.expr("sum(rating) AS stars")
    )


def compute_shrunk_means(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> Lookup:
    """Compute per-movie ``n``, ``avg_rating`` and ``shrunk_rating``, shrunk to the global mean with prior weight ``lam``."""
    movies = Lookup.build(
        movie_totals(ratings), "movie_id", mu=F.expr("sum(stars) / sum(n)")
    )
    shrunk_mean = f"(stars + {double_sql(lam)} * {double_sql(movies.totals['mu'])}) / (n + {double_sql(lam)})"
    return movies.select(
        "n", "stars / n AS avg_rating", f"{shrunk_mean} AS shrunk_rating"
    )
