"""Explain each recommendation with the liked movie that contributes most to it: "because you liked ...".

A like moves the user's vector towards the liked movie's vector. It therefore raises another movie's score by roughly
the dot product of the two movie vectors. This similarity is the ``kinship`` column.

Recommendation lists are short, so each user's vectors are packed into one array (``shelf``) and joined to their likes.
Partial aggregation keeps the best like per rank before the shuffle, so no task receives all likes of a heavy user.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import quantize_score
from halfstar.models.factors import TasteFactors
from halfstar.operators.lookup import Lookup


def add_explanations(
    model: TasteFactors, recommendations: DataFrame, likes: DataFrame
) -> DataFrame:
    """Add ``liked_movie_id`` and ``kinship`` to the model's materialized ``user_id, place, movie_id`` recommendations.

    ``likes`` has ``user_id, movie_id`` and may contain duplicates. Ties are broken by lowest id. Both columns are null
    if no liked movie has a positive similarity: such a movie is recommended because of its overall popularity.
    """
    movie_factors = (
        model.movies.counting("likes").select("likes", "movie_vector").weighted("likes")
    )
    n_factors = model.n_factors
    packed_vectors = F.expr(
        "flatten(sort_array(collect_list(struct(place, movie_vector))).movie_vector) AS shelf"
    )
    vectors_by_user = Lookup.build(
        movie_factors.matched(recommendations).groupBy("user_id").agg(packed_vectors),
        "user_id",
    )

    likes = likes.select("user_id", "movie_id")
    dot_terms = (
        f"movie_vector[{dim}] * shelf[(place - 1) * {n_factors} + {dim}]"
        for dim in range(n_factors)
    )
    most_similar = F.min(
        F.struct((-quantize_score("kinship")).alias("order"), "movie_id", "kinship")
    )
    explanations = (
        vectors_by_user.matched(movie_factors.matched(likes), skewed_like=likes)
        .withColumn(
            "place", F.expr(f"explode(sequence(1, INT(size(shelf) DIV {n_factors})))")
        )
        .selectExpr(
            "user_id", "place", "movie_id", f"{' + '.join(dot_terms)} AS kinship"
        )
        .filter(quantize_score("kinship") > 0)
        .groupBy("user_id", "place")
        .agg(most_similar.alias("best"))
        .selectExpr(
            "user_id", "place", "best.movie_id AS liked_movie_id", "best.kinship"
        )
    )
    return recommendations.join(explanations, ["user_id", "place"], "left")
