"""Per-user genre affinities, and user segmentation based on them."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import DEFAULT_LAMBDA
from halfstar.functions.numbers import double_sql, snap_to_zero
from halfstar.models.bias import BiasModel
from halfstar.models.effects import MOVIE_USER
from halfstar.models.vectors import collect_vector, index_features
from halfstar.operators.catalogue import explode_genres
from halfstar.storage.scratch import checkpoint, checkpoint_with_aggregates

N_SEGMENTS = 6

# K-means keeps its input partitioning, so limit each partition to roughly this many affinity rows.
TASK_AFFINITIES = 500_000


def compute_genre_affinities(
    ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return ``user_id, genre_label, n, affinity``: the regularized mean residual after movie and user effects."""
    scored = BiasModel.fit(ratings, effects=MOVIE_USER, lam=lam).predict(ratings)
    affinity = snap_to_zero(
        f"sum(rating - raw_prediction) / (count(*) + {double_sql(lam)})"
    )
    return (
        explode_genres(scored, movies, skewed_like=ratings)
        .groupBy("user_id", "genre_label")
        .agg(F.expr("count(*) AS n"), affinity.alias("affinity"))
    )


def segment_users(
    affinities: DataFrame, n_segments: int = N_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return ``user_id, n_labels, segment`` from k-means on the users' affinities, with 0 for unrated genres."""
    affinities, totals = checkpoint_with_aggregates(
        affinities.select("user_id", "genre_label", "affinity"), n=F.count("*")
    )
    label_index = index_features(affinities, "genre_label")
    indexed = label_index.attach(affinities)
    if totals["n"] > TASK_AFFINITIES:
        indexed = indexed.repartition(
            math.ceil(totals["n"] / TASK_AFFINITIES), "user_id"
        )
    vector = collect_vector("affinity", label_index.n_rows).alias("vector")
    users = checkpoint(
        indexed.groupBy("user_id").agg(
            F.expr("CAST(count(*) AS INT) AS n_labels"), vector
        )
    )
    if not label_index.n_rows:
        return users.selectExpr("user_id", "n_labels", "0 AS segment")
    k_means = KMeans(
        featuresCol="vector",
        predictionCol="segment",
        k=n_segments,
        maxIter=50,
        tol=5e-4,
        seed=seed,
    )
    return k_means.fit(users).transform(users).drop("vector")
