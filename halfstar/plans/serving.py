"""Jobs that produce predictions, recommendations and rankings from a model trained on the full rating history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import DEFAULT_LAMBDA, LIKE_THRESHOLD
from halfstar.functions.catalogue import genre_labels
from halfstar.functions.numbers import (
    SQRT_EPSILON,
    quantize_score,
    standard_error,
    snap_to_zero,
)
from halfstar.models.bias import BiasModel
from halfstar.models.recommend import (
    N_RECOMMENDATIONS,
    best_unrated,
    list_hits,
    popular_unrated,
)
from halfstar.operators.frames import union_all
from halfstar.operators.profiles import BAND_STD_ERRORS, compute_shrunk_means
from halfstar.operators.ranking import top, top_k_per_group
from halfstar.plans.fitting import get_serving_model
from halfstar.sources.tables import Tables, filter_usable_ratings


def score_requested_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    model_dir: str | None = None,
) -> DataFrame:
    """Write ``predictions`` for all requests. ``n_effects`` is the number of model effects applied to each request.

    Uses the model in ``model_dir`` if given. Otherwise, fits one on the rating history and saves it as ``model``.
    """
    tables = Tables(spark, data_dir)
    input_tables = ["movies", "score_requests"] + ([] if model_dir else ["ratings"])
    out = tables.output(
        out_dir, "score_requested_pairs", *input_tables, lam=lam, model_dir=model_dir
    )
    model = get_serving_model(tables, out, lam, model_dir)
    n_effects_expr = " + ".join(
        f"CAST({effect}_effect IS NOT NULL AS INT)" for effect in model.effects
    )
    scored_df = model.serve(
        tables.requests(), tables.movies(), skewed_like=tables.read("score_requests")
    )
    return (out / "predictions").save(
        scored_df.selectExpr(
            "request_id", "prediction", f"{n_effects_expr} AS n_effects"
        )
    )


def predict_unrated_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    n_popular: int = 50,
) -> DataFrame:
    """Write ``predictions`` for each user in ``score_requests`` on the most-rated movies that they have not rated."""
    tables = Tables(spark, data_dir)
    input_tables = ("ratings", "movies", "score_requests")
    out = tables.output(
        out_dir, "predict_unrated_pairs", *input_tables, lam=lam, n_popular=n_popular
    )
    ratings = tables.ratings()
    movies = tables.movies()
    users = tables.read("score_requests").select("user_id").dropna().distinct()
    model = BiasModel.fit(ratings, movies, lam=lam)
    return (out / "predictions").save(
        popular_unrated(model, users, ratings, movies, n_popular)
    )


def recommend_unrated_movies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    k: int = N_RECOMMENDATIONS,
) -> DataFrame:
    """Write each user's top ``k`` unrated movies from the full catalogue to ``recommendations``."""
    tables = Tables(spark, data_dir)
    out = tables.output(
        out_dir, "recommend_unrated_movies", "ratings", "movies", lam=lam, k=k
    )
    ratings = tables.ratings()
    movies = tables.movies()
    return (out / "recommendations").save(
        best_unrated(BiasModel.fit(ratings, movies, lam=lam), ratings, movies, k)
    )


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    k: int = N_RECOMMENDATIONS,
) -> DataFrame:
    """Count the users each movie is recommended to, to show how exposure is concentrated on a few movies."""
    tables = Tables(spark, data_dir)
    ratings = tables.ratings()
    movies = tables.movies()
    model = BiasModel.fit(ratings, movies, lam=lam)
    recommendations_by_movie = best_unrated(model, ratings, movies, k).groupBy(
        "movie_id"
    )
    return recommendations_by_movie.agg(
        F.expr("count(*) AS n_users"),
        F.expr(f"count(*) / {model.effects['user'].n_rows} AS user_share"),
        F.expr("avg(place) AS avg_place"),
    )


def recommendation_hit_rate(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    k: int = N_RECOMMENDATIONS,
    liked_stars: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Evaluate the recommendations and a popularity baseline against the movies that users later liked."""
    tables = Tables(spark, data_dir)
    ratings = tables.ratings()
    movies = tables.movies()
    liked_df = filter_usable_ratings(tables.read("rating_feed")).filter(
        F.col("rating") >= liked_stars
    )
    return list_hits(
        BiasModel.fit(ratings, movies, lam=lam), ratings, movies, liked_df, k
    )


def best_and_worst_movies(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` movies by raw and shrunk mean. Rarely rated movies dominate the raw rankings."""
    tables = Tables(spark, data_dir)
    movie_means = compute_shrunk_means(tables.ratings(), lam).table
    rankings = union_all(
        top(
            movie_means, [sort_order(quantize_score(score_col)), "movie_id"], k
        ).withColumn("list_name", F.lit(f"{prefix}_{mean_type}"))
        for prefix, sort_order in (("best", F.desc), ("worst", F.asc))
        for mean_type, score_col in (
            ("plain", "avg_rating"),
            ("shrunk", "shrunk_rating"),
        )
    )
    enriched_df = rankings.join(tables.movies(), "movie_id", "left")
    return enriched_df.select(
        "list_name", "place", "movie_id", "title", "n", "avg_rating", "shrunk_rating"
    )


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA, k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies per genre label by shrunk mean, as recommendations for cold-start users."""
    tables = Tables(spark, data_dir)
    movie_means = compute_shrunk_means(tables.ratings(), lam).table.join(
        tables.movies(), "movie_id"
    )
    candidates = movie_means.withColumn("genre_label", F.explode(genre_labels()))
    top_movies = top_k_per_group(
        candidates,
        ["genre_label"],
        [quantize_score("shrunk_rating").desc(), "movie_id"],
        k,
    )
    return top_movies.select(
        "genre_label", "place", "movie_id", "title", "n", "shrunk_rating"
    )


def harsh_and_lenient_users(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Classify users as harsh or lenient if they rate significantly below or above their movies' shrunk means."""
    ratings = Tables(spark, data_dir).ratings()
    margin_of_error = f"{BAND_STD_ERRORS} * se_gap"
    classification = (
        F.when(F.expr(f"mean_gap + {margin_of_error} < 0"), "harsh")
        .when(F.expr(f"mean_gap - {margin_of_error} > 0"), "lenient")
        .otherwise("neither")
    )
    return (
        compute_shrunk_means(ratings, lam)
        .attach(ratings)
        .selectExpr("user_id", "rating - shrunk_rating AS gap")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_ratings"),
            F.expr("avg(gap) AS mean_gap"),
            standard_error("gap").alias("se_gap"),
        )
        .withColumns(
            {name: snap_to_zero(name, SQRT_EPSILON) for name in ("mean_gap", "se_gap")}
        )
        .withColumn("verdict", classification)
    )
