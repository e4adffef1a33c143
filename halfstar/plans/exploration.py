"""Exploratory analysis jobs for the rating history. Only usable ratings are included unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import MIN_GENRES_RATINGS, MIN_MOVIE_RATINGS, MIN_USER_RATINGS
from halfstar.functions.catalogue import genre_labels, release_year
from halfstar.functions.numbers import quantize_score, power_of_two_floor
from halfstar.functions.ratings import rating_label
from halfstar.operators.audits import audit_ratings
from halfstar.operators.catalogue import catalogue, explode_genres
from halfstar.operators.frames import union_all
from halfstar.operators.partitions import repartition_small_input
from halfstar.operators.profiles import profile_ratings, rank_supported_groups
from halfstar.operators.ranking import add_global_rank
from halfstar.operators.summary import summarize_numeric, summarize_text
from halfstar.sources.tables import RATING_FIELDS, Tables

MEAN_WITH_BAND = ("n", "avg_rating", "se_rating", "band_low", "band_high")


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-column summary statistics for the raw ratings (including invalid rows) and their titles and genres."""
    tables = Tables(spark, data_dir)
    ratings_df = tables.read("ratings")
    counts_df = ratings_df.groupBy("movie_id").agg(F.expr("count(*) AS copies"))
    text_summary_df = summarize_text(
        counts_df.join(tables.movies(), "movie_id", "left"),
        ["title", "genres"],
        copies="copies",
    )
    return summarize_numeric(ratings_df, RATING_FIELDS).unionByName(text_summary_df)


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or invalid values, unmatched movie IDs and duplicates in the raw ratings."""
    tables = Tables(spark, data_dir)
    return audit_ratings(tables.read("ratings"), tables.movies())


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by value, with a label and sort position for plotting a bar chart."""
    counts_df = (
        Tables(spark, data_dir).ratings().groupBy("rating").agg(F.expr("count(*) AS n"))
    )
    return add_global_rank(counts_df, ["rating"]).select(
        "rating", rating_label().alias("rating_label"), "place", "n"
    )


def movie_profile(
    spark: SparkSession, data_dir: str, minimum: int = MIN_MOVIE_RATINGS
) -> DataFrame:
    """List the most rated movies with their mean rating. ``minimum`` is scaled down for small datasets."""
    tables = Tables(spark, data_dir)
    ratings_df = tables.ratings()
    ranked_df = rank_supported_groups(
        profile_ratings(ratings_df, ["movie_id"]), minimum, [F.desc("n"), "movie_id"]
    )
    return ranked_df.join(tables.movies(), "movie_id", "left").select(
        "movie_id", "title", "n", "avg_rating", "place"
    )


def user_profile(
    spark: SparkSession, data_dir: str, minimum: int = MIN_USER_RATINGS
) -> DataFrame:
    """List the most active users with their mean rating and a confidence band of two standard errors."""
    ratings_df = Tables(spark, data_dir).ratings()
    return rank_supported_groups(
        profile_ratings(ratings_df, ["user_id"]), minimum, [F.desc("n"), "user_id"]
    )


def genre_profile(
    spark: SparkSession, data_dir: str, minimum: int = MIN_GENRES_RATINGS
) -> DataFrame:
    """Rank common genre combinations by mean rating. Each distinct ``genres`` string is one category."""
    tables = Tables(spark, data_dir)
    ratings_df = tables.ratings()
    order_by = [quantize_score("avg_rating").desc(), F.asc_nulls_last("genres")]
    counts_df = ratings_df.groupBy("movie_id", "rating").agg(
        F.expr("count(*) AS copies")
    )
    genre_stats_df = profile_ratings(
        catalogue(tables.movies(), "genres").attach(counts_df),
        ["genres"],
        copies="copies",
    )
    return rank_supported_groups(genre_stats_df, minimum, order_by).select(
        "place", "genres", *MEAN_WITH_BAND
    )


def year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean rating and share of half-star ratings for each rating year."""
    half_star_share = F.expr("avg(IF(rating % 1 = 0.5D, 1D, 0D)) AS half_star_share")
    year_stats_df = profile_ratings(
        Tables(spark, data_dir).ratings(), ["rating_year"], half_star_share
    )
    return year_stats_df.select("rating_year", "n", "avg_rating", "half_star_share")


def genre_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct users and mean rating per genre label. A rating counts towards every label of its movie."""
    tables = Tables(spark, data_dir)
    ratings_df = tables.ratings()
    movies_df = tables.movies()
    label_stats_df = profile_ratings(
        explode_genres(repartition_small_input(ratings_df), movies_df),
        ["genre_label"],
        F.expr("count(DISTINCT user_id) AS n_users"),
    )
    # Count movies from the catalogue: a second distinct aggregate on the ratings would triple their rows.
    movie_counts_df = (
        movies_df.join(ratings_df.select("movie_id").distinct(), "movie_id")
        .select(F.explode(genre_labels()).alias("genre_label"))
        .groupBy("genre_label")
        .agg(F.expr("count(*) AS n_movies"))
    )
    return label_stats_df.join(movie_counts_df, "genre_label").select(
        "genre_label", "n_movies", "n_users", *MEAN_WITH_BAND
    )


def release_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and mean movie age at rating time by release year, parsed from the title.

    ``n_early`` counts ratings dated before the release year; they are excluded from ``avg_age``.
    """
    tables = Tables(spark, data_dir)
    release_years_df = tables.movies().select(
        "movie_id", release_year().alias("release_year")
    )
    return (
        tables.ratings()
        .groupBy("movie_id", "rating_year")
        .agg(F.expr("count(*) AS n"), F.expr("sum(rating) AS stars"))
        .join(release_years_df, "movie_id", "left")
        .selectExpr("*", "rating_year - release_year AS age")
        .groupBy("release_year")
        .agg(
            F.expr("count(DISTINCT movie_id) AS n_movies"),
            F.expr("sum(n) AS n"),
            F.expr("sum(stars) / sum(n) AS avg_rating"),
            F.expr("sum(IF(age < 0, n, 0)) AS n_early"),
            F.expr(
                "sum(IF(age >= 0, n * age, NULL)) / sum(IF(age >= 0, n, NULL)) AS avg_age"
            ),
        )
    )


def genre_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube ratings by genres and rating year, with subtotals and a grand total. ``scope`` names the grouping set."""
    tables = Tables(spark, data_dir)
    return (
        catalogue(tables.movies(), "genres")
        .attach(repartition_small_input(tables.ratings()))
        .cube("genres", "rating_year")
        .agg(
            F.expr(
                "array('genres_year', 'genres', 'year', 'all')[grouping_id()] AS scope"
            ),
            F.expr("count(*) AS n"),
            F.expr("count(DISTINCT user_id) AS n_users"),
            F.expr("avg(rating) AS avg_rating"),
        )
        .select("scope", "genres", "rating_year", "n", "n_users", "avg_rating")
    )


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users and movies by rating count, in powers of two, to show how many have very few ratings."""
    ratings_df = Tables(spark, data_dir).ratings()
    activity_df = union_all(
        ratings_df.groupBy(f"{side}_id")
        .agg(F.expr("count(*) AS n"), F.expr("sum(rating) AS stars"))
        .select(
            F.lit(side).alias("side"),
            power_of_two_floor("n").alias("bucket"),
            "n",
            "stars",
        )
        for side in ("user", "movie")
    )
    return activity_df.groupBy("side", "bucket").agg(
        F.expr("count(*) AS n_members"),
        F.expr("sum(n) AS n"),
        F.expr("sum(n) / sum(sum(n)) OVER (PARTITION BY side) AS rating_share"),
        F.expr("sum(stars) / sum(n) AS avg_rating"),
    )
