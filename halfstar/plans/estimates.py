"""Approximate aggregation jobs that accept a small, known error in exchange for a single scan and bounded memory."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import FULL_SIZE_HISTORY, MIN_MOVIE_RATINGS
from halfstar.operators.catalogue import explode_genres
from halfstar.operators.partitions import repartition_small_input
from halfstar.operators.sketches import (
    build_user_sketches,
    merge_user_sketches,
    find_frequent_values,
)
from halfstar.operators.summary import summarize_numeric_approx
from halfstar.sources.tables import RATING_FIELDS, Tables

MOST_RATED_SHARE = Fraction(MIN_MOVIE_RATINGS, FULL_SIZE_HISTORY)
MOST_RATED_ERROR = Fraction(1, 2000)


def approx_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric column in the raw ratings, including invalid rows."""
    return summarize_numeric_approx(
        repartition_small_input(Tables(spark, data_dir).read("ratings")), RATING_FIELDS
    )


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users per genre and year. Rows with a null year hold the totals across all years.

    The yearly ``sketches`` are saved and can be merged for any range of years without rescanning the ratings.
    """
    tables = Tables(spark, data_dir)
    output = tables.output(out_dir, "approx_distinct_raters", "ratings", "movies")
    keys = ["genre_label", "rating_year"]
    yearly_sketches = (output / "sketches").save(
        build_user_sketches(
            explode_genres(repartition_small_input(tables.ratings()), tables.movies()),
            keys,
        )
    )
    all_sketches = yearly_sketches.unionByName(
        merge_user_sketches(yearly_sketches, ["genre_label"]), allowMissingColumns=True
    )
    return all_sketches.selectExpr(*keys, "n", "hll_sketch_estimate(users) AS n_users")


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that account for at least 1/360 of all ratings, using memory independent of the catalogue size."""
    return find_frequent_values(
        Tables(spark, data_dir).ratings(),
        "movie_id",
        MOST_RATED_SHARE,
        MOST_RATED_ERROR,
    )
