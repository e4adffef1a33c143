"""Jobs that detect data issues that could bias the model: duplicate movies and shifts in the mean rating."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import DEFAULT_LAMBDA
from halfstar.functions.numbers import snap_to_zero
from halfstar.models.bias import BiasModel
from halfstar.models.effects import MOVIE_USER
from halfstar.operators.duplicates import find_matching_titles
from halfstar.operators.periods import DEFAULT_PENALTY, segment_by_change_points
from halfstar.sources.tables import Tables


def duplicate_catalogue_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with exact or fuzzy title matches, since duplicates can split one movie's ratings across ids."""
    return find_matching_titles(Tables(spark, data_dir).movies())


def rating_change_points(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Segment the rating history at change points in the mean rating, controlling for movie and user effects.

    A higher ``penalty`` yields fewer change points. The default corresponds to the Bayesian information criterion.
    """
    ratings = Tables(spark, data_dir).ratings()
    scored_df = BiasModel.fit(ratings, effects=MOVIE_USER, lam=lam).predict(ratings)
    residuals = scored_df.selectExpr(
        "ts", "rating", "rating - raw_prediction AS residual"
    )
    segments = segment_by_change_points(
        residuals, "residual", "rating", penalty=penalty
    )
    avg_residual = snap_to_zero("avg_residual").alias("avg_residual")
    return segments.select("first_date", "last_date", "n", "avg_rating", avg_residual)
