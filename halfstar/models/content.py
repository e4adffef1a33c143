"""Content-based linear models on movie metadata."""

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import FOLD_SEED, DEFAULT_LAMBDA
from halfstar.functions.catalogue import genre_labels, release_year
from halfstar.functions.numbers import double_sql, seeded_hash
from halfstar.functions.ratings import clamp
from halfstar.models.vectors import collect_vector, index_features
from halfstar.operators.frames import collect_aggregates, create_small_df
from halfstar.operators.lookup import Lookup
from halfstar.operators.partitions import run_concurrently
from halfstar.storage.scratch import checkpoint

INTERCEPT = "intercept"
LABEL_PREFIX = "label:"

# Release year is encoded as a linear term, plus one-hot decade features to capture non-linear effects.
CENTRAL_YEAR = 1990
YEARS_PER_UNIT = 30
MAX_UNITS = 4

# Noise accounts for half the variance of a mean of this many ratings, so such a movie gets a sample weight of 0.5.
HALF_WEIGHT_RATINGS = 2


def fit_genre_weights(
    totals: DataFrame, movies: DataFrame, penalty: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Fit a ridge regression of ratings on genre labels and return ``genre_label, n, weight``.

    ``totals`` has ``movie_id, n, stars``. Ratings with the same genres have the same features, so one example
    per genres value, weighted by its rating count, gives the same solution. The intercept has a null label.
    """
    spark = totals.sparkSession
    # A zero-weight example guarantees a row for the intercept, even when there are no ratings.
    placeholder = create_small_df(spark, [(0,)], "n BIGINT")
    examples = (
        totals.join(movies.select("movie_id", "genres"), "movie_id", "left")
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("genres")
        .agg(
            F.expr("sum(n) AS weight"),
            F.expr("try_divide(sum(stars), sum(n)) AS target"),
        )
    )
    entries = checkpoint(examples.select("*", F.inline(_genre_features())))
    features = index_features(entries, "feature")
    weights = _RidgeRegression(
        features.attach(entries), ["genres"], features, penalty
    ).fit("weight > 0")

    coefficients = create_small_df(
        spark, enumerate(weights), "feature_no INT, weight DOUBLE"
    )
    support = features.attach(
        entries.groupBy("feature").agg(F.expr("sum(weight) AS n"))
    )
    label_sql = f"IF(feature = '{INTERCEPT}', NULL, substr(feature, {len(LABEL_PREFIX) + 1})) AS genre_label"
    return support.join(coefficients, "feature_no", "left").selectExpr(
        label_sql, "n", "weight"
    )


def predict_from_metadata(
    totals: DataFrame,
    movies: DataFrame,
    n_folds: int = 5,
    penalty: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Return ``movie_id, n, avg_rating, predicted_rating`` for every movie, predicted from genres and release year.

    Movies are hashed into folds, and each fold is predicted by a ridge regression on the other folds. A
    movie's own ratings never leak into its prediction, so the error estimates the cold-start error for a new movie.
    """
    examples = checkpoint(
        movies.join(totals, "movie_id", "left").select(
            "movie_id",
            F.expr("coalesce(n, 0L) AS n"),
            F.expr("stars / n AS target"),
            F.expr(f"n / (n + {HALF_WEIGHT_RATINGS}) AS weight"),
            (seeded_hash(FOLD_SEED, "movie_id") % n_folds).cast("int").alias("fold"),
            F.concat(_genre_features(), _year_features()).alias("features"),
        )
    )
    entries = examples.selectExpr("* EXCEPT (features)", "inline(features)")
    features = index_features(entries, "feature")
    entries = features.attach(entries)
    ridge = _RidgeRegression(
        entries.filter("n > 0"), ["movie_id", "fold"], features, penalty
    )
    spark = movies.sparkSession
    fold_weights = run_concurrently(
        spark, lambda fold: ridge.fit(f"fold <> {fold}"), range(n_folds)
    )

    rows = [
        (fold, *weight)
        for fold, weights in enumerate(fold_weights)
        for weight in enumerate(weights)
    ]
    coefficients = Lookup.of(
        create_small_df(spark, rows, "fold INT, feature_no INT, learned DOUBLE"),
        "fold",
        "feature_no",
    )
    # If all rated movies are in one fold, that fold has no model, so fall back to the leave-one-out mean.
    n_rated, total = collect_aggregates(examples, ["count(target)", "sum(target)"])
    leave_one_out_mean = (
        f"try_divide({double_sql(total)} - coalesce(target, 0D), {n_rated} - sign(n))"
    )
    return (
        coefficients.attach(entries)
        .groupBy("movie_id", "n", "target")
        .agg(
            clamp(f"coalesce(sum(value * learned), {leave_one_out_mean})").alias(
                "predicted_rating"
            )
        )
        .withColumnRenamed("target", "avg_rating")
    )


class _RidgeRegression:
    """Weighted ridge regression with an unpenalized intercept and no feature standardization.

    ``entries`` has a row per example and feature: the example's keys, ``target`` and ``weight``, and the
    feature's ``feature_no`` and ``value``. MLlib scales its own penalty by the target's standard deviation, so the
    penalty is applied by data augmentation instead: one pseudo-observation per feature shrinks its weight towards 0.
    """

    def __init__(
        self,
        entries: DataFrame,
        example_keys: list[str],
        features: Lookup,
        penalty: float,
    ):
        n_features = features.n_rows
        by_example = entries.groupBy(*example_keys, "target", "weight")
        self.examples = checkpoint(
            by_example.agg(collect_vector("value", n_features).alias("vector"))
        )
        penalized = features.table.filter(f"feature <> '{INTERCEPT}'").groupBy(
            "feature"
        )
        self.pulls = checkpoint(
            penalized.agg(collect_vector("1D", n_features).alias("vector")).selectExpr(
                "vector", "0D AS target", f"{double_sql(penalty)} AS weight"
            )
        )
        self.size = n_features

    def fit(self, condition: str) -> list[float]:
        """Fit on the examples matching ``condition`` and return weights in feature order, or ``[]`` if none match."""
        examples = self.examples.filter(condition)
        (mean,) = collect_aggregates(examples, ["sum(weight * target) / sum(weight)"])
        if mean is None:
            return []
        weights = np.zeros(self.size)
        if self.size > 1:
            centred = examples.selectExpr(
                "vector", f"target - {double_sql(mean)} AS target", "weight"
            )
            regression = LinearRegression(
                featuresCol="vector",
                labelCol="target",
                weightCol="weight",
                fitIntercept=False,
            )
            weights += (
                regression.setMaxIter(1000)
                .setTol(1e-12)
                .fit(centred.union(self.pulls))
                .coefficients.toArray()
            )
        # The intercept sorts before all other feature names.
        weights[0] += mean
        return weights.tolist()


def _feature(name: Column, value: Column) -> Column:
    return F.struct(name.alias("feature"), value.cast("double").alias("value"))


def _genre_features() -> Column:
    labels = F.transform(
        genre_labels(),
        lambda label: _feature(F.concat(F.lit(LABEL_PREFIX), label), F.lit(1)),
    )
    return F.array_prepend(labels, _feature(F.lit(INTERCEPT), F.lit(1)))


def _year_features() -> Column:
    year = release_year()
    scaled_year = F.greatest(
        F.least((year - CENTRAL_YEAR) / YEARS_PER_UNIT, F.lit(MAX_UNITS)),
        F.lit(-MAX_UNITS),
    )
    decade = F.concat(F.lit("released:"), F.floor(year / 10) * 10)
    features = F.array(
        _feature(F.lit("released"), scaled_year), _feature(decade, F.lit(1))
    )
    return F.when(
        year.isNull(), F.array(_feature(F.lit("released:unknown"), F.lit(1)))
    ).otherwise(features)
