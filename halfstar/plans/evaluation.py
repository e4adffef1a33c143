"""Evaluation and error analysis jobs for the additive bias model.

"The final model" is the four-effect model fitted on the development set. It is evaluated on the validation ratings
it can score, i.e. those whose year occurs in the development set. Pass ``splits_dir`` (saved splits) and
``model_dir`` (the model saved by ``final_model``) to reuse them instead of splitting and fitting again.
"""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import DEFAULT_LAMBDA
from halfstar.functions.numbers import (
    SQRT_EPSILON,
    double_sql,
    quantize_score,
    power_of_two_floor,
    rmse,
    rmse_sql,
    snap_to_zero,
)
from halfstar.functions.ratings import SECONDS_PER_DAY, utc_date
from halfstar.models.bias import BiasModel
from halfstar.models.effects import MOVIE_USER, EffectFit, ModelSpec
from halfstar.models.trials import errors_by_year
from halfstar.operators.frames import create_small_df
from halfstar.operators.history import predict_point_in_time
from halfstar.operators.partitions import run_concurrently
from halfstar.operators.ranking import SortOrder, top, top_k_per_group
from halfstar.operators.resampling import bootstrap_rmse
from halfstar.operators.splits import SPLIT_NAMES
from halfstar.plans.fitting import FITTING_SETS, get_or_fit_split_model
from halfstar.plans.holdouts import get_holdout, get_splits, store_splits
from halfstar.sources.tables import Tables
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import checkpoint, checkpoint_with_aggregates


def evaluate_stored_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    splits_dir: str | None = None,
    model_dir: str | None = None,
    train_model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the saved train-set and development-set models on every saved split.

    The gap between in-sample and out-of-sample error shows overfitting; the gap between the models shows the gain
    from refitting. Splits and models with no directory given are first written under ``splits`` and ``models``.
    """
    tables = Tables(spark, data_dir, splits_dir)
    model_dirs = dict(zip(FITTING_SETS, (train_model_dir, model_dir)))
    out = tables.output(out_dir, "evaluate_stored_models", "ratings", "movies", lam=lam)
    splits = (
        get_splits(tables)
        if splits_dir
        else store_splits(tables.ratings, out / "splits")
    )
    is_scorable = "year_effect IS NOT NULL"

    def evaluate_model(fitted_on: str) -> list[tuple]:
        if model_dirs[fitted_on]:
            model = BiasModel.load(Folder(spark, model_dirs[fitted_on]))
        else:
            model = get_or_fit_split_model(
                lambda: splits, fitted_on, tables.movies(), out, lam
            )
        rmse_cols = (
            snap_to_zero(rmse_sql(prediction, is_scorable))
            for prediction in ("prediction", double_sql(model.mu))
        )
        metrics = F.struct(
            F.count("*"), F.expr(f"count_if(NOT {is_scorable})"), *rmse_cols
        )
        metrics_by_split = dict(
            model.predict(splits.labelled())
            .groupBy("split_name")
            .agg(metrics)
            .collect()
        )
        return [
            (fitted_on, split, *metrics_by_split.get(split, (0, 0, None, None)))
            for split in SPLIT_NAMES
        ]

    schema = "fitted_on STRING, split_name STRING, n BIGINT, n_unscored BIGINT, rmse DOUBLE, baseline_rmse DOUBLE"
    return create_small_df(
        spark, chain(*run_concurrently(spark, evaluate_model, FITTING_SETS)), schema
    )


def error_by_segment(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    splits_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Aggregate the final model's errors by genres and by year to find inaccurate or biased segments."""
    segments_expr = (
        "stack(3, 'genres', genres, 'year', CAST(rating_year AS STRING), 'all', 'all')"
    )
    return (
        _score_validation(Tables(spark, data_dir, splits_dir), lam, model_dir)
        .selectExpr(f"{segments_expr} AS (segment_kind, segment)", "error")
        .groupBy("segment_kind", "segment")
        .agg(
            F.expr("count(*) AS n"),
            snap_to_zero("avg(error)").alias("mean_error"),
            snap_to_zero("avg(abs(error))").alias("mae"),
            snap_to_zero("sqrt(avg(error * error))").alias("rmse"),
        )
    )


def error_by_support(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compare the movie and user model's RMSE with and without regularisation, by training ratings per effect."""
    holdout = get_holdout(Tables(spark, data_dir, splits_dir))
    unregularised_spec = ModelSpec.of(MOVIE_USER, 0)
    regularised_spec = ModelSpec.of(MOVIE_USER, lam)
    fit = EffectFit(holdout.kept, [unregularised_spec, regularised_spec])
    stack_args = ", ".join(
        f"'{side}', {fit.count_sql(unregularised_spec, side)}" for side in MOVIE_USER
    )
    return (
        fit.attach(holdout.held)
        .selectExpr("*", f"stack(2, {stack_args}) AS (side, support)")
        .groupBy("side", power_of_two_floor("support").alias("bucket"))
        .agg(
            F.expr("count(*) AS n"),
            snap_to_zero(rmse_sql(fit.prediction_sql(unregularised_spec))).alias(
                "rmse_plain"
            ),
            snap_to_zero(rmse_sql(fit.prediction_sql(regularised_spec))).alias(
                "rmse_shrunk"
            ),
        )
    )


def largest_errors(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    n_shown: int = 100,
    splits_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the validation ratings with the largest absolute error under the final model, with movie titles."""
    tables = Tables(spark, data_dir, splits_dir)
    scored_df = _score_validation(tables, lam, model_dir)
    top_errors_df = top(
        scored_df, [quantize_score("abs(error)").desc(), "rating_id"], n_shown
    )
    with_titles_df = top_errors_df.join(
        tables.movies().select("movie_id", "title"), "movie_id", "left"
    )
    return with_titles_df.select(
        "place",
        "rating_id",
        "user_id",
        "movie_id",
        "title",
        "rating",
        "prediction",
        "error",
    )


def prediction_calibration(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    splits_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Bucket the final model's predictions to the nearest half star and compare them with the actual ratings."""
    return (
        _score_validation(Tables(spark, data_dir, splits_dir), lam, model_dir)
        .withColumn("stars", F.expr("floor(2 * prediction + 0.5D) / 2"))
        .groupBy("stars")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(prediction) AS avg_prediction"),
            F.expr("avg(rating) AS avg_rating"),
            F.expr("avg(IF(abs(rating - stars) <= 0.5D, 1D, 0D)) AS close_share"),
        )
    )


def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    depth: int = 10,
    splits_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the final model's NDCG at ``depth`` for each user with at least two validation ratings."""
    scored_df = _score_validation(Tables(spark, data_dir, splits_dir), lam, model_dir)
    scored_df = checkpoint(
        scored_df.select("rating_id", "user_id", "rating", "prediction")
    )

    def compute_dcg(output_col: str, order_by: SortOrder) -> DataFrame:
        top_k_df = top_k_per_group(scored_df, ["user_id"], order_by, depth)
        return top_k_df.groupBy("user_id").agg(
            F.expr(f"sum(rating / log2(place + 1)) AS {output_col}")
        )

    return (
        scored_df.groupBy("user_id")
        .agg(F.expr("count(*) AS n"))
        .filter("n > 1")
        .join(
            compute_dcg("achieved", [quantize_score("prediction").desc(), "rating_id"]),
            "user_id",
        )
        .join(compute_dcg("ideal", [F.desc("rating")]), "user_id")
        .selectExpr("user_id", "n", "achieved / ideal AS ndcg")
    )


def bootstrap_rmse_interval(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    n_resamples: int = 200,
    confidence: float = 0.95,
    splits_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the final model's validation RMSE."""
    scored_df = _score_validation(Tables(spark, data_dir, splits_dir), lam, model_dir)
    return bootstrap_rmse(scored_df, n_resamples, confidence)


def cold_start_evaluation(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Evaluate the full-history model on the feed, grouped by whether the user and the movie are known.

    Warm holdouts contain no unseen users or movies, so they underestimate the error in production.
    """
    tables = Tables(spark, data_dir)
    model = BiasModel.fit(tables.ratings(), tables.movies(), lam=lam)
    return (
        model.serve(
            tables.events(), tables.movies(), skewed_like=tables.read("rating_feed")
        )
        .groupBy(
            F.expr("user_n IS NOT NULL AS user_known"),
            F.expr("movie_n IS NOT NULL AS movie_known"),
        )
        .agg(
            F.expr("count(*) AS n"),
            rmse().alias("rmse"),
            rmse(double_sql(model.mu)).alias("baseline_rmse"),
        )
    )


def yearly_backtest(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Evaluate each year with a movie and user model fitted on all earlier years, to avoid data leakage."""
    return errors_by_year(Tables(spark, data_dir).ratings(), lam)


def point_in_time_predictions(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Predict each rating as its movie's regularised mean, using only ratings with an earlier timestamp."""
    predictions_df = predict_point_in_time(Tables(spark, data_dir).ratings(), lam)
    return predictions_df.select("rating_id", "mu", "n_earlier", "prediction")


def rerating_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variation between a user's repeated ratings of the same movie.

    ``noise_rmse`` is a lower bound on these pairs for any model that makes one prediction per user and movie.
    Pairs are bucketed by the whole days between their first and last rating: 0, 1, 2, 4, 8 and so on.
    """
    grouped_by_pair = Tables(spark, data_dir).ratings().groupBy("user_id", "movie_id")
    rerated_df = grouped_by_pair.agg(
        F.expr("count(*) AS n"),
        F.expr("var_pop(rating) * count(*) AS squares"),
        F.expr("max(rating) > min(rating) AS changed"),
        F.expr(f"(max(ts) - min(ts)) DIV {SECONDS_PER_DAY} AS days"),
    ).filter("n > 1")
    return rerated_df.groupBy(
        F.least("days", power_of_two_floor("days")).alias("days_apart")
    ).agg(
        F.expr("count(*) AS n_pairs"),
        F.expr("count_if(changed) / count(*) AS changed_share"),
        snap_to_zero("sqrt(sum(squares) / sum(n - 1))", SQRT_EPSILON).alias(
            "noise_rmse"
        ),
    )


def unusual_rating_days(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    min_ratings: int = 3,
    min_z: float = 2.5,
) -> DataFrame:
    """Detect days on which a movie's ratings are outliers relative to the movie and user model.

    Such days suggest a rating campaign or a faulty import. ``z_score`` is the day's mean residual in standard
    errors, using the model's RMSE over the full history as the standard deviation of a single rating.
    """
    ratings_df = Tables(spark, data_dir).ratings()
    daily_errors_df, global_metrics = checkpoint_with_aggregates(
        BiasModel.fit(ratings_df, effects=MOVIE_USER, lam=lam)
        .predict(ratings_df)
        .groupBy("movie_id", utc_date().alias("rating_date"))
        .agg(
            F.expr("count(*) AS n"),
            snap_to_zero("avg(rating - raw_prediction)").alias("mean_error"),
            F.expr("sum(pow(rating - raw_prediction, 2)) AS squares"),
        ),
        rmse=F.expr("sqrt(sum(squares) / sum(n))"),
    )
    z_score = F.expr(
        f"try_divide(mean_error * sqrt(n), {double_sql(global_metrics['rmse'])})"
    )
    is_outlier = f"n >= {min_ratings} AND abs(z_score) >= {double_sql(min_z)}"
    return (
        daily_errors_df.drop("squares")
        .withColumn("z_score", z_score)
        .filter(is_outlier)
    )


def _score_validation(tables: Tables, lam: float, model_dir: str | None) -> DataFrame:
    holdout = get_holdout(tables)
    if model_dir:
        model = BiasModel.load(Folder(tables.spark, model_dir))
    else:
        model = BiasModel.fit(holdout.kept, tables.movies(), lam=lam)
    scored_df = model.predict(holdout.held)
    return scored_df.filter("year_effect IS NOT NULL").selectExpr(
        "*", "rating - prediction AS error"
    )
