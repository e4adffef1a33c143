"""Jobs that quantify the uncertainty of model effects and predictions."""

import logging
from dataclasses import asdict
from fractions import Fraction
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import DEFAULT_LAMBDA, LIKE_THRESHOLD
from halfstar.functions.numbers import rmse_sql
from halfstar.models.bias import BiasModel
from halfstar.models.calibration import TARGET_COVERAGE, Calibration
from halfstar.models.crossed import TOLERANCE, fit_crossed_effects
from halfstar.models.distribution import CRPS_SQL, RatingDistribution
from halfstar.models.effects import ALL_EFFECTS
from halfstar.models.shrinkage import EmpiricalBayesModel
from halfstar.operators.frames import collect_aggregates
from halfstar.operators.profiles import BAND_STD_ERRORS
from halfstar.plans.holdouts import get_splits
from halfstar.sources.tables import Tables
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import checkpoint, stash

log = logging.getLogger(__name__)

VALIDATION_FIGURES = {
    "n": "count(*)",
    "coverage": "avg(INT(rating BETWEEN rating_low AND rating_high))",
    "rmse_before": rmse_sql("raw_prediction"),
    "rmse_after": rmse_sql("prediction"),
}

FORECAST_FIGURES = {
    "n": "count(*)",
    "rmse": rmse_sql("prediction"),
    "fixed_rmse": rmse_sql("fixed_prediction"),
    "expected_rmse": "sqrt(avg(rating_se * rating_se))",
    "coverage": f"avg(INT(abs(rating - prediction) <= {BAND_STD_ERRORS} * rating_se))",
}

DISTRIBUTION_FIGURES = {
    "n": "count(*)",
    "coverage": "avg(INT(rating BETWEEN rating_low AND rating_high))",
    "expected_coverage": "avg(interval_chance)",
    "mean_width": "avg(rating_high - rating_low)",
    "crps": "avg(crps)",
    "point_crps": "avg(abs(rating - raw_prediction))",
    "like_brier": f"avg(pow(like_chance - INT(rating >= {LIKE_THRESHOLD}), 2))",
    "constant_brier": f"var_pop(INT(rating >= {LIKE_THRESHOLD}))",
}


def empirical_bayes_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the four effects with empirical Bayes shrinkage and an error band for each estimate.

    The saved ``model`` can be used as the ``model_dir`` of the serving jobs. ``variances.json`` is written next to it.
    """
    tables = Tables(spark, data_dir)
    out = tables.output(out_dir, "empirical_bayes_effects", "ratings", "movies")
    return EmpiricalBayesModel.stage(
        out, lambda: EmpiricalBayesModel.fit(tables.ratings(), tables.movies())
    ).effect_rows()


def joint_bayes_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return movie and user effects with jointly estimated variances, so neither effect is treated as residual noise.

    The schema and output folder layout match :func:`empirical_bayes_effects`.
    """
    tables = Tables(spark, data_dir)
    out = tables.output(out_dir, "joint_bayes_effects", "ratings", tolerance=tolerance)
    return EmpiricalBayesModel.stage(
        out, lambda: fit_crossed_effects(tables.ratings(), tolerance)
    ).effect_rows()


def empirical_bayes_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    effects_dir: str | None = None,
) -> DataFrame:
    """Write ``forecasts`` for the feed's ratings, with standard errors that are larger where history is sparse.

    ``accuracy`` compares the observed RMSE with the expected RMSE and with a fixed-``lam`` baseline, grouped by
    whether the user and movie are known. Its ``coverage`` is the fraction of ratings within two standard errors.
    ``effects_dir`` is the output folder of :func:`empirical_bayes_effects` or :func:`joint_bayes_effects`. If it is
    omitted, a ``model`` is fitted and saved first.
    """
    tables = Tables(spark, data_dir)
    input_tables = ("ratings", "movies", "rating_feed")
    out = tables.output(
        out_dir,
        "empirical_bayes_forecasts",
        *input_tables,
        lam=lam,
        effects_dir=effects_dir,
    )
    ratings = tables.ratings()
    movies = tables.movies()
    if effects_dir:
        model = EmpiricalBayesModel.load(Folder(spark, effects_dir))
    else:
        model = EmpiricalBayesModel.stage(
            out, lambda: EmpiricalBayesModel.fit(ratings, movies)
        )

    def build_forecasts() -> DataFrame:
        events = stash(tables.events())
        baseline = BiasModel.fit(ratings, movies, lam=lam).serve(events, movies)
        scored = model.serve(
            stash(
                baseline.selectExpr(*events.columns, "prediction AS fixed_prediction")
            ),
            movies,
        )
        return scored.selectExpr(
            *(
                "event_id",
                "isnotnull(user_n) AS known_user",
                "isnotnull(movie_n) AS known_movie",
            ),
            *("rating", "prediction", "effects_se", "rating_se", "fixed_prediction"),
        )

    forecasts = (out / "forecasts").stage(build_forecasts)
    metrics = (F.expr(sql).alias(name) for name, sql in FORECAST_FIGURES.items())
    (out / "accuracy").save(
        forecasts.groupBy("known_user", "known_movie").agg(*metrics)
    )
    return forecasts


def calibrated_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    coverage: Fraction = TARGET_COVERAGE,
    splits_dir: str | None = None,
) -> DataFrame:
    """Write calibrated ``predictions`` for the validation set, each with a prediction interval.

    The ``model`` is fitted on the train set and ``calibration.json`` on the test set. ``validation.json`` reports
    the interval coverage and the RMSE before and after calibration.
    """
    tables = Tables(spark, data_dir, splits_dir)
    out = tables.output(
        out_dir,
        "calibrated_predictions",
        "ratings",
        "movies",
        lam=lam,
        coverage=coverage,
    )
    load_splits = cache(lambda: get_splits(tables))
    model = BiasModel.stage(
        out / "model",
        lambda: BiasModel.fit(load_splits().train, tables.movies(), lam=lam),
    )

    def write_calibration(staging_path: Folder) -> None:
        staging_path.write_json(
            asdict(
                Calibration.fit(
                    checkpoint(_score_ratings(model, load_splits().test)), coverage
                )
            )
        )

    def write_metrics(staging_path: Folder) -> None:
        staging_path.write_json(
            dict(
                zip(
                    VALIDATION_FIGURES,
                    collect_aggregates(predictions, VALIDATION_FIGURES.values()),
                )
            )
        )

    (out / "calibration.json").publish(write_calibration)
    calibration = Calibration(**(out / "calibration.json").read_json())
    predictions = (out / "predictions").stage(
        lambda: calibration.apply(_score_ratings(model, load_splits().validation))
    )
    (out / "validation.json").publish(write_metrics)
    log_format = "Coverage %(coverage)s of %(n)d validation ratings; RMSE %(rmse_before)s before and %(rmse_after)s after"
    log.info(log_format, (out / "validation.json").read_json())
    return predictions


def rating_distributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    coverage: Fraction = TARGET_COVERAGE,
    splits_dir: str | None = None,
) -> DataFrame:
    """Write ``forecasts`` for the validation set: a like probability and a quantile-based interval for each rating.

    The ``model`` is fitted on the train set and ``distribution.json`` on the test set. ``crps`` scores each row's full
    predictive distribution, in stars. ``validation.json`` compares CRPS with the point prediction's MAE, observed with
    expected coverage, and the Brier score of the like probabilities with that of a constant baseline.
    """
    tables = Tables(spark, data_dir, splits_dir)
    out = tables.output(
        out_dir, "rating_distributions", "ratings", "movies", lam=lam, coverage=coverage
    )
    load_splits = cache(lambda: get_splits(tables))
    model = BiasModel.stage(
        out / "model",
        lambda: BiasModel.fit(load_splits().train, tables.movies(), lam=lam),
    )

    def write_distribution(staging_path: Folder) -> None:
        staging_path.write_json(
            asdict(RatingDistribution.fit(_score_ratings(model, load_splits().test)))
        )

    def build_forecasts() -> DataFrame:
        distribution = RatingDistribution(**(out / "distribution.json").read_json())
        return distribution.apply(
            _score_ratings(model, load_splits().validation), coverage
        ).withColumn("crps", F.expr(CRPS_SQL))

    def write_metrics(staging_path: Folder) -> None:
        staging_path.write_json(
            dict(
                zip(
                    DISTRIBUTION_FIGURES,
                    collect_aggregates(forecasts, DISTRIBUTION_FIGURES.values()),
                )
            )
        )

    (out / "distribution.json").publish(write_distribution)
    forecasts = (out / "forecasts").stage(lambda: build_forecasts().drop("at_least"))
    (out / "validation.json").publish(write_metrics)
    return forecasts


def _score_ratings(model: BiasModel, ratings: DataFrame) -> DataFrame:
    return model.predict(ratings, ALL_EFFECTS).selectExpr(
        "rating_id", "rating", "prediction AS raw_prediction"
    )
