"""Jobs that compare additive models and tune their regularization strength (lambda).

If ``splits_dir`` is set, a job reads the splits that ``three_way_split`` wrote there instead of recomputing them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import DEFAULT_LAMBDA, LAMBDA_GRID
from halfstar.models.drift import DRIFT_LAMBDAS, evaluate_drift_gains
from halfstar.models.effects import ALL_EFFECTS, MOVIE_USER
from halfstar.models.selection import (
    ablate,
    compare_models,
    cross_validate,
    leaderboard,
    sweep,
    sweep_separately,
)
from halfstar.models.trials import errors_by_training_size
from halfstar.plans.holdouts import get_splits
from halfstar.sources.tables import Tables


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    lams: Sequence[float] = LAMBDA_GRID,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compare eight models by test RMSE, from the global-mean baseline to four effects with tuned regularization."""
    tables = Tables(spark, data_dir, splits_dir)
    splits = get_splits(tables)
    return leaderboard(compare_models(splits.train, splits.test, tables.movies(), lams))


def sweep_full(
    spark: SparkSession,
    data_dir: str,
    lams: Sequence[float] = LAMBDA_GRID,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compute the four-effect model's test RMSE for each lambda, and flag the best."""
    return _run_sweep(Tables(spark, data_dir, splits_dir), ALL_EFFECTS, lams)


def sweep_movie_user(
    spark: SparkSession,
    data_dir: str,
    lams: Sequence[float] = LAMBDA_GRID,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compute the movie and user model's test RMSE for each lambda, and flag the best."""
    return _run_sweep(Tables(spark, data_dir, splits_dir), MOVIE_USER, lams)


def sweep_movie_user_year(
    spark: SparkSession,
    data_dir: str,
    lams: Sequence[float] = LAMBDA_GRID,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compute the movie, user and year model's test RMSE for each lambda. Does not require the catalogue."""
    return _run_sweep(Tables(spark, data_dir, splits_dir), (*MOVIE_USER, "year"), lams)


def cross_validated_lambda(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    lams: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Select lambda for the movie and user model by k-fold cross-validation, which scores every rating once."""
    return cross_validate(Tables(spark, data_dir).ratings(), n_folds, lams)


def per_effect_lambda_grid(
    spark: SparkSession,
    data_dir: str,
    lams: Sequence[float] = range(11),
    splits_dir: str | None = None,
) -> DataFrame:
    """Run a grid search over separate movie and user lambdas, and flag the best pair."""
    splits = get_splits(Tables(spark, data_dir, splits_dir))
    return sweep_separately(splits.train, splits.test, lams)


def effect_ablation(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    splits_dir: str | None = None,
) -> DataFrame:
    """Refit the model without each effect in turn, and report the increase in loss with its standard error."""
    tables = Tables(spark, data_dir, splits_dir)
    splits = get_splits(tables)
    return ablate(splits.train, splits.test, tables.movies(), lam)


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compute the movie and user model's test RMSE when trained on 10% to 100% of the training set."""
    splits = get_splits(Tables(spark, data_dir, splits_dir))
    return errors_by_training_size(splits.train, splits.test, lam)


def time_varying_effects(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    drift_lams: Sequence[float] = DRIFT_LAMBDAS,
    splits_dir: str | None = None,
) -> DataFrame:
    """Measure the test RMSE improvement from letting movie effects, user effects, or both vary by year."""
    tables = Tables(spark, data_dir, splits_dir)
    splits = get_splits(tables)
    return evaluate_drift_gains(
        splits.train, splits.test, tables.movies(), lam, drift_lams
    )


def _run_sweep(
    tables: Tables, effects: Sequence[str], lams: Sequence[float]
) -> DataFrame:
    splits = get_splits(tables)
    return sweep(
        splits.train,
        splits.test,
        effects,
        tables.movies() if "genres" in effects else None,
        lams,
    )
