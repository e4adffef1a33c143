"""Learning curves and backtests: train the movie and user effects model on growing subsets of the data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.defaults import DEFAULT_LAMBDA, TIER_SEED
from halfstar.functions.numbers import double_sql, rmse_sql, seeded_hash
from halfstar.models.effects import ALL_ROWS, MOVIE_USER, EffectFit, ModelSpec
from halfstar.operators.frames import collect_aggregates, create_small_df
from halfstar.storage.scratch import stash

# Number of trials that share passes over the data. More would make rows too wide for whole-stage code generation.
TRIALS_PER_FIT = 16

N_TIERS = 10


class Trial(NamedTuple):
    """SQL predicates that select the training rows and the test rows."""

    train_rows: str
    test_rows: str = ALL_ROWS


class TrialResult(NamedTuple):
    """``n_cold`` counts test rows with an unseen movie or user; ``baseline_rmse`` is the RMSE of predicting ``mu``."""

    n_train: int
    n_test: int
    n_cold: int
    rmse: float | None
    baseline_rmse: float | None


def run_trials(
    train: DataFrame,
    test: DataFrame,
    trials: Sequence[Trial],
    lam: float = DEFAULT_LAMBDA,
) -> list[TrialResult]:
    """Fit and evaluate every trial. Unseen movies and users have an effect of 0."""
    results = []
    for start in range(0, len(trials), TRIALS_PER_FIT):
        batch = trials[start : start + TRIALS_PER_FIT]
        fit = EffectFit(
            train, [ModelSpec.of(MOVIE_USER, lam, trial.train_rows) for trial in batch]
        )
        metrics = (
            _build_metrics_sql(fit, spec, trial)
            for spec, trial in zip(fit.recipes, batch)
        )
        scores = collect_aggregates(fit.attach(test), metrics)
        results += [
            TrialResult(fit.n_train(spec), *score)
            for spec, score in zip(fit.recipes, scores)
        ]
    return results


def errors_by_training_size(
    train: DataFrame, test: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return ``tenths, n_train, n_cold, rmse``: the test error after training on nested random samples in 10% steps."""
    tier = (seeded_hash(TIER_SEED) % N_TIERS).alias("tier")
    tiered_train = stash(train.select("user_id", "movie_id", "rating", tier))
    sizes = range(1, N_TIERS + 1)
    results = run_trials(
        tiered_train, test, [Trial(f"tier < {tenths}") for tenths in sizes], lam
    )
    rows = [
        (tenths, result.n_train, result.n_cold, result.rmse)
        for tenths, result in zip(sizes, results)
    ]
    return create_small_df(
        train.sparkSession,
        rows,
        "tenths INT, n_train BIGINT, n_cold BIGINT, rmse DOUBLE",
    )


def errors_by_year(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Return ``rating_year`` and the :class:`TrialResult` fields, predicting each year from all previous years."""
    years = sorted(collect_aggregates(ratings, ["collect_set(rating_year)"])[0])[1:]
    trials = [Trial(f"rating_year < {year}", f"rating_year = {year}") for year in years]
    rows = [
        (year, *result)
        for year, result in zip(years, run_trials(ratings, ratings, trials, lam))
    ]
    schema = "rating_year INT, n_train BIGINT, n_test BIGINT, n_cold BIGINT, rmse DOUBLE, baseline_rmse DOUBLE"
    return create_small_df(ratings.sparkSession, rows, schema)


def _build_metrics_sql(fit: EffectFit, spec: ModelSpec, trial: Trial) -> str:
    test_filter = trial.test_rows
    model_rmse = rmse_sql(fit.prediction_sql(spec, optional=MOVIE_USER), test_filter)
    baseline_rmse = rmse_sql(double_sql(fit.mu(spec)), test_filter)
    return f"struct(count_if({test_filter}), count_if(({test_filter}) AND {fit.unseen_sql(spec)}), {model_rmse}, {baseline_rmse})"
