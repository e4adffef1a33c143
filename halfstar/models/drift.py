"""Evaluate per-year drift in movie and user effects on top of the four-effect model."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import double_sql, rmse_sql, snap_to_zero
from halfstar.functions.ratings import clamp_sql
from halfstar.models.bias import BiasModel
from halfstar.operators.frames import collect_aggregates, create_small_df
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.storage.scratch import release_stash, stash

DRIFT_LAMBDAS = (4.5, 45.0, 450.0)

# Prefixes of the columns that each drift kind adds to a prediction. Full names end with the lambda's index.
DRIFT_COLUMNS = {
    "movie": ["movie_drift"],
    "user": ["user_drift"],
    "both": ["movie_drift", "later_drift"],
}


def evaluate_drift_gains(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    lam: float,
    drift_lams: Sequence[float] = DRIFT_LAMBDAS,
) -> DataFrame:
    """Return ``drift_kind, drift_lam, n, shared_rmse, rmse, gain`` for test rows from years seen in training.

    A drift is the regularized mean residual of a movie or user in one year, or 0 if there is no data. With ``both``,
    user drifts are fitted after subtracting movie drifts. All variants are columns of the same two lookup tables.
    """
    model = BiasModel.fit(train, movies, lam=lam)
    columns = (
        "movie_id",
        "user_id",
        "rating_year",
        "rating - raw_prediction AS residual",
    )
    residuals = stash(model.predict(train).selectExpr(*columns))
    movie_drifts = _fit_drift_effects(
        residuals, "movie_id", drift_lams, {"movie_drift": "residual"}
    )
    user_residual_exprs = {
        "user_drift": "residual",
        "later_drift": "residual - movie_drift_{number}",
    }
    user_drifts = _fit_drift_effects(
        movie_drifts.attach(residuals), "user_id", drift_lams, user_residual_exprs
    )
    release_stash(residuals)

    def variant_rmse_sql(kind: str, lam_index: int) -> str:
        drift_terms = (
            f"coalesce({prefix}_{lam_index}, 0D)" for prefix in DRIFT_COLUMNS[kind]
        )
        return rmse_sql(clamp_sql(" + ".join(["raw_prediction", *drift_terms])))

    variants = list(product(DRIFT_COLUMNS, range(len(drift_lams))))
    scored = join_lookups(
        model.predict(test).filter("year_effect IS NOT NULL"),
        [movie_drifts, user_drifts],
    )
    n, baseline_rmse, *rmses = collect_aggregates(
        scored,
        ["count(*)", rmse_sql("prediction"), *(variant_rmse_sql(*v) for v in variants)],
    )
    rows = [
        (kind, drift_lams[lam_index], n, baseline_rmse, rmse)
        for (kind, lam_index), rmse in zip(variants, rmses)
    ]
    schema = (
        "drift_kind STRING, drift_lam DOUBLE, n BIGINT, shared_rmse DOUBLE, rmse DOUBLE"
    )
    gains = create_small_df(train.sparkSession, rows, schema).withColumn(
        "gain", F.expr("shared_rmse - rmse")
    )
    return gains.withColumns(
        {name: snap_to_zero(name) for name in ("shared_rmse", "rmse", "gain")}
    )


def _fit_drift_effects(
    df: DataFrame, key: str, lams: Sequence[float], residual_exprs: Mapping[str, str]
) -> Lookup:
    drift_exprs = (
        f"sum({template.format(number=lam_index)}) / (count(*) + {double_sql(lam)}) AS {name}_{lam_index}"
        for name, template in residual_exprs.items()
        for lam_index, lam in enumerate(lams)
    )
    table = df.groupBy(key, "rating_year").agg(
        F.expr(f"count(*) AS rows_of_{key}"), *map(F.expr, drift_exprs)
    )
    return (
        Lookup.build(table, key, "rating_year")
        .counting(f"rows_of_{key}")
        .weighted(f"rows_of_{key}")
    )
