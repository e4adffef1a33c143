"""Jobs that fit the additive bias model and report its effects and predictions.

When ``splits_dir`` is set, jobs read the splits saved there by ``three_way_split`` instead of recomputing them.
"""

import logging
from collections.abc import Callable
from functools import cache
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import MAX_RATING, DEFAULT_LAMBDA, MIN_RATING
from halfstar.functions.numbers import EPSILON, double_sql, rmse_sql
from halfstar.functions.ratings import clamp_sql
from halfstar.models.bias import PARAMETERS_FILE, BiasModel
from halfstar.models.effects import ALL_EFFECTS, MOVIE_USER, EffectFit, ModelSpec
from halfstar.models.iterative import backfit, fit_jointly, predict_cycles
from halfstar.models.releases import ReleaseLog
from halfstar.models.selection import MOVIE_USER_GENRES
from halfstar.models.versions import ModelVersionStore
from halfstar.operators.frames import collect_aggregates, create_small_df, union_all
from halfstar.operators.ranking import top
from halfstar.operators.splits import Splits
from halfstar.plans.holdouts import get_holdout, get_splits
from halfstar.sources.tables import Tables
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import checkpoint

log = logging.getLogger(__name__)

FITTING_SETS = ("train", "dev")

# Unregularised baseline models: output column -> (effects, whether predictions are clamped).
BASELINES = {
    "p_mean": ((), False),
    "p_movie": (("movie",), False),
    "p_user": (MOVIE_USER, False),
    "p_genres": (MOVIE_USER_GENRES, False),
    "p_user_clamped": (MOVIE_USER, True),
    "p_genres_clamped": (MOVIE_USER_GENRES, True),
    "p_year_clamped": (ALL_EFFECTS, True),
}


def plain_effects(
    spark: SparkSession, data_dir: str, splits_dir: str | None = None
) -> DataFrame:
    """Return ``mu`` and the unregularised movie, user, genres and year effects fitted on the train set."""
    tables = Tables(spark, data_dir, splits_dir)
    return BiasModel.fit(get_splits(tables).train, tables.movies(), lam=0).effect_rows()


def regularised_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Fit and save the regularised four-effect ``model`` on the full history, and return its effects."""
    tables = Tables(spark, data_dir)
    out = tables.output(out_dir, "regularised_effects", "ratings", "movies", lam=lam)
    return get_serving_model(tables, out, lam).effect_rows()


def get_serving_model(
    tables: Tables,
    out: Folder,
    lam: float = DEFAULT_LAMBDA,
    model_dir: str | None = None,
) -> BiasModel:
    """Load the model in ``model_dir``, defaulting to the job's own full-history ``model``, fitted on first use.

    If ``model_dir`` contains gated releases, the live release is loaded.
    """
    if model_dir:
        model_folder = Folder(tables.spark, model_dir)
        return (
            BiasModel.load(model_folder)
            if (model_folder / PARAMETERS_FILE).exists()
            else ReleaseLog(model_folder).live_model()
        )
    return BiasModel.stage(
        out / "model", lambda: BiasModel.fit(tables.ratings(), tables.movies(), lam=lam)
    )


def baseline_predictions(
    spark: SparkSession, data_dir: str, splits_dir: str | None = None
) -> DataFrame:
    """Score the test set with each unregularised baseline, from the global mean up to all four effects."""
    tables = Tables(spark, data_dir, splits_dir)
    splits = get_splits(tables)
    fit = EffectFit(
        splits.train,
        [ModelSpec.of(effects, 0) for effects, _ in BASELINES.values()],
        tables.movies(),
    )
    prediction_exprs = (
        f"{fit.prediction_sql(spec) if is_clamped else fit.raw_sql(spec)} AS {column}"
        for spec, (column, (_, is_clamped)) in zip(fit.recipes, BASELINES.items())
    )
    return fit.attach(splits.test).selectExpr("rating_id", "rating", *prediction_exprs)


def baseline_errors(
    spark: SparkSession, data_dir: str, splits_dir: str | None = None
) -> DataFrame:
    """Compute the test RMSE of each baseline in :func:`baseline_predictions` to show the gain from each step."""
    predictions_df = baseline_predictions(spark, data_dir, splits_dir)
    rmse_df = predictions_df.selectExpr(
        *(f"{rmse_sql(column)} AS {column}" for column in BASELINES)
    )
    return rmse_df.unpivot([], list(BASELINES), "prediction_name", "rmse")


def out_of_range_counts(
    spark: SparkSession, data_dir: str, splits_dir: str | None = None
) -> DataFrame:
    """Count the unregularised movie and user model's out-of-range predictions, and compare raw and clamped RMSE."""
    splits = get_splits(Tables(spark, data_dir, splits_dir))
    scored_df = BiasModel.fit(splits.train, effects=MOVIE_USER, lam=0).predict(
        splits.test
    )
    return scored_df.selectExpr(
        "count(*) AS n",
        f"count_if(raw_prediction > {double_sql(MAX_RATING + EPSILON)}) AS n_above",
        f"count_if(raw_prediction < {double_sql(MIN_RATING - EPSILON)}) AS n_below",
        f"{rmse_sql('raw_prediction')} AS rmse_raw",
        f"{rmse_sql(clamp_sql('raw_prediction'))} AS rmse_clamped",
    )


def final_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    splits_dir: str | None = None,
) -> DataFrame:
    """Fit the four-effect ``model`` on the development set and save it with its validation ``predictions`` and RMSE."""
    tables = Tables(spark, data_dir, splits_dir)
    out = tables.output(out_dir, "final_model", "ratings", "movies", lam=lam)
    load_holdout = cache(lambda: get_holdout(tables))
    model = BiasModel.stage(
        out / "model",
        lambda: BiasModel.fit(load_holdout().kept, tables.movies(), lam=lam),
    )
    predictions_df = (out / "predictions").stage(
        lambda: predict_ratings(model, load_holdout().held)
    )
    write_validation_error(predictions_df, out)
    return predictions_df


def fit_split_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    splits_dir: str | None = None,
) -> DataFrame:
    """Fit a four-effect model on each of the train and development sets, save them under ``models``, and list them."""
    tables = Tables(spark, data_dir, splits_dir)
    out = tables.output(out_dir, "fit_split_models", "ratings", "movies", lam=lam)
    load_splits = cache(lambda: get_splits(tables))
    models = {
        name: get_or_fit_split_model(load_splits, name, tables.movies(), out, lam)
        for name in FITTING_SETS
    }
    rows = [(name, model.n_train, model.mu) for name, model in models.items()]
    return create_small_df(spark, rows, "fitted_on STRING, n BIGINT, mu DOUBLE")


def get_or_fit_split_model(
    splits: Callable[[], Splits], name: str, movies: DataFrame, out: Folder, lam: float
) -> BiasModel:
    """Load the saved model for one of the ``FITTING_SETS``, fitting and saving it first if needed."""
    return BiasModel.stage(
        out / "models" / name,
        lambda: BiasModel.fit(getattr(splits(), name), movies, lam=lam),
    )


def predict_ratings(
    model: BiasModel, ratings: DataFrame, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Return the actual and predicted ratings in the schema used for saved predictions."""
    return model.predict(ratings, optional).select(
        "rating_id", "user_id", "movie_id", "rating", "prediction"
    )


def write_validation_error(
    predictions_df: DataFrame, out: Folder
) -> tuple[int, float | None]:
    """Write the prediction count and RMSE to ``validation_error.json``, and return both."""

    def write_metrics(staging_path: Folder) -> None:
        n, validation_rmse = collect_aggregates(
            predictions_df, ["count(*)", rmse_sql("prediction")]
        )
        staging_path.write_json({"n": n, "rmse": validation_rmse})

    report_path = out / "validation_error.json"
    report_path.publish(write_metrics)
    metrics = report_path.read_json()
    log.info("Validation RMSE %s over %d ratings", metrics["rmse"], metrics["n"])
    return metrics["n"], metrics["rmse"]


def final_model_as_written(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    n_shown: int = 50,
    splits_dir: str | None = None,
) -> DataFrame:
    """Return the first validation predictions and the overall RMSE, with the genres effect fitted on train only.

    ``mu`` and the other effects are fitted on train and test combined. This variant is kept to reproduce
    earlier results; :func:`final_model` fits every effect on the full development set.
    """
    tables = Tables(spark, data_dir, splits_dir)
    splits = get_splits(tables)
    spec = ModelSpec.of(ALL_EFFECTS, lam).changing(
        "genres", rows="split_name = 'train'"
    )
    fit = EffectFit(splits.labelled(["train", "test"]), [spec], tables.movies())
    scored_df = checkpoint(
        predict_ratings(BiasModel.from_fit(fit, spec), splits.validation)
    )
    (validation_rmse,) = collect_aggregates(scored_df, [rmse_sql("prediction")])
    preview_df = top(scored_df, ["rating_id"], n_shown)
    return preview_df.selectExpr(
        "place",
        "rating_id",
        "prediction",
        f"{double_sql(validation_rmse)} AS validation_rmse",
    )


def incremental_model_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Publish a model version that includes the new feed events, and compare its effects with the previous version."""
    tables = Tables(spark, data_dir)
    out = tables.output(out_dir, "incremental_model_refresh", "ratings", lam=lam)
    version_store = ModelVersionStore(out / "versions")
    version_store.start(tables.ratings(), tables.movies(), lam)
    version_store.refresh(tables.ratings(), tables.events(), tables.movies())

    latest_version = version_store.latest()
    new_df, old_df = (
        version_store.model(version).effect_rows(with_mu=False)
        for version in (latest_version, max(latest_version - 1, 1))
    )
    old_df = old_df.selectExpr(
        "effect_name AS old_name", "group_value AS old_value", "effect AS old_effect"
    )
    joined_df = new_df.join(
        old_df, F.expr("effect_name = old_name AND group_value <=> old_value"), "left"
    )
    return joined_df.selectExpr(
        "effect_name", "group_value", "n", "old_effect", "effect AS new_effect"
    )


def backfit_rounds(
    spark: SparkSession,
    data_dir: str,
    n_cycles: int = 5,
    lam: float = DEFAULT_LAMBDA,
    splits_dir: str | None = None,
) -> DataFrame:
    """Report train and test RMSE after each backfitting cycle, which refits every effect given the other three."""
    tables = Tables(spark, data_dir, splits_dir)
    split_names = ["train", "test"]
    splits = get_splits(tables)
    models = list(islice(backfit(splits.train, lam, tables.movies()), n_cycles))
    rmse_exprs = [
        rmse_sql(f"prediction_{cycle}", f"split_name = '{name}'")
        for cycle in range(n_cycles)
        for name in split_names
    ]
    rmse_values = (
        collect_aggregates(
            predict_cycles(models, splits.labelled(split_names)), rmse_exprs
        )
        if models
        else []
    )
    rows = [
        (round_no, *rmse_pair)
        for round_no, rmse_pair in enumerate(
            batched(rmse_values, len(split_names)), start=1
        )
    ]
    return create_small_df(
        spark, rows, "round_no INT, train_rmse DOUBLE, test_rmse DOUBLE"
    )


def converged_effects(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return jointly fitted movie and user effects, which do not depend on the fitting order."""
    model = fit_jointly(Tables(spark, data_dir).ratings(), lam)
    return union_all(
        lookup.table.selectExpr(
            f"'{side}' AS side",
            f"{side}_id AS member_id",
            f"{side}_n AS n",
            f"{side}_effect AS effect",
        )
        for side, lookup in model.effects.items()
    )
