"""End-to-end jobs that turn raw input into a tuned, saved and validated model.

Each stage is published before the next one starts. Rerunning with the same ``out_dir`` reuses the completed
stages and resumes from there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import LAMBDA_GRID
from halfstar.models.bias import BiasModel
from halfstar.models.effects import ALL_EFFECTS
from halfstar.models.selection import (
    TUNED_MODELS,
    best_of,
    compare_models,
    leaderboard,
    sweep,
)
from halfstar.operators.frames import collect_aggregates, create_small_df
from halfstar.operators.splits import SPLIT_NAMES, Splits
from halfstar.plans.fitting import predict_ratings, write_validation_error
from halfstar.plans.holdouts import get_splits, store_exploration, store_splits
from halfstar.plans.loading import store_releases
from halfstar.sources.archives import read_zip_files
from halfstar.sources.releases import RELEASE_FOLDER
from halfstar.sources.tables import Tables, filter_usable_ratings
from halfstar.storage.folder import Folder, open_job_folder


def tune_and_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lams: Sequence[float] = LAMBDA_GRID,
    splits_dir: str | None = None,
) -> DataFrame:
    """Tune the regularization parameter on the test set, refit on train and test, and report the validation RMSE.

    Writes ``lambda_curve``, ``model`` and ``predictions``, plus the splits unless ``splits_dir`` provides them.
    """
    tables = Tables(spark, data_dir, splits_dir)
    output = tables.output(
        out_dir, "tune_and_refit", "ratings", "movies", lams=list(lams)
    )
    splits = get_splits(tables) if splits_dir else store_splits(tables.ratings, output)
    movies = tables.movies()
    curve = (output / "lambda_curve").stage(
        lambda: sweep(splits.train, splits.test, ALL_EFFECTS, movies, lams)
    )
    best_lam, test_rmse = best_of(curve)
    validation_rmse = _refit_and_validate(splits, best_lam, output, movies)

    is_validation = "split_name = 'validation'"
    mu, n_validation = collect_aggregates(
        splits.labelled(),
        [f"avg(IF({is_validation}, NULL, rating))", f"count_if({is_validation})"],
    )
    schema = "best_lam DOUBLE, test_rmse DOUBLE, mu DOUBLE, n_validation BIGINT, validation_rmse DOUBLE"
    return create_small_df(
        spark, [(best_lam, test_rmse, mu, n_validation, validation_rmse)], schema
    )


def archives_to_final_rmse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_folder: str = RELEASE_FOLDER,
) -> DataFrame:
    """Run the full pipeline on the ``rating_archives`` table, from archive extraction to validation RMSE."""
    tables = Tables(spark, data_dir)
    output = tables.output(
        out_dir,
        "archives_to_final_rmse",
        "rating_archives",
        release_folder=release_folder,
    )
    return _run_pipeline(tables.read("rating_archives"), output, release_folder)


def zip_files_to_final_rmse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_folder: str = RELEASE_FOLDER,
) -> DataFrame:
    """Run the full pipeline on the zip files in ``data_dir``, reading the entries under ``release_folder``."""
    output = open_job_folder(
        spark,
        out_dir,
        "zip_files_to_final_rmse",
        [data_dir],
        release_folder=release_folder,
    )
    return _run_pipeline(read_zip_files(spark, data_dir), output, release_folder)


def _run_pipeline(
    archives: DataFrame, output: Folder, release_folder: str
) -> DataFrame:
    ratings = store_releases(archives, output / "loaded", release_folder)
    ratings_with_ids = filter_usable_ratings(ratings).withColumn(
        "rating_id", F.concat_ws("-", "archive_id", "line_no")
    )
    splits = store_splits(lambda: ratings_with_ids, output / "splits")
    store_exploration(lambda: splits.dev, output / "exploration")

    # A movie's genres can differ between releases, so a known movie may have genres not seen in training.
    optional = ("genres",)

    def write_comparison(staging: Folder) -> None:
        comparison = compare_models(splits.train, splits.test, optional=optional)
        (staging / "leaderboard").write_table(leaderboard(comparison))
        (staging / "lambda_curves").write_table(
            comparison.filter(F.col("model_name").isin(*TUNED_MODELS))
        )

    (output / "comparison").publish(write_comparison)
    curves = (output / "comparison" / "lambda_curves").read_table()
    best_lam, test_rmse = best_of(curves.filter("model_name = 'reg_full'"))
    validation_rmse = _refit_and_validate(splits, best_lam, output, optional=optional)

    split_sizes = collect_aggregates(
        splits.labelled(), (f"count_if(split_name = '{name}')" for name in SPLIT_NAMES)
    )
    schema = (
        "n_train BIGINT, n_test BIGINT, n_validation BIGINT, "
        "best_lam DOUBLE, test_rmse DOUBLE, validation_rmse DOUBLE"
    )
    return create_small_df(
        output.spark, [(*split_sizes, best_lam, test_rmse, validation_rmse)], schema
    )


def _refit_and_validate(
    splits: Splits,
    lam: float | None,
    output: Folder,
    movies: DataFrame | None = None,
    optional: tuple[str, ...] = (),
) -> float | None:
    """Refit on the dev set, save the model and validation predictions, and return the RMSE. Skip if ``lam`` is None."""
    if lam is None:
        return None
    model = BiasModel.stage(
        output / "model", lambda: BiasModel.fit(splits.dev, movies, lam=lam)
    )
    predictions = (output / "predictions").stage(
        lambda: predict_ratings(model, splits.validation, optional)
    )
    return write_validation_error(predictions, output)[1]
