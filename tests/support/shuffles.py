"""Helpers for measuring shuffle output in a local session and generating ratings for shuffle tests."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from halfstar.storage.scratch import get_shared_folder, stash

N_USERS, N_RATINGS = 2000, 80_000


def measure_remaining_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the total size of the new shuffle files still on disk.

    Garbage collection may delete some of the files, so only upper-bound assertions are reliable.
    """
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - files_before:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    return set(Path(get_shared_folder(spark)).glob("halfstar-scratch-*/*"))


def make_random_ratings(spark: SparkSession, n_movies: int) -> DataFrame:
    """Generate synthetic ratings for 40 distinct movies per user, with a ``rating`` and a residual (``remainder``)."""
    stride = n_movies // 40
    columns = (
        "id DIV 40 AS user_id",
        f"id % 40 * {stride} + pmod(xxhash64(id), {stride}) AS movie_id",
        "1D + pmod(xxhash64(id, 1), 5) AS rating",
        "INT(2010 + pmod(xxhash64(id, 2), 4)) AS rating_year",
        "xxhash64(id, 3) / pow(2, 63) AS remainder",
    )
    return stash(spark.range(0, N_RATINGS, numPartitions=2).selectExpr(*columns))


def make_random_residuals(spark: SparkSession, n_movies: int) -> DataFrame:
    return make_random_ratings(spark, n_movies).select(
        "user_id", "movie_id", "remainder"
    )
