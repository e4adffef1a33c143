"""Parallelism helpers for partitioning input and running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from halfstar.storage.folder import Folder

MAX_CONCURRENT_ACTIONS = 8

# Inputs up to this many bytes are repartitioned across all cores before expensive per-row work. Disabled by default.
SPREAD_SETTING = "spark.halfstar.spreadInputBytes"

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(
    df: DataFrame, partition_key: str = "rating_id"
) -> DataFrame:
    """Repartition across all cores if the input is too small for Spark to split well, per ``SPREAD_SETTING``."""
    spark = df.sparkSession
    max_bytes = int(spark.conf.get(SPREAD_SETTING, "0"))
    n_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles() if max_bytes else []
    if (
        0 < 2 * len(files) <= n_cores
        and sum(Folder(spark, unquote(file)).n_bytes() for file in files) <= max_bytes
    ):
        return df.repartition(n_cores, partition_key)
    return df


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, all in the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
