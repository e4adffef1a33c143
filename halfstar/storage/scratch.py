"""Intermediate results stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SCOPE_PROPERTY = "halfstar.scratch.scope"

# Parquet v2 delta-encodes integers, which compresses IDs and timestamps far better than dictionary encoding.
COMPACT_FORMAT = {"parquet.writer.version": "v2", "compression": "zstd"}

_RUN_ID = uuid.uuid4().hex
_written_paths: set[str] = set()
_scoped_paths: dict[str, list[str]] = {}
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="halfstar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this run's scratch folder, which is deleted when the application exits."""
    scratch_dir = f"{get_shared_folder(spark)}/halfstar-scratch-{_RUN_ID}"
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    _scoped_paths.get(spark.sparkContext.getLocalProperty(SCOPE_PROPERTY), []).append(
        path
    )
    return path


def write_scratch(frame: DataFrame, options: Mapping[str, str] | None = None) -> str:
    """Write a DataFrame as Parquet to a new scratch path and return the path. ``options`` are passed to the writer."""
    path = new_scratch_path(frame.sparkSession)
    frame.write.options(**(options or {})).parquet(path)
    _written_paths.add(path)
    return path


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Delete a path written by :func:`write_scratch` in this run. Any other path raises ``KeyError``."""
    _written_paths.remove(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def stash(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Truncate lineage by materializing to Parquet. Use for large tables whose readers benefit from column pruning."""
    path = write_scratch(frame)
    stashed_df = (reader or frame.sparkSession).read.schema(frame.schema).parquet(path)
    _checkpoint_paths[stashed_df] = path
    return stashed_df


def release_stash(stashed_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by :func:`stash` in this run. Any other raises ``KeyError``."""
    delete_scratch(stashed_df.sparkSession, _checkpoint_paths.pop(stashed_df))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when it finishes, instead of at a later garbage collection.

    An explicit session setting takes precedence.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query in the block, and delete the block's scratch tables on exit.

    Only published tables and checkpoints may be read afterwards. Scratch tables of unrelated threads are unaffected.
    """
    sc = spark.sparkContext
    scope_id = uuid.uuid4().hex
    outer_scope_id, _scoped_paths[scope_id] = sc.getLocalProperty(SCOPE_PROPERTY), []
    sc.setLocalProperty(SCOPE_PROPERTY, scope_id)
    try:
        with freeing_shuffles(spark):
            yield
    finally:
        sc.setLocalProperty(SCOPE_PROPERTY, outer_scope_id)
        for path in _scoped_paths.pop(scope_id):
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Use for tables that are read in full."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_aggregates(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute aggregates over it in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(frame.observe(observation, *metrics)), observation.get
