"""Helpers for running streams in micro-batches with idempotent table writes."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.frames import create_small_df
from halfstar.operators.lookup import Lookup
from halfstar.sources.tables import Tables, filter_usable_ratings
from halfstar.storage.batches import MergeOnReadTable
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import release_stash, stash

FILES_PER_BATCH = 1000
MIN_STATE_PARTITIONS = 8

# Set this to a trigger interval such as "5 minutes" to keep a stream running until it is stopped.
INTERVAL_CONFIG_KEY = "spark.halfstar.streamInterval"

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], object]
BatchTransform = Callable[[DataFrame], DataFrame]


def read_event_stream(tables: Tables, files_per_batch: int) -> DataFrame:
    """Stream the usable events of the rating feed, deduplicated by ``event_id``."""
    return filter_usable_ratings(
        tables.stream("rating_feed", files_per_batch)
    ).dropDuplicates(["event_id"])


def run_batches(
    stream_df: DataFrame,
    out: Folder,
    handler: BatchHandler,
    prepare: BatchTransform = lambda df: df,
    mode: str = "append",
) -> None:
    """Apply ``prepare`` to each micro-batch and pass the result to ``handler`` with a 1-based batch ID.

    After an interruption, Spark replays the last batch with the same rows and ID, so a handler that keys its writes
    on that ID has exactly-once semantics. A stream that has never received input gets an empty batch 0, which
    creates its tables.
    """
    spark = out.spark
    checkpoint_folder = out / "checkpoint"

    def process_batch(df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that stateful operators run exactly once, even if the handler skips it.
        batch_df = stash(prepare(df), reader=spark)
        handler(batch_df, batch_id + 1)
        release_stash(batch_df)

    # Each partition has its own state stores, so default to one partition per core unless the session sets a count.
    n_partitions = max(MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    settings = {**STATE_STORE_CONFIG, "spark.sql.shuffle.partitions": str(n_partitions)}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_folder.path)
    )
    interval = spark.conf.get(INTERVAL_CONFIG_KEY, None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_config_defaults(spark, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not (checkpoint_folder / "commits").names():
        handler(prepare(create_small_df(spark, [], stream_df.schema.toDDL())), 0)


def follow_totals(
    added: DataFrame,
    history: Callable[[], DataFrame],
    table: MergeOnReadTable,
    out: Folder,
    derive: BatchTransform = lambda df: df,
) -> None:
    """Maintain running totals per key over ``history`` and the ``added`` stream. ``derive`` adds derived columns.

    The history is aggregated once and unioned into the first micro-batch. After that, the state store holds all
    totals and emits only those that changed, so later batches read neither the history nor the target table.
    """
    history_totals = out / "history_totals"
    history_totals.publish(
        lambda staging: staging.write_table(_sum_by_keys(history(), table.keys))
    )
    history_stream = out.spark.readStream.schema(history_totals.schema()).parquet(
        history_totals.path
    )
    run_batches(
        _sum_by_keys(history_stream.unionByName(added), table.keys),
        out,
        table.upsert,
        derive,
        mode="update",
    )


def upsert_totals(
    table: MergeOnReadTable,
    totals: DataFrame,
    batch: int,
    derive: BatchTransform = lambda df: df,
) -> None:
    """Add a batch's totals to the stored totals by key. The table must be small enough to read on every batch."""
    if batch <= table.version():
        return
    if table.exists():
        incoming = Lookup.build(totals, *table.keys)
        totals = _sum_by_keys(
            incoming.select()
            .matched(table.read())
            .select(totals.columns)
            .union(incoming.table),
            table.keys,
        )
    table.upsert(derive(totals), batch)


def _sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies the session config at startup."""
    missing = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)
