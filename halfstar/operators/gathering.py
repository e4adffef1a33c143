"""Per-key aggregates computed within buckets, so that the wide results are never shuffled.

A table with dozens of aggregates per user is larger than the source ratings and compresses poorly. Instead, the narrow
rows are shuffled once into buckets by that key, and each bucket computes its aggregates locally whenever needed.
Hot keys are salted across many buckets, and the aggregates for those few keys are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import MAX_SALTS, SLOT_BYTES, HotKeys, Lookup
from halfstar.operators.partitions import get_shuffle_partitions
from halfstar.storage.buckets import checkpoint_bucketed
from halfstar.storage.scratch import COMPACT_FORMAT

# Target bucket size. Buckets are sorted on write, so each must fit in a task's memory.
BUCKET_BYTES = 256 << 20

SALT_COLUMN = "_share"


@dataclass(frozen=True)
class SaltedBuckets:
    """Rows bucketed by ``key`` and a salt. The salt is 0 except for the hot keys in ``busy``."""

    rows: DataFrame
    key: str
    busy: HotKeys

    @classmethod
    def of(cls, df: DataFrame, key: str, lookup: Lookup, n_rows: int) -> SaltedBuckets:
        """Bucket a materialized DataFrame of about ``n_rows`` rows and join ``lookup``, which has a different key."""
        unbucketed = cls(df, key, HotKeys.sampled(df, key))

        def write_buckets(narrow_df: DataFrame) -> DataFrame:
            n_bytes = n_rows * SLOT_BYTES * (len(narrow_df.columns) + 3)
            n_buckets = max(
                get_shuffle_partitions(df.sparkSession), n_bytes // BUCKET_BYTES + 1
            )
            return checkpoint_bucketed(
                unbucketed._shared(narrow_df),
                [key, SALT_COLUMN],
                n_buckets,
                options=COMPACT_FORMAT,
            )

        return cls(lookup.attach_across(df, write_buckets), key, unbucketed.busy)

    def totals(self, aggregates: Mapping[str, str]) -> DataFrame:
        """Return one row per key with the given named SQL aggregates."""
        hot_totals = (
            self.rows.filter(self._is_busy())
            .groupBy(self.key)
            .agg(*_to_aliased_exprs(aggregates))
        )
        return self._local_totals(aggregates).drop(SALT_COLUMN).union(hot_totals)

    def attach(
        self, df: DataFrame, aggregates: Mapping[str, str], totals: Lookup
    ) -> DataFrame:
        """Equivalent to left-joining ``totals``, the lookup of ``aggregates``, but bucketed rows need no shuffle."""
        if totals.has_null_key:
            return totals.attach(df)
        local_totals = (
            self._local_totals(aggregates)
            .toDF("_key", "_key_share", *aggregates)
            .hint("shuffle_hash")
        )
        hot_totals = totals.table.filter(self._is_busy()).toDF(
            "_busy_key", *(f"_busy_{name}" for name in aggregates)
        )
        return (
            self._shared(df)
            .join(
                local_totals,
                F.expr(f"{self.key} = _key AND {SALT_COLUMN} = _key_share"),
                "left",
            )
            .join(F.broadcast(hot_totals), F.expr(f"{self.key} = _busy_key"), "left")
            .selectExpr(
                *df.columns,
                *(f"coalesce({name}, _busy_{name}) AS {name}" for name in aggregates),
            )
        )

    def _local_totals(self, aggregates: Mapping[str, str]) -> DataFrame:
        return (
            self.rows.filter(f"NOT {self._is_busy()}")
            .groupBy(self.key, SALT_COLUMN)
            .agg(*_to_aliased_exprs(aggregates))
        )

    def _is_busy(self) -> str:
        cast_key = f"try_cast({self.key} AS {self.rows.schema[self.key].dataType.simpleString()})"
        return f"coalesce(xxhash64({cast_key}) IN ({self.busy.hashes}), false)"

    def _shared(self, df: DataFrame) -> DataFrame:
        """Add the salt column if missing. Salting by partition id preserves the input distribution of hot keys."""
        if SALT_COLUMN in df.columns:
            return df
        return df.selectExpr(
            "*",
            f"IF({self._is_busy()}, spark_partition_id() % {MAX_SALTS}, 0) AS {SALT_COLUMN}",
        )


def _to_aliased_exprs(aggregates: Mapping[str, str]) -> list:
    return [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
