"""Many-to-one joins that handle large lookup tables and skewed join keys.

Nearly every job here joins ratings to a table with one row per movie or user. Those tables grow with the
data, so the join strategy depends on their measured size. Small tables are broadcast. Large tables use a
shuffle join, with hot keys salted to spread their rows over many tasks.

Most ratings belong to a minority of the users and movies. Given per-key row counts, a large table can therefore
broadcast just its *head* (the most frequent keys, up to a size limit) and shuffle only the rows in the long tail.

When few rows match a large table, a Bloom filter of its keys can be broadcast to filter out most non-matching
rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from halfstar.operators.partitions import get_shuffle_partitions
from halfstar.storage.scratch import checkpoint_with_aggregates

BROADCAST_SETTING = "spark.halfstar.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
MAX_HASHED_PARTITION_BYTES = 64 << 20
SLOT_BYTES = 8

# Any key outside the top SALTED_KEYS has under 1% of the rows, and adaptive query execution handles the remaining skew.
SALTED_KEYS = 128
MAX_SALTS = 4096
SKEW_PROBE_SHARE = 0.01

# The head's maximum fraction of the broadcast threshold, and the fraction of rows it must cover to justify a second scan.
HEAD_ROOM = 0.5
MIN_HEAD_SHARE = 0.25

# Each key sets three bits in one 64-bit word of the Bloom filter. Above MOST_KEYS_PER_WORD, nearly all rows pass.
KEYS_PER_WORD, MOST_KEYS_PER_WORD = 4, 32
WORD_BYTES = 4 * SLOT_BYTES


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size of a broadcast table in bytes, or -1 if the session disables broadcasts.

    If ``BROADCAST_SETTING`` is unset, an explicitly configured Spark broadcast threshold overrides the default.
    """
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if threshold < 0:
        return -1
    is_configured = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None
    )
    return int(
        spark.conf.get(
            BROADCAST_SETTING,
            str(threshold if is_configured else DEFAULT_BROADCAST_BYTES),
        )
    )


class HotKeys:
    """The most frequent values of a key, computed lazily. They affect only partitioning, never the result."""

    def __init__(self, counts_fn: Callable[[], DataFrame] | None = None):
        """``counts_fn`` returns the ``key`` hashes with their ``count``. If omitted, there are no hot keys."""
        self._counts = counts_fn

    @classmethod
    def sampled(cls, rows: DataFrame, *keys: str) -> HotKeys:
        """Estimate the hot keys by sampling ``rows``, which costs one scan."""
        return cls(lambda: _sample_counts(rows, keys))

    @cached_property
    def hashes(self) -> str:
        """The hot key hashes as a comma-separated SQL list."""
        top_keys = (
            self._counts().orderBy(F.desc("count")).limit(SALTED_KEYS).collect()
            if self._counts
            else []
        )
        return ", ".join(f"{row.key}L" for row in top_keys) or "NULL"


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per key, and its measured size. Joins are null-safe.

    ``busy`` holds the probe side's hot keys, if known, which saves a sampling scan on each shuffle join.
    For ``weight`` see :meth:`weighted`.
    """

    table: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int
    has_null_key: bool
    totals: dict = field(default_factory=dict)
    busy: HotKeys | None = None
    weight: str | None = None

    @classmethod
    def build(cls, df: DataFrame, *keys: str, **aggregates: Column) -> Lookup:
        """Checkpoint ``df`` as a lookup. ``aggregates`` are computed at no extra cost and exposed as ``totals``."""
        table, totals = checkpoint_with_aggregates(
            df, **_build_stats_exprs(df, keys), **aggregates
        )
        return cls(
            table,
            keys,
            totals["n_rows"],
            totals["n_bytes"],
            totals["has_null_key"],
            totals,
        )

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> Lookup:
        """Create a lookup from an already materialized DataFrame by computing its statistics."""
        stats_exprs = [
            expr.alias(name) for name, expr in _build_stats_exprs(df, keys).items()
        ]
        return cls(df, keys, **df.agg(*stats_exprs).collect()[0].asDict())

    def select(self, *exprs: str) -> Lookup:
        """Project the keys and ``exprs``, each of which is an existing column or a numeric SQL expression."""
        table = self.table.selectExpr(*self.keys, *exprs)
        added_slots = len(table.columns) - len(self.table.columns)
        return replace(
            self,
            table=table,
            n_bytes=self.n_bytes + SLOT_BYTES * added_slots * self.n_rows,
            weight=None,
        )

    def renamed(self, **names: str) -> Lookup:
        keys = tuple(names.get(key, key) for key in self.keys)
        return replace(
            self, table=self.table.withColumnsRenamed(names), keys=keys, weight=None
        )

    def keyed_by(self, *keys: str) -> Lookup:
        """Return the same table with different join keys, which must be unique and non-null."""
        return replace(self, keys=keys, has_null_key=False, busy=None, weight=None)

    def expecting(self, busy: HotKeys | None) -> Lookup:
        return replace(self, busy=busy, weight=None)

    def counting(self, count_expr: str) -> Lookup:
        """Return a copy whose hot keys are those with the highest values of the SQL expression ``count_expr``."""
        columns = (f"{_key_hash_sql(self.keys)} AS key", f"{count_expr} AS count")
        return self.expecting(HotKeys(lambda: self.table.selectExpr(*columns)))

    def weighted(self, count_expr: str) -> Lookup:
        """Enable broadcasting the head. ``count_expr`` is SQL over this table giving each key's probe-side row count.

        The probe side is then scanned twice, so it should be materialized.
        """
        return replace(self, weight=count_expr)

    @property
    def is_broadcast(self) -> bool:
        return self.n_bytes <= get_broadcast_threshold(self.table.sparkSession)

    @property
    def shuffled_share(self) -> float:
        """The fraction of probe-side rows that a join is expected to shuffle."""
        return 0.0 if self.is_broadcast else 1 - self._head[1]

    def attach(
        self, rows: DataFrame, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Left-join the lookup to ``rows``. Unmatched rows get null values.

        ``skewed_like`` is a cheaper DataFrame with the same hot keys, to sample when ``rows`` is expensive to scan.
        """
        return self._join(rows, "left", skewed_like)

    def attach_regrouped(self, rows: DataFrame, key: str) -> DataFrame:
        """Like :meth:`attach`, for rows that will then be grouped by a different ``key`` with many aggregates.

        A shuffle join scatters that key's rows so widely that partial aggregation would emit a wide row for almost
        every input row. To avoid this, the narrow rows are first repartitioned by ``key``, with hot keys salted.
        """
        if self.is_broadcast:
            return self.attach(rows)
        n_salts = min(get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
        salted = self.attach(rows).selectExpr(
            "*", _salt([key], HotKeys.sampled(rows, key).hashes, n_salts)
        )
        return salted.repartition(key, "_salt").drop("_salt")

    def attach_across(
        self, rows: DataFrame, shuffle_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like :meth:`attach`, for materialized rows shuffled by ``shuffle_fn``. Broadcast values are joined afterwards."""
        if self.is_broadcast:
            return self.attach(shuffle_fn(rows))
        if not (head_filter := self._head[0]):
            return shuffle_fn(self.attach(rows))
        head = self.table.filter(head_filter).withColumnsRenamed(
            {name: f"_head_{name}" for name in self.table.columns}
        )
        head = F.broadcast(head)
        join_condition = F.expr(
            " AND ".join(f"{key} = _head_{key}" for key in self.keys)
        )
        tail = replace(self, table=self.table.filter(f"NOT ({head_filter})"))
        tail_rows = tail._join_whole(
            rows.join(head, join_condition, "left_anti"), "left", rows
        )
        shuffled = shuffle_fn(
            rows.join(head, join_condition, "left_semi").unionByName(
                tail_rows, allowMissingColumns=True
            )
        )
        value_cols = set(self.table.columns) - set(self.keys)
        columns = (
            f"coalesce({name}, _head_{name}) AS {name}" if name in value_cols else name
            for name in shuffled.columns
        )
        return shuffled.join(head, join_condition, "left").selectExpr(*columns)

    def attach_rare(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`attach`, for materialized rows with few matches. Rows the Bloom filter rejects skip the shuffle."""
        if self.is_broadcast or not (bloom_filter := self._sieve(rows)):
            return self.attach(rows)
        candidates = self.attach(
            rows.join(*bloom_filter, "left_semi"), skewed_like=rows
        )
        return candidates.unionByName(
            rows.join(*bloom_filter, "left_anti"), allowMissingColumns=True
        )

    def matched(
        self, rows: DataFrame, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Inner-join the lookup to ``rows``."""
        return self._join(rows, "inner", skewed_like)

    def picked(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`matched`, with a Bloom pre-filter for materialized rows of which many have no match."""
        return self.matched(
            rows if self.is_broadcast else self.sifted(rows), skewed_like=rows
        )

    def sifted(self, rows: DataFrame) -> DataFrame:
        """Apply the Bloom filter without a shuffle, keeping false positives. Return all rows if no filter is usable."""
        bloom_filter = self._sieve(rows)
        return rows.join(*bloom_filter, "left_semi") if bloom_filter else rows

    def unmatched(
        self, rows: DataFrame, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Anti-join ``rows`` against the lookup, preserving duplicates."""
        return (
            self.select()._join(rows, "left_anti", skewed_like) if self.n_rows else rows
        )

    def _sieve(self, rows: DataFrame) -> tuple[DataFrame, Column] | None:
        """Return the Bloom filter and the join condition that tests membership, or None if no filter is usable."""
        n_words = min(
            self.n_rows // KEYS_PER_WORD + 1,
            get_broadcast_threshold(rows.sparkSession) // WORD_BYTES,
        )
        # Equal keys are only guaranteed to hash equally when both sides have the same integral type.
        key_types = {key: self.table.schema[key].dataType for key in self.keys}
        keys = [
            key
            for key, dtype in key_types.items()
            if isinstance(dtype, IntegralType) and dtype == rows.schema[key].dataType
        ]
        if not keys or self.n_rows >= MOST_KEYS_PER_WORD * n_words:
            return None
        word_index = f"pmod({_key_hash_sql(keys)}, {n_words})"
        bitmask = " | ".join(
            f"shiftleft(1L, INT(shiftright({_key_hash_sql(keys)}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
        bloom_df = self.table.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
        return F.broadcast(bloom_df), F.expr(
            f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"
        )

    @cached_property
    def _head(self) -> tuple[str | None, float]:
        """The SQL predicate selecting the head (None if not worth broadcasting) and its fraction of the total weight."""
        byte_budget = HEAD_ROOM * get_broadcast_threshold(self.table.sparkSession)
        if self.weight is None or byte_budget <= 0:
            return None, 0.0
        weight = f"IF({' OR '.join(f'{key} IS NULL' for key in self.keys)}, 0, coalesce({self.weight}, 0))"
        n_bytes = _build_stats_exprs(self.table, self.keys)["n_bytes"]
        bins = self.table.groupBy(F.expr(f"floor(8 * log2({weight} + 1))"))
        bins = sorted(
            bins.agg(
                F.expr(f"min({weight})"), F.expr(f"sum({weight})"), n_bytes
            ).collect(),
            reverse=True,
        )
        condition, head_weight = None, 0
        for _, min_weight, bin_weight, bin_bytes in bins:
            if not min_weight or bin_bytes > byte_budget:
                break
            condition = f"{weight} >= {min_weight}"
            head_weight = head_weight + bin_weight
            byte_budget = byte_budget - bin_bytes
        coverage = head_weight / max(1, sum(bin_weight for _, _, bin_weight, _ in bins))
        return (condition, coverage) if coverage >= MIN_HEAD_SHARE else (None, 0.0)

    def _join(
        self, rows: DataFrame, how: str, skewed_like: DataFrame | None
    ) -> DataFrame:
        if self.is_broadcast or rows.isStreaming or not (head_filter := self._head[0]):
            return self._join_whole(rows, how, skewed_like)
        aliases = {key: f"_head_{key}" for key in self.keys}
        join_condition = " AND ".join(
            f"{key} = {alias}" for key, alias in aliases.items()
        )
        joined = rows.join(
            F.broadcast(self.table.filter(head_filter).withColumnsRenamed(aliases)),
            F.expr(join_condition),
            "left",
        )
        head_rows = joined.filter(f"coalesce({join_condition}, false)").drop(
            *aliases.values()
        )
        tail_rows = joined.filter(f"NOT coalesce({join_condition}, false)").select(
            rows.columns
        )
        tail = replace(self, table=self.table.filter(f"NOT ({head_filter})"))
        return head_rows.union(tail._join_whole(tail_rows, how, skewed_like))

    def _join_whole(
        self, rows: DataFrame, how: str, skewed_like: DataFrame | None
    ) -> DataFrame:
        spark = self.table.sparkSession
        aliases = {key: f"_table_{key}" for key in self.keys}
        table = self.table.withColumnsRenamed(aliases)
        equality_op = "<=>" if self.has_null_key else "="
        join_condition = " AND ".join(
            f"{key} {equality_op} {alias}" for key, alias in aliases.items()
        )
        if self.is_broadcast:
            return rows.join(F.broadcast(table), F.expr(join_condition), how).drop(
                *aliases.values()
            )

        n_partitions = get_shuffle_partitions(spark)
        n_salts = min(n_partitions, MAX_SALTS)
        hot_hashes = (
            self.busy
            or HotKeys.sampled(rows if skewed_like is None else skewed_like, *self.keys)
        ).hashes
        salt_values = f"sequence(0, IF({_key_hash_sql(aliases.values())} IN ({hot_hashes}), {n_salts - 1}, 0))"
        join_hint = (
            "shuffle_hash"
            if self.n_bytes <= n_partitions * MAX_HASHED_PARTITION_BYTES
            else "merge"
        )
        table = table.selectExpr("*", f"explode({salt_values}) AS _table_salt").hint(
            join_hint
        )
        # A row may be salted only if its lookup key is replicated, so both sides must hash the key as the same type.
        cast_keys = [
            f"try_cast({key} AS {self.table.schema[key].dataType.simpleString()})"
            for key in self.keys
        ]
        return (
            rows.selectExpr("*", _salt(cast_keys, hot_hashes, n_salts))
            .join(table, F.expr(f"{join_condition} AND _salt = _table_salt"), how)
            .drop("_salt", "_table_salt", *aliases.values())
        )


def join_lookups(rows: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Left-join several lookups in order. A lookup may be keyed by a column that an earlier one adds."""
    joined = rows
    for lookup in lookups:
        joined = lookup.attach(
            joined, rows if set(lookup.keys) <= set(rows.columns) else None
        )
    return joined


def _key_hash_sql(keys: Iterable[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _salt(keys: Iterable[str], busy: str, n_salts: int) -> str:
    """Return SQL that salts hot keys by partition id, preserving their input distribution even for duplicate rows.

    Unlike a random salt, the partition id is stable across task retries.
    """
    return f"IF({_key_hash_sql(keys)} IN ({busy}), spark_partition_id() % {n_salts}, 0) AS _salt"


def _sample_counts(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    return (
        rows.selectExpr(f"{_key_hash_sql(keys)} AS key")
        .sample(SKEW_PROBE_SHARE, seed=0)
        .groupBy("key")
        .count()
    )


def _build_stats_exprs(df: DataFrame, keys: Iterable[str]) -> dict[str, Column]:
    fields = df.schema.fields
    row_bytes = " + ".join(
        [
            f"{SLOT_BYTES * (len(fields) + 2)}L",
            *filter(None, map(_variable_bytes_sql, fields)),
        ]
    )
    any_key_null = " OR ".join(f"{key} IS NULL" for key in keys)
    return {
        "n_rows": F.expr("count(*)"),
        "n_bytes": F.expr(f"coalesce(sum({row_bytes}), 0)"),
        "has_null_key": F.expr(f"count_if({any_key_null}) > 0"),
    }


def _variable_bytes_sql(column: StructField) -> str | None:
    """Return SQL estimating the bytes a string, binary or array column uses beyond its fixed-width slot, else None."""
    name, data_type = column.name, column.dataType
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({name}), 0)"
    if not isinstance(data_type, ArrayType):
        return None
    element_type = data_type.elementType
    if isinstance(element_type, StringType):
        return f"coalesce(16L * array_size({name}) + octet_length(array_join({name}, '')), 0)"
    n_slots = len(element_type) + 2 if isinstance(element_type, StructType) else 1
    return f"coalesce({SLOT_BYTES * n_slots}L * array_size({name}), 0)"
