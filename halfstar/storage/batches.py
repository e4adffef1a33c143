"""Append-only and merge-on-read Parquet tables. Writes are idempotent per batch ID."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import SortOrder, first_per_group
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import checkpoint

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch ID and readable by any Parquet reader."""

    folder: Folder

    def batches(self) -> list[int]:
        return sorted(
            int(name.removeprefix(f"{BATCH_COLUMN}=")) for name in self.folder.names()
        )

    def partition(self, batch: int) -> Folder:
        return self.folder / f"{BATCH_COLUMN}={batch}"

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append rows under the given batch ID (by default, the next one) and return the stored batch."""
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        return self.partition(batch).save(df)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        if not batch_ids:
            raise FileNotFoundError(f"No batch has been written to {self.folder.path}")
        schema = self.partition(batch_ids[0]).schema().add(BATCH_COLUMN, "long")
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(self.partition(batch).path for batch in batch_ids))

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()).drop(BATCH_COLUMN)


class MergeOnReadTable:
    """A table with one row per key, read by merging the latest snapshot with subsequent changes.

    An upsert writes only its own rows, regardless of table size. Every ``min_pending`` batches, pending changes are
    compacted into a new snapshot if they are at least half the size of the current one, which bounds write
    amplification. Older snapshots are retained for readers that are still using them.

    For each key, the first row in ``precedence`` order is kept, with ties resolved in favor of the latest batch.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        precedence: SortOrder = (),
        min_pending: int = 16,
    ):
        self.keys = list(keys)
        self.precedence = precedence
        self.min_pending = min_pending
        self.snapshots = AppendTable(folder / "snapshots")
        self.changes = AppendTable(folder / "changes")

    def exists(self) -> bool:
        return bool(self.snapshots.batches())

    def version(self) -> int:
        """Return the ID of the last applied batch, or -1 if there is none."""
        return max(self.snapshots.batches() + self.changes.batches(), default=-1)

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert rows, which must be unique by key. Batches that were already applied are skipped."""
        version = self.version()
        batch = version + 1 if batch is None else batch
        if batch <= version:
            return
        (self.changes if version >= 0 else self.snapshots).append(df, batch)
        n_pending = len(self._pending())
        if n_pending and n_pending % self.min_pending == 0 and self._is_worth_folding():
            self.compact()

    def improvements(self, df: DataFrame) -> DataFrame:
        """Return the first row per key by ``precedence``, if the key is new or the row outranks the stored one."""
        incoming = Lookup.build(
            first_per_group(df, self.keys, self.precedence), *self.keys
        )
        existing_df = (
            incoming.select().matched(self.read()).withColumn("_offered", F.lit(False))
        )
        combined_df = existing_df.unionByName(
            incoming.table.withColumn("_offered", F.lit(True))
        )
        resolved_df = first_per_group(
            combined_df, self.keys, [*self.precedence, "_offered"]
        )
        return checkpoint(resolved_df.filter("_offered").drop("_offered"))

    def compact(self) -> None:
        """Compact pending changes into a new snapshot."""
        if self._pending():
            self.snapshots.append(self.read(), self.version())

    def read(self) -> DataFrame:
        snapshot = self.snapshots.read_batches(self.snapshots.batches()[-1:])
        pending = self._pending()
        if not pending:
            return snapshot.drop(BATCH_COLUMN)
        order = [*self.precedence, F.desc(BATCH_COLUMN)]
        updates = Lookup.build(
            first_per_group(self.changes.read_batches(pending), self.keys, order),
            *self.keys,
        )
        resolved_df = updates.table
        if self.precedence:
            resolved_df = first_per_group(
                updates.select().matched(snapshot).unionByName(resolved_df),
                self.keys,
                order,
            )
        return updates.unmatched(snapshot).unionByName(resolved_df).drop(BATCH_COLUMN)

    def _is_worth_folding(self) -> bool:
        pending_bytes = sum(
            self.changes.partition(batch).n_bytes() for batch in self._pending()
        )
        return (
            2 * pending_bytes
            >= self.snapshots.partition(self.snapshots.batches()[-1]).n_bytes()
        )

    def _pending(self) -> list[int]:
        snapshot_version = max(self.snapshots.batches(), default=-1)
        return [batch for batch in self.changes.batches() if batch > snapshot_version]
