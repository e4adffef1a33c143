"""Counts by 64-bit key, for tables too large to broadcast and lookups too many to spend a row on each.

A block of the corpus sums its own keys first, and sends each shard one parcel of them. So the commonest word costs
one entry per block, like the rarest, and an entry takes a few bytes. A task holds one block or one shard at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from halfstar.llm.tasks import BATCH_BYTES, configure_arrow_batch_size
from halfstar.llm.words import mix64
from halfstar.storage.scratch import stash

# A shard sums what it has received whenever that is this many entries more than twice what it held.
MERGE_ENTRIES = 1 << 21
ROW_BYTES = 64

PARCELS = "shard INT, keys BINARY, counts BINARY"

# Distinct keys in ascending order, and a count for each.
KeyCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ShardedCounts:
    """``table`` has ``shard, keys, counts``. A shard may have several rows, but a key is in only one of them."""

    table: DataFrame
    n_shards: int

    @classmethod
    def total(
        cls, blocks: DataFrame, tally: Callable[[dict], KeyCounts], n_shards: int
    ) -> ShardedCounts:
        """Sum the tallies of all rows, and store the result."""

        def parcels(rows: Iterator[dict]) -> Iterator[tuple]:
            for keys, counts in map(tally, rows):
                yield from (
                    (shard, *pack_counts(keys[own], counts[own]))
                    for shard, own in partition_keys(keys, n_shards)
                )

        def merge(shard: int, rows: Iterator[dict]) -> list[tuple]:
            return [(shard, *pack_counts(*merge_packed_counts(rows)))]

        return cls(
            stash(
                stream_groups(
                    map_rows(blocks, PARCELS, parcels), ["shard"], PARCELS, merge
                )
            ),
            n_shards,
        )

    def look_up(
        self, blocks: DataFrame, wanted: Callable[[dict], np.ndarray]
    ) -> DataFrame:
        """``block, shard, counts`` for the ascending keys that each ``block`` wants; see :func:`read_replies`."""
        n_shards = self.n_shards

        def ask(rows: Iterator[dict]) -> Iterator[tuple]:
            for row in rows:
                keys = wanted(row)
                yield from (
                    (shard, row["block"], _pack_keys(keys[own]))
                    for shard, own in partition_keys(keys, n_shards)
                )

        requests = map_rows(blocks, "shard INT, block BIGINT, keys BINARY", ask)
        both = self.table.unionByName(requests, allowMissingColumns=True)
        return stream_groups(
            both,
            ["shard", "block"],
            "block BIGINT, shard INT, counts BINARY",
            _serve_lookups,
        )


def decode_lookup_responses(
    keys: np.ndarray, replies: Iterable[dict], n_shards: int
) -> np.ndarray:
    """The counts of the keys that a block wanted, 0 for those that the table lacks."""
    counts = np.zeros(len(keys), np.int64)
    places = dict(partition_keys(keys, n_shards))
    for reply in replies:
        counts[places[reply["shard"]]] = unpack(reply["counts"])
    return counts


def partition_keys(keys: np.ndarray, n_shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that has any of the keys, with their ascending places."""
    shards = (mix64(keys.view(np.uint64)) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    sizes = np.bincount(shards)
    used = np.flatnonzero(sizes)
    return zip(
        used.tolist(),
        np.split(np.argsort(shards, kind="stable"), np.cumsum(sizes[used])),
    )


def merge_packed_counts(rows: Iterable[dict]) -> KeyCounts:
    """The sum of packed tallies, in memory that follows the number of distinct keys and not that of the rows."""
    held = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    room = MERGE_ENTRIES
    for row in rows:
        held.append(unpack_tally(row))
        room -= len(held[-1][0])
        if room < 0:
            held = [_sum_by_key(held)]
            room = MERGE_ENTRIES + len(held[0][0])
    return _sum_by_key(held)


def pack(values: np.ndarray) -> bytes:
    """Integers with their bytes regrouped by significance and compressed, so that small ones take little room."""
    values = np.ascontiguousarray(values, "<i8")
    width = max(1, (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8)
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.flatten(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for significance, plane in enumerate(planes):
        values[:, significance] = plane
    return values.view("<i8").ravel()


def pack_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    return _pack_keys(keys), pack(counts)


def unpack_tally(row: dict) -> KeyCounts:
    return _unpack_keys(row["keys"]), unpack(row["counts"])


def map_rows(
    rows: DataFrame, schema: str, process: Callable[[Iterator[dict]], Iterable[tuple]]
) -> DataFrame:
    """Stream each task's rows through ``process``, in batches of bounded bytes however large their binary values."""
    configure_arrow_batch_size(rows.sparkSession)
    record = StructType.fromDDL(schema)
    arrow_record = to_arrow_type(record)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for result in process(row for batch in batches for row in batch.to_pylist()):
            held.append(result)
            size += ROW_BYTES + sum(
                len(value) for value in result if isinstance(value, bytes)
            )
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(held, arrow_record))
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_struct_array(pa.array(held, arrow_record))

    return rows.mapInArrow(run, record)


def stream_groups(
    rows: DataFrame,
    order: list[str],
    schema: str,
    process: Callable[[int, Iterator[dict]], Iterable[tuple]],
) -> DataFrame:
    """Pass ``process`` each value of the first column of ``order``, and its rows one by one in that order."""

    def each_group(members: Iterator[dict]) -> Iterator[tuple]:
        for key, group in groupby(members, itemgetter(order[0])):
            yield from process(key, group)

    return map_rows(
        rows.repartition(order[0]).sortWithinPartitions(*order), schema, each_group
    )


def _serve_lookups(shard: int, rows: Iterator[dict]) -> Iterator[tuple]:
    """The shard's own rows have no block, and so come before the requests."""
    keys, counts = merge_packed_counts([])
    for block, group in groupby(rows, itemgetter("block")):
        if block is None:
            keys, counts = merge_packed_counts(group)
        elif len(keys):
            wanted = _unpack_keys(next(group)["keys"])
            places = np.searchsorted(keys[:-1], wanted)
            yield block, shard, pack(
                np.where(keys[places] == wanted, counts[places], 0)
            )


def _sum_by_key(tallies: list[KeyCounts]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*tallies))
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[firsts], np.add.reduceat(counts[order], firsts)


def _pack_keys(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=0))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))
