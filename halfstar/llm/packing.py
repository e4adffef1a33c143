"""Pack tokenized documents into fixed-capacity sequences with few splits and little padding.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired by greedy matching.
Shorter pieces are then placed using best-fit decreasing. Pieces of equal length are interchangeable, so the plan is
computed from the length histogram, whose size is bounded by the capacity. Each piece is then assigned a position
from its rank among pieces of the same length. The result is equivalent to packing the whole corpus at once, with no
wasted space at partition boundaries.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from halfstar.llm.columns import nest_row, sanitize_text
from halfstar.llm.tasks import BATCH_BYTES, configure_arrow_batch_size, batch_by_bytes
from halfstar.llm.tokens import ID_TYPE, Encoder, respects_word_boundaries
from halfstar.operators.frames import create_small_df
from halfstar.operators.partitions import get_shuffle_partitions
from halfstar.storage.scratch import stash

DEFAULT_SEQUENCE_LENGTH = 2048
DEFAULT_EOS_ID = 0

PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
PLACEMENTS_SCHEMA = "length BIGINT, first_rank BIGINT, n BIGINT, first_sequence BIGINT, per_sequence BIGINT, base BIGINT"


class Placement(NamedTuple):
    """Assignment of ``n`` equal-length pieces, from rank ``first_rank``, to consecutive sequences at offset ``base``."""

    length: int
    first_rank: int
    n: int
    first_sequence: int
    per_sequence: int
    base: int


class SequenceRange(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    n: int


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = DEFAULT_EOS_ID,
) -> DataFrame:
    """Tokenize documents into ``doc_id, piece, start, length, ids`` rows, given a ``tokenizers`` tokenizer as JSON.

    ``eos_id`` is appended to every document, so an empty document has length 1. A document is split only if it
    exceeds the capacity, and only its first piece may be shorter than the capacity. ``ids`` holds little-endian
    32-bit token IDs. Duplicate input rows each produce their own pieces. Null text is treated as empty, extra
    columns are ignored regardless of name, and empty input produces no pieces.
    """
    configure_arrow_batch_size(docs.sparkSession)
    encode_by_word = respects_word_boundaries(tokenizer)
    arrow_type = to_arrow_type(StructType.fromDDL(PIECES_SCHEMA))
    id_size = ID_TYPE.itemsize

    def split_document(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        n_tokens = len(ids) // id_size
        for piece, end in enumerate(
            range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity)
        ):
            start = max(0, end - capacity)
            yield doc_id, piece, start, end - start, ids[
                start * id_size : end * id_size
            ]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer, encode_by_word)
        eos_bytes = eos_id.to_bytes(id_size, "little")
        for batch in batches:
            encoded = (
                ids + eos_bytes
                for texts in batch_by_bytes(batch["text"], BATCH_BYTES)
                for ids in encoder.encode(texts)
            )
            rows = [
                row
                for doc in zip(batch["doc_id"].to_pylist(), encoded)
                for row in split_document(*doc)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))
            # Python workers are reused across tasks, so Arrow's pool would otherwise retain the word cache's memory.
            pa.default_memory_pool().release_unused()

    return docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, so that pieces are contiguous within a sequence.

    The input must have ``doc_id, piece, length``. Ties in length are broken by a hash of the piece, and duplicate
    rows get separate positions. Raises ``ValueError`` if a length is null or not between 1 and the capacity.
    Existing ``sequence_id`` and ``offset`` columns are overwritten, and empty input produces empty output.
    """
    spark = pieces.sparkSession
    tiebreaker = F.xxhash64("doc_id", "piece").alias("draw")
    materialized = stash(nest_row(pieces, F.col("length").cast("long"), tiebreaker))
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    placements = create_small_df(
        spark, plan_placements(histogram, capacity), PLACEMENTS_SCHEMA
    )

    ranked = _rank_within_length(materialized, get_shuffle_partitions(spark))
    placed = ranked.join(F.broadcast(placements), "length").where(
        "rank >= first_rank AND rank < first_rank + n"
    )
    doc = F.col("doc").withField(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    doc = doc.withField(
        "offset", F.expr("base + (rank - first_rank) % per_sequence * length")
    )
    return placed.select(doc.alias("doc")).select("doc.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, doc_ids, offsets``: each sequence's tokens and its documents' start offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_placements(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan placements for each piece length. Run time and plan size scale with the capacity, not the piece counts."""
    state = _PackingState(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        state.match_longest(large_lengths)
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        while state.left[length]:
            state.fill_tightest_gap(length)
    return state.placements


class _PackingState:
    """Tracks the open sequences, sorted by remaining capacity, and the number of unplaced pieces per length."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.histogram = histogram
        self.capacity = capacity
        self.left = dict(histogram)
        self.placements: list[Placement] = []
        self.by_gap: list[SequenceRange] = []
        self.n_sequences = 0

    def match_longest(self, lengths: list[int]) -> None:
        """Pair the longest pieces with the longest that still fit. Remove exhausted entries from sorted ``lengths``."""
        longest = lengths[-1]
        free_space = self.capacity - longest
        n_fitting = bisect_right(
            lengths,
            free_space if self.left[longest] > 1 else min(free_space, longest - 1),
        )
        pair = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
        sequences = self._open(
            min(self.left[length] // pair.count(length) for length in pair)
        )
        for length in pair:
            sequences = self._place(length, sequences, 1)
        insort(self.by_gap, sequences)
        for length in set(pair):
            if not self.left[length]:
                del lengths[bisect_left(lengths, length)]

    def fill_tightest_gap(self, length: int) -> None:
        """Place pieces by best fit. A gap remains the best fit after each piece, so fill it before using the next."""
        n_remaining = self.left[length]
        best_fit_idx = bisect_left(self.by_gap, (length,))
        if best_fit_idx < len(self.by_gap):
            gap, first, n = self.by_gap.pop(best_fit_idx)
        else:
            gap, first, n = self._open(max(1, n_remaining // (self.capacity // length)))
        per_sequence = min(gap // length, n_remaining)
        n_filled = min(n, n_remaining // per_sequence)
        insort(
            self.by_gap,
            self._place(length, SequenceRange(gap, first, n_filled), per_sequence),
        )
        if n_filled < n:
            insort(self.by_gap, SequenceRange(gap, first + n_filled, n - n_filled))

    def _open(self, n: int) -> SequenceRange:
        self.n_sequences += n
        return SequenceRange(self.capacity, self.n_sequences - n, n)

    def _place(
        self, length: int, sequences: SequenceRange, per_sequence: int
    ) -> SequenceRange:
        n_pieces = sequences.n * per_sequence
        first_rank = self.histogram[length] - self.left[length]
        base_offset = self.capacity - sequences.gap
        self.placements.append(
            Placement(
                length, first_rank, n_pieces, sequences.first, per_sequence, base_offset
            )
        )
        self.left[length] -= n_pieces
        return sequences._replace(gap=sequences.gap - per_sequence * length)


def _rank_within_length(pieces: DataFrame, n_salts: int) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` per length by ranking salted partitions and adding cumulative offsets."""
    salted = pieces.withColumn("salt", F.pmod("draw", F.lit(n_salts)))
    salt_counts = salted.groupBy("length", "salt").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = salt_counts.select("length", "salt", rank_offset.alias("before"))
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("draw", F.xxhash64("doc"))
    )
    return salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )
