"""Dictionary-encoded token blocks, so that a language model's many passes over a corpus tokenize it only once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.columns import sanitize_text
from halfstar.llm.sharded_counts import pack, unpack
from halfstar.llm.tasks import configure_arrow_batch_size, batch_by_bytes
from halfstar.llm.words import WHITESPACE_TABLE, TokenizedTexts
from halfstar.storage.scratch import stash

BLOCK_TOKENS = 2_000_000

# End-of-sequence token appended to every text. It sorts before all word hashes.
EOS_HASH = np.iinfo(np.int64).min

SCHEMA = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.int64()),
        *((name, pa.binary()) for name in ("lengths", "words", "tokens")),
    ]
)


class TokenBlock(NamedTuple):
    """Concatenated whole texts. ``words`` holds the sorted distinct word hashes, and ``tokens`` indexes into it."""

    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: dict) -> TokenBlock:
        return cls(
            unpack(row["lengths"]),
            unpack(row["words"]),
            unpack(row["tokens"]).astype(np.int32),
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text. No text is empty, because each ends with an EOS token."""
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def build_token_blocks(docs: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Materialize a table of ``block, doc_ids, n_tokens`` and the packed fields of a :class:`TokenBlock`.

    Texts are split on ASCII whitespace, A-Z is lowercased, and tokens are identified by their 64-bit hashes.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    blocks = texts.mapInArrow(
        partial(_split_into_blocks, block_tokens), from_arrow_schema(SCHEMA)
    )
    return stash(blocks.withColumn("block", F.monotonically_increasing_id()))


def _split_into_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_ids, lengths, hashes = [], [], []
    for batch in batches:
        pending_ids = batch["doc_id"].to_pylist()
        for texts in batch_by_bytes(batch["text"], block_tokens // 2):
            tokenized = TokenizedTexts.of(texts, WHITESPACE_TABLE.lower())
            doc_ids = doc_ids + pending_ids[: len(texts)]
            pending_ids = pending_ids[len(texts) :]
            lengths.append(np.diff(tokenized.bounds) + 1)
            hashes.append(
                np.insert(
                    tokenized.hashes.view(np.int64), tokenized.bounds[1:], EOS_HASH
                )
            )
            if sum(map(len, hashes)) >= block_tokens:
                yield _build_block_batch(
                    doc_ids, np.concatenate(lengths), np.concatenate(hashes)
                )
                doc_ids, lengths, hashes = [], [], []
    if doc_ids:
        yield _build_block_batch(
            doc_ids, np.concatenate(lengths), np.concatenate(hashes)
        )


def _build_block_batch(
    doc_ids: list[int | None], lengths: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    tokens, words = pd.factorize(hashes, sort=True)
    values = doc_ids, len(tokens), *map(pack, TokenBlock(lengths, words, tokens))
    return pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, values))], SCHEMA)
