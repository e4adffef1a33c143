"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.frames import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Column names that collide with the operators' own columns or that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "size",
        "range",
        "shard",
        "score",
        "spans",
        "n_words",
        "kept",
        "digest",
        "keys",
        "node",
        "marks",
    ),
    *(
        "text_hash",
        "length",
        "rank",
        "redacted",
        "license",
        "count",
        "_salt",
        "a.b",
        "with space",
    ),
)


def generate_words(
    n_words: int, seed: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def text(n_words: int, seed: int) -> str:
    return " ".join(generate_words(n_words, seed))


def split_words(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def make_documents(
    spark: SparkSession, records: Iterable, partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from texts (assigned sequential IDs) or ``(doc_id, text[, lang, source])`` tuples."""
    input_rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(records)
    ]
    rows = [
        (*(*row, "en", "web")[:4], row[1] and len(row[1]) or None) for row in input_rows
    ]
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty/blank/long/non-ASCII text, and duplicate rows and IDs."""
    duplicate_row = (7, text(80, 7), "en", "web")
    return [
        (1, None, None, None),
        (2, "", "en", None),
        (3, " \n\t\r\x0b\x0c ", None, "web"),
        (4, "one", "de", "web"),
        (5, text(120_000, 5), "en", "books"),
        (6, "x" * 300_000, "en", "web"),
        duplicate_row,
        duplicate_row,
        (8, text(70, 8), "en", "web"),
        (8, text(70, 9), "en", "web"),
        (None, text(60, 10), "en", "web"),
        (None, text(60, 11), "en", "web"),
        (None, None, None, None),
        (-(1 << 63), "Ünï çödé 文字 😀 \x00 İß end " * 9, "xx", "web"),
        ((1 << 63) - 1, "12 + 34 = 46", "en", "web"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def table(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
