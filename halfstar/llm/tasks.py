"""Helpers for processing text with Python inside Spark tasks, in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from halfstar.llm.columns import sanitize_text, flatten_struct

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Kernels use tens of bytes of memory per byte of text, so Spark's batches are split into smaller sub-batches.
SUB_BATCH_BYTES = 1 << 20

# Takes a list of UTF-8 texts and returns one tuple per text.
TextKernel = Callable[[list[bytes]], Iterable[tuple]]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set an Arrow batch size suited to document-sized rows, unless the session already configures one."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))


def batch_by_bytes(
    texts: pa.Array, n_bytes: int = SUB_BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield the texts in order, in batches that are flushed once they reach or exceed ``n_bytes``."""
    buffer, buffered_bytes = [], 0
    for text in texts.cast(pa.large_binary()).to_pylist():
        buffer.append(text)
        buffered_bytes += len(text)
        if buffered_bytes >= n_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def apply_text_kernel(docs: DataFrame, schema: str, kernel: TextKernel) -> DataFrame:
    """Add the columns of ``schema``, computed by ``kernel``, to the documents. Only the text leaves the JVM."""
    configure_arrow_batch_size(docs.sparkSession)
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row for sub_batch in batch_by_bytes(texts) for row in kernel(sub_batch)],
            arrow_type,
        )

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it a second time for a filter on its result.
    return flatten_struct(
        docs, F.arrow_udf(compute, spark_type).asNondeterministic()(sanitize_text())
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    func: Callable[[Iterator[list[dict]]], Iterator[list[tuple]]],
) -> DataFrame:
    """Group by ``keys`` and pass each partition's groups to ``func``, which yields lists of output rows.

    Each group must fit in memory. Unlike ``applyInArrow``, this avoids a Python round trip per group, which is costly
    when there are many small groups.
    """
    configure_arrow_batch_size(df.sparkSession)
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for results in func(
            list(group) for _, group in groupby(rows, itemgetter(*keys))
        ):
            if results:
                yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, spark_type)
