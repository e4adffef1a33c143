"""Read folders of headerless text files as ``file_name, line``.

Each input is a single file or, for large files written by Spark, a ``file_name=<name>`` folder of part files.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup

SCHEMA = "value STRING"
BYTE_ORDER_MARK = "\ufeff"
COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"

# Split on line feeds only. By default a stray carriage return would split a line in two.
READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files currently in a folder. Large files are split across tasks."""
    return to_verbatim_lines(
        _add_file_metadata(
            spark.read.schema(SCHEMA)
            .options(**READ_OPTIONS)
            .format("text")
            .load(folder)
        )
    )


def stream_text(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream text files as they arrive in a folder. Apply :func:`to_verbatim_lines` to each micro-batch."""
    reader = spark.readStream.schema(SCHEMA).options(
        **READ_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _add_file_metadata(reader.format("text").load(folder))


def to_verbatim_lines(text_df: DataFrame) -> DataFrame:
    """Return ``file_name, line`` for complete files, restoring the byte-order mark (BOM) Spark strips from a first line.

    A line must read the same at any position. An uncompressed file had a BOM if its lines total less than its size.
    """
    first_line = F.min_by(
        "line", F.when(F.col("split_start") == 0, F.col("position"))
    ).alias("line")
    missing_bytes = F.expr("max(file_size) - sum(octet_length(line) + 1) AS n_missing")
    files = (
        text_df.withColumn("position", F.monotonically_increasing_id())
        .groupBy("uri")
        .agg(first_line, missing_bytes)
    )
    bom_lines = Lookup.build(
        files.filter(
            (F.col("n_missing") > 0) & ~F.col("uri").rlike(COMPRESSED_FILE_PATTERN)
        ),
        "uri",
        "line",
    )
    lines = text_df.select("uri", "line")
    if bom_lines.n_rows:
        is_first = F.row_number().over(Window.partitionBy("uri").orderBy("line")) == 1
        restored_line = F.concat(
            F.when(is_first, BYTE_ORDER_MARK).otherwise(""), "line"
        )
        lines = bom_lines.unmatched(lines).union(
            bom_lines.matched(lines).select("uri", restored_line)
        )

    path = percent_decode(F.col("uri"))
    partition_value = F.nullif(
        percent_decode(F.regexp_extract(path, "/file_name=([^/]+)/[^/]+$", 1)),
        F.lit(""),
    )
    return lines.select(
        F.coalesce(partition_value, F.substring_index(path, "/", -1)).alias(
            "file_name"
        ),
        "line",
    )


def percent_decode(path: Column) -> Column:
    """Decode a percent-encoded path. Unlike in form encoding, ``+`` is a literal and does not represent a space."""
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _add_file_metadata(text_df: DataFrame) -> DataFrame:
    metadata_cols = (
        "_metadata.file_path AS uri",
        "_metadata.file_size",
        "_metadata.file_block_start AS split_start",
    )
    return text_df.selectExpr(*metadata_cols, "value AS line")
