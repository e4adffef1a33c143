"""Read text members of zip archives as numbered lines.

A deflated member is not splittable, so a single task decompresses it. That task only emits blocks of text,
which are repartitioned before being split into lines. This lets many tasks parse one very large archive
in parallel.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.operators.frames import create_small_df
from halfstar.operators.partitions import get_shuffle_partitions
from halfstar.sources.text_files import percent_decode
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import stash

MAX_FILE_SETTING = "spark.sql.sources.binaryFile.maxLength"

BLOCK_BYTES = 1 << 20
BATCH_CHARACTERS = 16 << 20

BLOCK_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("member_name", pa.string()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
        ("reason", pa.string()),
    ]
)

# Exceptions raised by zipfile and its codecs on corrupt, encrypted or unsupported content.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_zip_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the zip files at a path as ``archive_id, file_name, content, too_large``.

    ``file_name`` is relative to the path. A single file in an ``archive_id=<number>`` folder gets that id. Other ids
    are a hash of ``file_name``, so they stay stable as new files arrive. A file over Spark's binary file size limit
    (at most 2 GiB) is flagged ``too_large`` and has null content; extract it and load it as text instead.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.zip", recursiveFileLookup=True)
        .load(path)
    )
    root = urlsplit(Folder(spark, path).uri()).path.rstrip("/")
    relative_path = F.substring(
        F.regexp_replace("uri", "^[^:/]+:(//[^/]*)?", ""), len(root) + 2, 1 << 30
    )
    scanned = files.withColumn("uri", F.col("_metadata.file_path")).withColumn(
        "file_name", percent_decode(relative_path)
    )
    too_large = F.col("length") > int(spark.conf.get(MAX_FILE_SETTING))

    # The scan skips empty files, so use the file listing to get the complete set.
    listing = create_small_df(spark, zip(files.inputFiles()), "uri STRING").select(
        percent_decode(relative_path).alias("file_name")
    )
    skipped = listing.join(
        scanned.select("file_name", "length"), "file_name", "left"
    ).where(F.isnull("length") | too_large)
    skipped = skipped.select(
        "file_name", F.lit(None).cast("binary"), F.isnotnull("length")
    )
    archives = (
        scanned.where(~too_large)
        .selectExpr("file_name", "content", "false AS too_large")
        .union(skipped)
    )
    id_from_path = F.regexp_extract(
        "file_name", "(?:^|/)archive_id=(-?[0-9]+)/[^/]+$", 1
    ).try_cast("long")
    archive_id = F.coalesce(id_from_path, F.xxhash64("file_name")).alias("archive_id")
    if duplicate := listing.groupBy(archive_id).count().where("count > 1").first():
        raise ValueError(
            f"Several zip files under {path} have the id {duplicate.archive_id}"
        )
    return archives.select(archive_id, "*")


@dataclass(frozen=True)
class ExtractedArchives:
    """Text blocks of the requested archive members, decompressed once for reuse."""

    blocks: DataFrame

    def lines(self) -> DataFrame:
        """Return ``archive_id, member_name, line_no, line`` for all readable members, numbering lines from 1."""
        lines = F.posexplode(F.split("text", "\n")).alias("offset", "line")
        return (
            self.blocks.where("reason IS NULL")
            .select("archive_id", "member_name", "first_line_no", lines)
            .selectExpr(
                "archive_id", "member_name", "first_line_no + offset AS line_no", "line"
            )
        )

    def problems(self) -> DataFrame:
        """Return read errors as ``archive_id, member_name, reason``. A null member means the whole archive failed."""
        return self.blocks.where("reason IS NOT NULL").select(
            "archive_id", "member_name", "reason"
        )


def extract_archives(
    archives: DataFrame, members: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> ExtractedArchives:
    """Extract the named UTF-8 members from each ``content``. Corrupt data is reported without failing the job."""
    extract = partial(_extract_batches, members=tuple(members), block_bytes=block_bytes)
    too_large = "too_large" if "too_large" in archives.columns else "false AS too_large"
    contents = archives.selectExpr("archive_id", "content", too_large)
    blocks = contents.mapInArrow(extract, from_arrow_schema(BLOCK_SCHEMA))
    n_partitions = get_shuffle_partitions(archives.sparkSession)
    return ExtractedArchives(
        stash(blocks.repartition(n_partitions, "archive_id", "first_line_no"))
    )


def _extract_batches(
    batches: Iterator[pa.RecordBatch], members: Sequence[str], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, n_chars = [], 0
    for batch in batches:
        for archive_id, content, too_large in zip(*batch.columns):
            blocks = read_archive_blocks(
                io.BytesIO(content.as_py()), members, block_bytes
            )
            for row in [{"reason": "too_large"}] if too_large.as_py() else blocks:
                rows.append({"archive_id": archive_id.as_py(), **row})
                n_chars += len(row.get("text") or row.get("reason", "\n"))
                if n_chars >= BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)
                    rows, n_chars = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)


def read_archive_blocks(
    file: BinaryIO, members: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> Iterator[dict]:
    """Yield ``member_name, first_line_no, text`` for each block of an archive, and a ``reason`` for each read error."""
    if not file.read(1):
        yield {"reason": "no_content"}
        return
    try:
        archive = zipfile.ZipFile(file)
    except DAMAGE:
        yield {"reason": "not_a_zip"}
        return
    with archive:
        for name in members:
            try:
                blocks = _read_verified_blocks(archive, name, block_bytes)
            except KeyError:
                yield {"member_name": name, "reason": "missing_member"}
            except DAMAGE as error:
                yield {
                    "member_name": name,
                    "reason": (
                        "failed_checksum" if "CRC" in str(error) else "damaged_member"
                    ),
                }
            else:
                yield from (
                    {"member_name": name, "first_line_no": line_no, "text": text}
                    for line_no, text in blocks
                )


def _read_verified_blocks(
    archive: zipfile.ZipFile, name: str, block_bytes: int
) -> Iterable[tuple[int, str]]:
    """Return CRC-verified blocks. The CRC is only checked at EOF, so a member too large to buffer is read twice."""
    if archive.getinfo(name).file_size <= BATCH_CHARACTERS:
        return list(_read_text_blocks(archive, name, block_bytes))
    with archive.open(name) as member:
        while member.read(BLOCK_BYTES):
            pass
    return _read_text_blocks(archive, name, block_bytes)


def _read_text_blocks(
    archive: zipfile.ZipFile, name: str, block_bytes: int
) -> Iterator[tuple[int, str]]:
    """Yield ``(first_line_no, text)`` for each block of complete, LF-separated lines."""
    line_no = 1
    with archive.open(name) as member:
        while block := member.read(block_bytes) + member.readline():
            text = (
                block.decode("utf-8", "replace")
                .replace("\r\n", "\n")
                .removesuffix("\n")
            )
            yield line_no, text
            line_no += text.count("\n") + 1
