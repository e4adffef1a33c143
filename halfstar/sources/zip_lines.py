"""Spark batch and streaming data source that reads lines from text members of zip archives.

Unlike Spark's binary file reader, it seeks directly to the requested members. Archives can therefore be any size,
other members are never fetched, and members of one archive are decompressed by separate tasks. Files are opened
through PyArrow, which must have access to their file system.

``spark.dataSource.register(ZipLinesDataSource)`` registers the ``zip_lines`` format. Its options are ``path`` (a URI),
``members`` (a JSON list), ``partition_bytes``, ``ledger`` (streaming only) and ``push_filters`` (batch only). Spark 4.1
reuses filters pushed into a Python source for all later queries on the same DataFrame, so only set ``push_filters``
when every query has the same filters, as :func:`read_zip_lines` ensures.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources.archives import read_archive_blocks
from halfstar.storage.folder import Folder

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

# Without this, a Python source gets one micro-batch per run, which after an interruption is just the replayed batch.
AVAILABLE_NOW_SETTING = "spark.sql.streaming.triggerAvailableNowWrapper.enabled"

# Each task reads one member from archives totaling about this many bytes, including a fixed open cost per file.
PARTITION_BYTES = 32 << 20
OPEN_COST_BYTES = 256 << 10

SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("member_name", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
        ("reason", pa.string()),
    ]
)

FILTER_PREDICATES = {
    EqualTo: str.__eq__,
    In: lambda name, names: name in names,
    StringStartsWith: str.startswith,
}


def read_zip_lines(
    spark: SparkSession, path: str, members: Sequence[str], where: str = "true"
) -> DataFrame:
    """Read the given members of the zip files under ``path`` as ``file_name, member_name, line_no, line, reason``.

    An unreadable member yields one row with a ``reason`` and a null line. Predicates on ``file_name`` and
    ``member_name`` in the SQL condition ``where`` are pushed down to prune what is opened. To allow this, filter
    pushdown for Python sources is enabled on the session.
    """
    spark.conf.set(PUSHDOWN_SETTING, "true")
    lines_df = spark.read.load(
        **_build_options(spark, path, members), push_filters=True
    ).where(where)
    # Spark does not push filters past a nondeterministic one, so this keeps later filters from reaching the source.
    return lines_df.where("spark_partition_id() >= 0")


def stream_zip_lines(
    spark: SparkSession, path: str, members: Sequence[str], ledger: str
) -> DataFrame:
    """Stream existing and new zip files with the schema of :func:`read_zip_lines`. Files must appear atomically.

    The ``ledger`` folder is a log of discovered files. A file is new if its name is not logged there, regardless of
    its modification time. Keep that folder with the checkpoint.
    """
    spark.conf.set(AVAILABLE_NOW_SETTING, "true")
    return spark.readStream.load(
        **_build_options(spark, path, members), ledger=_to_uri(spark, ledger)
    )


def _build_options(
    spark: SparkSession, path: str, members: Sequence[str]
) -> dict[str, str]:
    spark.dataSource.register(ZipLinesDataSource)
    return {
        "format": ZipLinesDataSource.name(),
        "path": _to_uri(spark, path),
        "members": json.dumps(list(members)),
    }


def _to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI, also percent-encoding non-ASCII characters as PyArrow requires."""
    return quote(Folder(spark, path).uri(), safe=punctuation)


class ZipLinesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return ZipBatchReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return ZipStreamReader(self.options)


class FetchError(Exception):
    """A file system read failed. This does not imply a corrupt archive, so the task must fail and be retried."""


class FetchedFile:
    """File wrapper that raises read failures as :class:`FetchError` to distinguish them from corrupt data errors."""

    def __init__(self, file: pa.NativeFile):
        self._read = file.read
        self.seek = file.seek
        self.seekable = file.seekable
        self.tell = file.tell

    def read(self, n_bytes: int | None = None) -> bytes:
        try:
            return self._read(n_bytes)
        except OSError as error:
            raise FetchError(str(error)) from error


class BaseZipReader:
    """File listing, partition planning and reading logic shared by the batch and streaming readers."""

    def __init__(self, options: Mapping[str, str]):
        self.options = dict(options)
        self.members = json.loads(options["members"])

    def listing(self) -> list[tuple[str, int]]:
        """Return the relative path and size of each zip file, skipping hidden paths as Spark does."""
        fs, root = FileSystem.from_uri(self.options["path"])
        entries = fs.get_file_info(FileSelector(root, recursive=True))
        files = (
            (entry.path[len(root) :].lstrip("/"), entry.size)
            for entry in entries
            if entry.is_file
        )
        visible = (
            file
            for file in files
            if not any(part.startswith(("_", ".")) for part in file[0].split("/"))
        )
        return sorted(file for file in visible if file[0].endswith(".zip"))

    def dealt_out(
        self, files: Iterable[tuple[str, int]], members: Sequence[str]
    ) -> list[InputPartition]:
        groups, remaining_bytes = [], 0
        for name, size in files:
            if not groups or remaining_bytes < size:
                groups.append([])
                remaining_bytes = int(
                    self.options.get("partition_bytes", PARTITION_BYTES)
                )
            groups[-1].append(name)
            remaining_bytes -= size + OPEN_COST_BYTES
        return [
            InputPartition((names, member)) for names in groups for member in members
        ] or [InputPartition(([], ""))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        (names, member), (fs, root) = partition.value, FileSystem.from_uri(
            self.options["path"]
        )
        for name in names:
            with fs.open_input_file(f"{root}/{name}") as file:
                yield from (
                    _to_record_batch(name, member, block)
                    for block in read_archive_blocks(FetchedFile(file), [member])
                )


class ZipBatchReader(BaseZipReader, DataSourceReader):
    pushed: Sequence[Filter] = ()

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Push down supported filters on ``file_name`` and ``member_name``, and return the rest for Spark to apply."""
        if self.options.get("push_filters") == "true":
            supported = [f for f in filters if type(f) in FILTER_PREDICATES]
            self.pushed = [
                f
                for f in supported
                if f.attribute in (("file_name",), ("member_name",))
            ]
        return [f for f in filters if f not in self.pushed]

    def partitions(self) -> list[InputPartition]:
        def matches_filters(column: str, name: str) -> bool:
            return all(
                FILTER_PREDICATES[type(f)](name, f.value)
                for f in self.pushed
                if f.attribute == (column,)
            )

        files = (
            file for file in self.listing() if matches_filters("file_name", file[0])
        )
        return self.dealt_out(
            files,
            [
                member
                for member in self.members
                if matches_filters("member_name", member)
            ],
        )


class ZipStreamReader(BaseZipReader, DataSourceStreamReader):
    """Streaming reader that tracks discovered files in a metadata log in the ``ledger`` folder.

    Each listing that finds new files adds a numbered log entry ("page"), and the offset is the number of entries.
    Entries are immutable, so a batch replayed after a restart reads the same files.
    """

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        seen_names = {name for page in self._pages for name, _ in page}
        if new_files := [file for file in self.listing() if file[0] not in seen_names]:
            fs, ledger_dir = FileSystem.from_uri(self.options["ledger"])
            staging_path = f"{ledger_dir}/_draft-{uuid.uuid4().hex}"
            fs.create_dir(ledger_dir)
            with fs.open_output_stream(staging_path) as file:
                file.write(json.dumps(new_files).encode())
            fs.move(staging_path, f"{ledger_dir}/{len(self._pages)}.json")
            self._pages.append(new_files)
        return {"pages": len(self._pages)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        files = (
            file
            for index in range(start["pages"], end["pages"])
            for file in self._page(index)
        )
        return self.dealt_out(files, self.members)

    @cached_property
    def _pages(self) -> list[list]:
        fs, ledger_dir = FileSystem.from_uri(self.options["ledger"])
        entries = fs.get_file_info(FileSelector(ledger_dir, allow_not_found=True))
        return list(
            map(self._page, range(sum(entry.extension == "json" for entry in entries)))
        )

    def _page(self, index: int) -> list:
        fs, ledger_dir = FileSystem.from_uri(self.options["ledger"])
        with fs.open_input_stream(f"{ledger_dir}/{index}.json") as file:
            return json.load(file)


def _to_record_batch(file_name: str, member: str, block: dict) -> pa.RecordBatch:
    if "reason" in block:
        return pa.RecordBatch.from_pylist(
            [{**block, "file_name": file_name, "member_name": member}], SCHEMA
        )
    lines = block["text"].split("\n")
    name_columns = (pa.repeat(name, len(lines)) for name in (file_name, member))
    line_numbers = np.arange(len(lines)) + block["first_line_no"]
    return pa.record_batch(
        [*name_columns, line_numbers, lines, pa.nulls(len(lines), pa.string())],
        schema=SCHEMA,
    )
