"""Write-once output folders that are published atomically."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.storage.scratch import resolve_hadoop_path, get_shared_folder

log = logging.getLogger(__name__)

# Spark's readers skip names that start with an underscore.
SCHEMA_FILE = "_schema.json"
JOB_FILE = "_job.json"
STAGING_PREFIX = "_draft-"


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop file system with atomic renames. ``folder / "name"`` returns a child path.

    Content is written to a hidden staging path and then renamed, so any path that exists is complete. This makes
    reruns idempotent and lets a restarted job reuse its completed stages.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        return fs.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the published entries."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        if not fs.exists(hadoop_path):
            return []
        names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def publish(self, write_fn: Callable[[Folder], object]) -> None:
        """Call ``write_fn`` on a staging path and rename it to this path. Do nothing if this path already exists."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        if fs.exists(hadoop_path):
            return
        parent = Folder(
            self.spark, fs.makeQualified(hadoop_path).getParent().toString()
        )
        staging = parent / f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        write_fn(staging)
        if not fs.rename(resolve_hadoop_path(self.spark, staging.path)[1], hadoop_path):
            raise OSError(f"Could not move {staging.path} to {self.path}")

    def stage(
        self, build_fn: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the table at this path, building and publishing it first if it does not exist."""
        self.publish(lambda staging: staging.write_table(build_fn(), partition_by))
        return self.read_table()

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish a DataFrame, unless the table exists, and return the stored table."""
        return self.stage(lambda: df, partition_by)

    def write_table(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write Parquet directly to this path, with a schema file that keeps empty tables readable."""
        df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
            self.path
        )
        (self / SCHEMA_FILE).write_json(df.schema.jsonValue())

    def schema(self) -> StructType:
        return StructType.fromJson((self / SCHEMA_FILE).read_json())

    def read_table(self) -> DataFrame:
        return self.spark.read.schema(self.schema()).parquet(self.path)

    def write_json(self, content: dict) -> None:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()

    def read_json(self) -> dict:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def n_bytes(self) -> int:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        return fs.getContentSummary(hadoop_path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, escaped the way Spark's readers report it."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def fingerprint(self) -> dict:
        """Return a fingerprint that identifies this input and changes when any file is added, removed or modified."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        (digest,) = files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return {
            "path": self.uri(),
            "files": fs.getContentSummary(hadoop_path).getFileCount(),
            "digest": digest,
        }


def open_job_folder(
    spark: SparkSession,
    out_dir: str | None,
    job: str,
    inputs: Sequence[str] = (),
    **settings: object,
) -> Folder:
    """Return a job's output folder. Without ``out_dir``, use a new one under the shared checkpoint folder.

    Reruns reuse existing output, so a folder created with different inputs or settings raises ``ValueError``
    instead of returning stale results.
    """
    if out_dir is None:
        folder = (
            Folder(spark, get_shared_folder(spark))
            / "halfstar-output"
            / f"{job}-{uuid.uuid4().hex}"
        )
        log.info("Storing the tables of %s in %s", job, folder.path)
        return folder
    fingerprints = [Folder(spark, path).fingerprint() for path in inputs]
    expected_metadata = json.loads(
        json.dumps(
            {"job": job, "inputs": fingerprints, "settings": settings}, default=str
        )
    )
    folder = Folder(spark, str(out_dir))
    (folder / JOB_FILE).publish(lambda staging: staging.write_json(expected_metadata))
    stored_metadata = (folder / JOB_FILE).read_json()
    if stored_metadata != expected_metadata:
        raise ValueError(
            f"{out_dir} belongs to {stored_metadata}, not to {expected_metadata}; choose a new output folder"
        )
    return folder
