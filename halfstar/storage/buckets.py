"""Hash-bucketed Parquet tables that avoid a shuffle in joins and aggregations on the bucket keys."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.storage.folder import SCHEMA_FILE, Folder
from halfstar.storage.scratch import new_scratch_path

LAYOUT_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table that any session can register.

    Spark only reads bucketing metadata from a catalog, so the bucket spec is stored alongside the data.
    """

    folder: Folder

    def save(
        self,
        df: DataFrame,
        keys: Sequence[str],
        n_buckets: int,
        is_prepartitioned: bool = False,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Publish a DataFrame as one sorted file per bucket, unless the table exists, and return the stored table.

        Set ``is_prepartitioned`` to skip the shuffle when each bucket's rows are already in a single partition.
        ``options`` are passed to the writer.
        """

        def write(staging: Folder) -> None:
            name = _temp_table_name()
            partitioned_df = (
                df if is_prepartitioned else df.repartition(n_buckets, *keys)
            )
            writer = (
                partitioned_df.write.format("parquet")
                .options(**(options or {}))
                .option("path", staging.qualified())
            )
            writer.bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(name)
            self._forget(name)
            (staging / SCHEMA_FILE).write_json(df.schema.toNullable().jsonValue())
            (staging / LAYOUT_FILE).write_json(
                {"keys": list(keys), "n_buckets": n_buckets}
            )

        self.folder.publish(write)
        return self.read()

    def register(self, name: str) -> DataFrame:
        """Register this as an external table. Raise ``ValueError`` if the name already refers to another location."""
        spark = self.folder.spark
        layout = (self.folder / LAYOUT_FILE).read_json()
        keys = ", ".join(layout["keys"])
        location = self.folder.qualified().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.folder.schema().toDDL()}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout['n_buckets']} BUCKETS LOCATION '{location}'",
            {"name": name},
        )
        table_info = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
        ).collect()
        if ("Location", self.folder.qualified()) not in {row[:2] for row in table_info}:
            raise ValueError(
                f"{name} is taken by a table that is not in {self.folder.path}"
            )
        return spark.table(name)

    def read(self) -> DataFrame:
        """Read the table with its bucketing metadata, without leaving a catalog entry behind."""
        name = _temp_table_name()
        df = self.register(name)
        self._forget(name)
        return df

    def _forget(self, name: str) -> None:
        """Drop the catalog entry. The table is external, so its files and any DataFrames on them are unaffected."""
        self.folder.spark.sql(f"DROP TABLE {name}")


def checkpoint_bucketed(
    df: DataFrame,
    keys: Sequence[str],
    n_buckets: int,
    is_prepartitioned: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Truncate lineage by writing a bucketed scratch table. Use for data joined repeatedly on the same keys."""
    spark = df.sparkSession
    return BucketedTable(Folder(spark, new_scratch_path(spark))).save(
        df, keys, n_buckets, is_prepartitioned, options
    )


def find_distinct_bucket_keys(spark: SparkSession, n_buckets: int) -> list[int]:
    """Return INT keys that hash to distinct buckets. With arbitrary keys, a few large groups would often collide."""
    candidates_df = spark.range(32 * n_buckets).selectExpr(
        "id", f"pmod(hash(INT(id)), {n_buckets}) AS bucket"
    )
    return sorted(key for _, key in candidates_df.groupBy("bucket").min("id").collect())


def _temp_table_name() -> str:
    return f"halfstar_{uuid.uuid4().hex}"
