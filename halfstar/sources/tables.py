"""Schemas and readers for the input Parquet tables, each a file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import is_valid_rating_row, utc_year
from halfstar.storage.folder import Folder, open_job_folder

SCHEMAS = {
    "ratings": "rating_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "rating_feed": (
        "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, "
        "received_at TIMESTAMP_NTZ"
    ),
    "score_requests": "request_id BIGINT, user_id BIGINT, movie_id BIGINT, ts BIGINT",
    "rating_lines": "line_id BIGINT, file_name STRING, line STRING",
    "movie_lines": "line_id BIGINT, file_name STRING, line STRING",
    "rating_archives": "archive_id BIGINT, file_name STRING, content BINARY",
}

RATING_FIELDS = ("user_id", "movie_id", "rating", "ts")


def filter_usable_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to rows that are valid for training and add ``rating_year``. Duplicates are kept."""
    return ratings.filter(is_valid_rating_row()).withColumn("rating_year", utc_year())


@dataclass(frozen=True)
class Tables:
    """The input tables under ``data_dir``, with an optional ``splits_dir`` of rating splits from an earlier job."""

    spark: SparkSession
    data_dir: str
    splits_dir: str | None = None

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a raw table, including invalid rows."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        return reader.parquet(self.path(f"{{{table}}}"))

    def ratings(self) -> DataFrame:
        """Return the valid rows of the rating history."""
        return filter_usable_ratings(self.read("ratings"))

    def movies(self) -> DataFrame:
        return self.read("movies")

    def events(self) -> DataFrame:
        """Return the valid feed events, deduplicating redeliveries."""
        return filter_usable_ratings(self.read("rating_feed").distinct())

    def requests(self) -> DataFrame:
        """Return the prediction requests, deduplicating retries."""
        return self.read("score_requests").distinct()

    def output(
        self, out_dir: str | None, job: str, *input_tables: str, **settings: object
    ) -> Folder:
        """Open a job's output folder. Its results are valid only while ``input_tables`` are unchanged."""
        paths = [
            (
                self.splits_dir
                if self.splits_dir and table == "ratings"
                else self.path(table)
            )
            for table in input_tables
        ]
        return open_job_folder(self.spark, out_dir, job, paths, **settings)
