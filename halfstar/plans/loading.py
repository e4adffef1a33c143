"""Jobs that ingest raw archives and text files into typed tables."""

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import utc_year
from halfstar.operators.catalogue import catalogue
from halfstar.operators.parsing import (
    parse_movie_lines,
    parse_rating_lines,
    split_valid_rating_lines,
    strip_trailing_cr,
)
from halfstar.sources.archives import read_zip_files, extract_archives
from halfstar.sources.releases import (
    RELEASE_FOLDER,
    ParsedReleases,
    parse_releases,
    get_release_members,
)
from halfstar.sources.tables import RATING_FIELDS, Tables
from halfstar.sources.text_files import read_lines
from halfstar.sources.zip_lines import read_zip_lines
from halfstar.storage.folder import Folder, open_job_folder

log = logging.getLogger(__name__)


def read_archive_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_folder: str = RELEASE_FOLDER,
) -> DataFrame:
    """Return the numbered lines of the ratings and catalogue files in every archive.

    A corrupt member does not affect the other members. Read failures are written to ``problems``.
    """
    tables = Tables(spark, data_dir)
    out = tables.output(
        out_dir, "read_archive_lines", "rating_archives", release_folder=release_folder
    )
    extracted = extract_archives(
        tables.read("rating_archives"), get_release_members(release_folder)
    )
    if n_problems := (out / "problems").save(extracted.problems()).count():
        log.warning(
            "%d archives or members are unreadable; see %s",
            n_problems,
            (out / "problems").path,
        )
    return extracted.lines()


def zip_release_source(
    spark: SparkSession,
    data_dir: str,
    release_folder: str = RELEASE_FOLDER,
    where: str = "true",
) -> DataFrame:
    """Return the numbered lines of the releases in a folder of zip files, with a ``reason`` for each unreadable one.

    Files can be of any size. ``where`` filters on ``file_name`` or ``member_name`` are pushed down, so excluded
    files are never opened.
    """
    return read_zip_lines(spark, data_dir, get_release_members(release_folder), where)


def load_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_folder: str = RELEASE_FOLDER,
) -> DataFrame:
    """Write the valid ratings from all valid archives, enriched with movie title and genres."""
    tables = Tables(spark, data_dir)
    out = tables.output(
        out_dir, "load_archives", "rating_archives", release_folder=release_folder
    )
    return store_releases(tables.read("rating_archives"), out, release_folder)


def store_releases(
    archives: DataFrame, out: Folder, release_folder: str = RELEASE_FOLDER
) -> DataFrame:
    """Write ``rejected_archives``, ``rejected_lines`` and ``ratings``, and return ``ratings``."""
    get_releases = _store_rejects(archives, out, release_folder)
    return (out / "ratings").stage(lambda: get_releases().titled_ratings())


def archives_to_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_folder: str = RELEASE_FOLDER,
) -> DataFrame:
    """Convert the zip files in ``data_dir`` into an input folder for the analysis jobs.

    Writes ``ratings.parquet`` and ``movies.parquet`` alongside the reject tables. Returns every rating with its
    title and genres, plus every unrated movie.
    """
    out = open_job_folder(
        spark, out_dir, "archives_to_tables", [data_dir], release_folder=release_folder
    )
    get_releases = _store_rejects(read_zip_files(spark, data_dir), out, release_folder)
    ratings = (out / "ratings.parquet").stage(lambda: get_releases().numbered_ratings())
    movies = (out / "movies.parquet").stage(lambda: get_releases().catalogue())
    unrated_movies = movies.join(
        ratings.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    return (
        catalogue(movies)
        .attach(ratings)
        .unionByName(unrated_movies, allowMissingColumns=True)
    )


def _store_rejects(
    archives: DataFrame, out: Folder, release_folder: str
) -> Callable[[], ParsedReleases]:
    """Write the reject tables and return a cached loader that parses the archives only if a table needs them."""
    get_releases = cache(lambda: parse_releases(archives, release_folder))
    (out / "rejected_archives").stage(lambda: get_releases().rejected_archives)
    (out / "rejected_lines").stage(lambda: get_releases().rejected_lines)
    return get_releases


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw rating line, returning its ``verdict`` and, for valid lines, the four typed fields."""
    return parse_rating_lines(Tables(spark, data_dir).read("rating_lines")).drop(
        "file_name", "line"
    )


def parse_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw catalogue line into id, title and genres without dropping any text."""
    lines = strip_trailing_cr(Tables(spark, data_dir).read("movie_lines"))
    return parse_movie_lines(lines).drop("file_name", "line")


def load_rating_files(
    spark: SparkSession, data_dir: str, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of rating text files into a table partitioned by year, and return per-year statistics.

    Valid lines go to ``ratings`` with title and genres. All others go to ``rejected_lines`` with their source file.
    """
    tables = Tables(spark, data_dir)
    out = open_job_folder(
        spark, out_dir, "load_rating_files", [files_dir, tables.path("movies")]
    )
    valid_df, rejected_df = split_valid_rating_lines(read_lines(spark, files_dir))
    (out / "rejected_lines").save(rejected_df)

    movie_lookup = catalogue(tables.movies(), "title", "genres").select(
        "title", "genres", "true AS listed"
    )
    enriched_df = (
        movie_lookup.attach(valid_df)
        .fillna({"listed": False})
        .withColumn("rating_year", utc_year())
    )
    # Rebalance to get evenly sized files and to spread a skewed year across multiple tasks.
    stored_df = (out / "ratings").save(
        enriched_df.hint("rebalance", "rating_year"), partition_by=["rating_year"]
    )
    return stored_df.groupBy("rating_year").agg(
        F.expr("count(*) AS n"),
        F.expr("count(DISTINCT user_id) AS n_users"),
        F.expr("count_if(NOT listed) AS n_unlisted"),
        F.expr("avg(rating) AS avg_rating"),
    )


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title, genres and the UTC year to every rating, including invalid ones. NaN ratings become null."""
    tables = Tables(spark, data_dir)
    ratings = tables.read("ratings").withColumn("rating", F.expr("nanvl(rating, NULL)"))
    enriched_df = catalogue(tables.movies()).attach(ratings)
    return enriched_df.select(
        "rating_id", *RATING_FIELDS, "title", "genres", utc_year().alias("rating_year")
    )
