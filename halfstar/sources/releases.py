"""Parse zipped releases, each containing a ratings file and a catalogue, into typed tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup
from halfstar.operators.parsing import (
    PADDING,
    parse_movie_lines,
    split_valid_rating_lines,
)
from halfstar.operators.ranking import first_per_group, add_global_rank
from halfstar.sources.archives import ExtractedArchives, extract_archives
from halfstar.sources.tables import RATING_FIELDS

RELEASE_FOLDER = "release"


def get_release_members(folder: str = RELEASE_FOLDER) -> tuple[str, str]:
    """Return the paths of the ratings file and the catalogue inside an archive."""
    return f"{folder}/ratings.dat", f"{folder}/movies.dat"


@dataclass(frozen=True)
class ParsedReleases:
    """Each archive's valid ratings and first entry per movie, plus rejected archives and lines with a ``reason``."""

    ratings: DataFrame
    entries: DataFrame
    rejected_archives: DataFrame
    rejected_lines: DataFrame

    def titled_ratings(self) -> DataFrame:
        """Join the ratings to the title and genres from the same archive's catalogue."""
        return Lookup.build(self.entries, "archive_id", "movie_id").attach(self.ratings)

    def numbered_ratings(self) -> DataFrame:
        """Return the ratings in the history schema, with ``rating_id`` numbered from 1 in archive and line order."""
        ranked = add_global_rank(
            self.ratings, ["archive_id", "line_no"], data_type="BIGINT"
        )
        return ranked.selectExpr("place AS rating_id", *RATING_FIELDS)

    def catalogue(self) -> DataFrame:
        """Deduplicate entries by movie, keeping the one with the highest ``archive_id``."""
        return first_per_group(self.entries, ["movie_id"], [F.desc("archive_id")]).drop(
            "archive_id"
        )


def parse_releases(archives: DataFrame, folder: str = RELEASE_FOLDER) -> ParsedReleases:
    """Parse release archives, rejecting any whose ratings file or catalogue is missing or unreadable."""
    ratings_member, movies_member = members = get_release_members(folder)
    extracted = extract_archives(archives, members)
    failed_archives = Lookup.build(
        extracted.problems().select("archive_id").distinct(), "archive_id"
    )
    lines = ExtractedArchives(failed_archives.unmatched(extracted.blocks)).lines()

    ratings, invalid_ratings = split_valid_rating_lines(
        lines.filter(F.col("member_name") == ratings_member)
    )
    movies = parse_movie_lines(
        lines.filter(F.col("member_name") == movies_member), PADDING
    )
    invalid_movies = movies.filter("movie_id IS NULL").selectExpr(
        *lines.columns, "'bad_id' AS reason"
    )

    keys = ["archive_id", "movie_id"]
    entries = first_per_group(movies.filter("movie_id IS NOT NULL"), keys, ["line_no"])
    return ParsedReleases(
        ratings=ratings.drop("member_name"),
        entries=entries.select(*keys, "title", "genres"),
        rejected_archives=extracted.problems(),
        rejected_lines=invalid_ratings.unionByName(invalid_movies),
    )
