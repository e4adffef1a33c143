"""Jobs that incrementally load incoming data into stored tables.

Each job initializes its table from the input on the first run and updates the stored table on later runs with
the same ``out_dir``. The jobs are idempotent: reprocessing the same data writes nothing, so reruns are safe.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating_row
from halfstar.operators.frames import collect_aggregates
from halfstar.operators.merges import changed_rows, rows_not_in
from halfstar.operators.parsing import parse_movie_lines, strip_trailing_cr
from halfstar.operators.ranking import first_per_group
from halfstar.sources.tables import RATING_FIELDS, Tables
from halfstar.storage.batches import AppendTable, MergeOnReadTable
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import checkpoint


def append_new_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append deduplicated feed events to a stored copy of the history, skipping those that match a history row.

    Rows are compared on all four rating fields with null-safe equality. NaN ratings are treated as null.
    """
    tables = Tables(spark, data_dir)
    table = AppendTable(
        tables.output(out_dir, "append_new_ratings", "ratings") / "ratings"
    )
    rating_or_null = F.expr("nanvl(rating, NULL)")
    history = table.append(
        _normalize_history(tables.read("ratings")).withColumn("rating", rating_or_null),
        batch=0,
    )

    events = (
        _normalize_feed(tables.read("rating_feed"))
        .withColumn("rating", rating_or_null)
        .distinct()
    )
    if feed_batches := table.batches()[1:]:
        events = events.join(table.read_batches(feed_batches), "source_id", "left_anti")
    new_events = checkpoint(rows_not_in(events, history, RATING_FIELDS))
    if not new_events.isEmpty():
        table.append(new_events)
    return table.read()


def upsert_current_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Maintain the latest rating per user and movie, upserting the feed in batches of consecutive events.

    Only events that insert or supersede a stored rating are written, so a run with no changes writes nothing.
    """
    tables = Tables(spark, data_dir)
    table = current_ratings_table(
        tables.output(out_dir, "upsert_current_ratings", "ratings")
    )
    table.upsert(
        first_per_group(
            _normalize_history(tables.ratings()), table.keys, table.precedence
        ),
        batch=0,
    )
    updates = table.improvements(
        _normalize_feed(tables.read("rating_feed").filter(is_valid_rating_row()))
    )
    for events in _split_event_ranges(updates, n_batches):
        table.upsert(events)
    return table.read().select(*RATING_FIELDS, "origin", "source_id")


def current_ratings_table(out: Folder) -> MergeOnReadTable:
    """Return the ``current_ratings`` table. The latest rating wins; ties prefer the feed, then the higher id.

    This is a total ordering, so reordering or replaying batches does not change the result.
    """
    precedence = [F.desc("ts"), F.expr("origin = 'feed'").desc(), F.desc("source_id")]
    return MergeOnReadTable(
        out / "current_ratings", ["user_id", "movie_id"], precedence
    )


def merge_movie_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming catalogue lines into the stored catalogue, using the last line for each movie.

    ``change_kind`` indicates how each stored movie differs from the ``movies`` table. Lines without a valid id
    are written to ``rejected_lines``.
    """
    tables = Tables(spark, data_dir)
    out = tables.output(out_dir, "merge_movie_catalogue", "movies")
    movies = tables.movies()
    table = MergeOnReadTable(out / "catalogue", ["movie_id"])
    table.upsert(movies, batch=0)

    lines = checkpoint(parse_movie_lines(strip_trailing_cr(tables.read("movie_lines"))))
    rejected = lines.filter("movie_id IS NULL").select("line_id", "file_name", "line")
    rejects_table = AppendTable(out / "rejected_lines")
    if not rejects_table.batches():
        rejects_table.append(rejected)
    elif not (
        new_rejects := rejected.join(rejects_table.read(), "line_id", "left_anti")
    ).isEmpty():
        rejects_table.append(new_rejects)

    latest_entries = first_per_group(
        lines.filter("movie_id IS NOT NULL"), ["movie_id"], [F.desc("line_id")]
    )
    changes = checkpoint(
        changed_rows(latest_entries.select(movies.columns), table.read(), "movie_id")
    )
    if not changes.isEmpty():
        table.upsert(changes.drop("change_kind"))

    catalogue = table.read()
    change_kinds = changed_rows(catalogue, movies, "movie_id").select(
        "movie_id", "change_kind"
    )
    return catalogue.join(change_kinds, "movie_id", "left").fillna(
        {"change_kind": "unchanged"}
    )


def _normalize_history(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr(
        "'history' AS origin", "rating_id AS source_id", *RATING_FIELDS
    )


def _normalize_feed(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "'feed' AS origin", "event_id AS source_id", *RATING_FIELDS
    )


def _split_event_ranges(events: DataFrame, n_ranges: int) -> Iterator[DataFrame]:
    """Split events into equal-width ``source_id`` ranges, skipping empty ranges."""
    min_id, max_id = collect_aggregates(events, ["min(source_id)", "max(source_id)"])
    if min_id is None:
        return
    width = (max_id - min_id) // n_ranges + 1
    for start in range(min_id, max_id + 1, width):
        batch = events.filter(
            F.col("source_id").between(start, min(start + width - 1, max_id))
        )
        if not batch.isEmpty():
            yield batch
