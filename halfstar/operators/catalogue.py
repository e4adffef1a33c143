"""Join ratings to the movie catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalogue import genre_labels
from halfstar.operators.lookup import Lookup


def catalogue(movies: DataFrame, *columns: str) -> Lookup:
    """Return a lookup of the given catalogue columns (title and genres by default), keyed by ``movie_id``."""
    return Lookup.of(
        movies.select("movie_id", *(columns or ("title", "genres"))), "movie_id"
    )


def explode_genres(
    df: DataFrame, movies: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Explode each row into one row per ``genre_label`` of its movie. Genres are parsed per movie, not per row."""
    genre_lookup = Lookup.build(
        movies.select("movie_id", genre_labels().alias("labels")), "movie_id"
    )
    return genre_lookup.matched(df, skewed_like).select(
        *df.columns, F.explode("labels").alias("genre_label")
    )
