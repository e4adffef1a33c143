"""Column expressions for ratings, timestamps and predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.defaults import MAX_RATING, MIN_RATING, RATING_BOUNDS
from halfstar.functions.numbers import double_sql

SECONDS_PER_DAY = 86_400


def is_in_rating_range(rating: str = "rating") -> Column:
    """Check whether a rating is within the rating scale. NaN is out of range."""
    return F.expr(
        f"{rating} BETWEEN {double_sql(MIN_RATING)} AND {double_sql(MAX_RATING)}"
    )


def is_valid_rating_row() -> Column:
    """Check whether a row is valid for training: no required field is null and the rating is in range."""
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in ("user_id", "movie_id", "rating", "ts")
    )
    return F.expr(not_null_sql) & is_in_rating_range()


def epoch_day(ts: str = "ts") -> Column:
    """Convert epoch seconds to whole days since 1970-01-01."""
    return F.expr(f"CAST(floor(({ts}) / {SECONDS_PER_DAY}) AS INT)")


def utc_date(ts: str = "ts") -> Column:
    """Convert epoch seconds to a UTC date. Using epoch days makes this independent of the session time zone."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_year(ts: str = "ts") -> Column:
    """Extract the UTC calendar year from epoch seconds."""
    return F.year(utc_date(ts))


def clamp_sql(prediction: str, bounds: tuple[float, float] = RATING_BOUNDS) -> str:
    """Return SQL that clamps a prediction to ``bounds``. Preserves nulls, which ``greatest`` would turn into a bound."""
    low, high = map(double_sql, bounds)
    return f"IF(({prediction}) IS NULL, NULL, least(greatest({prediction}, {low}), {high}))"


def clamp(prediction: str) -> Column:
    """Return :func:`clamp_sql` as a Column."""
    return F.expr(clamp_sql(prediction))


def rating_label(rating: str = "rating") -> Column:
    """Format a rating as a category label without a trailing ``.0``: ``0.5``, ``4``, ``3.25``."""
    return F.regexp_replace(F.expr(f"CAST({rating} AS STRING)"), r"\.0$", "")
