"""DuckDB reference queries for the exploration jobs."""

from halfstar.plans.common_sql import (
    IS_USABLE,
    MOVIE_LABELS_CTE,
    USABLE_CTE,
    floor_power_of_two,
    standard_error,
    with_context,
)

_COUNT_AND_MEAN = "count(*) AS n, avg(rating) AS avg_rating"
_SE = standard_error("rating")
_CONFIDENCE_BAND = f"{_COUNT_AND_MEAN}, {_SE} AS se_rating, avg(rating) - 2 * {_SE} AS band_low, avg(rating) + 2 * {_SE} AS band_high"


def has_min_support(min_count: int, table: str = "usable") -> str:
    """Build a predicate for groups with at least ``min_count`` rows, scaled down for tables under nine million rows."""
    return f"count(*) * 9000000 >= {min_count} * (SELECT least(count(*), 9000000) FROM {table})"


def _numeric_summary(column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, 'numeric' AS kind, count(*) AS n_rows, count(*) - count(v) AS n_missing,
       min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median_value,
       avg(v) AS mean_value, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (SELECT CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END AS v FROM joined)"""


def _text_summary(column: str) -> str:
    return f"""
SELECT '{column}', 'text', count(*), count(*) - count({column}), NULL, NULL, NULL, NULL, NULL, NULL FROM joined"""


TABLE_SUMMARY_SQL = f"WITH joined AS ({with_context('ratings')})" + " UNION ALL ".join(
    [
        *map(_numeric_summary, ("user_id", "movie_id", "rating", "ts")),
        *map(_text_summary, ("title", "genres")),
    ]
)

RATINGS_QUALITY_AUDIT_SQL = f"""
SELECT 'rows' AS check_name, count(*) AS n FROM ratings
UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'missing_rating', count(*) FROM ratings WHERE rating IS NULL OR isnan(rating)
UNION ALL SELECT 'out_of_range', count(*) FROM ratings WHERE NOT isnan(rating) AND (rating < 0.5 OR rating > 5)
UNION ALL SELECT 'off_step', count(*) FROM ratings WHERE rating BETWEEN 0.5 AND 5 AND rating % 0.5 <> 0
UNION ALL SELECT 'unlisted_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) FROM ratings
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
          WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
UNION ALL SELECT 'usable', count(*) FROM ratings WHERE {IS_USABLE}
"""

RATING_HISTOGRAM_SQL = f"""
WITH {USABLE_CTE}
SELECT rating,
       CASE WHEN rating = floor(rating) THEN rating::INTEGER::VARCHAR ELSE rating::VARCHAR END AS rating_label,
       row_number() OVER (ORDER BY rating)::INTEGER AS place, count(*) AS n
FROM usable GROUP BY rating
"""

MOVIE_PROFILE_SQL = f"""
WITH {USABLE_CTE}
SELECT movie_id, title, {_COUNT_AND_MEAN}, row_number() OVER (ORDER BY count(*) DESC, movie_id)::INTEGER AS place
FROM usable GROUP BY movie_id, title HAVING {has_min_support(25_000)}
"""

USER_PROFILE_SQL = f"""
WITH {USABLE_CTE}
SELECT user_id, {_CONFIDENCE_BAND}, row_number() OVER (ORDER BY count(*) DESC, user_id)::INTEGER AS place
FROM usable GROUP BY user_id HAVING {has_min_support(3_000)}
"""

GENRE_PROFILE_SQL = f"""
WITH {USABLE_CTE}
SELECT row_number() OVER (ORDER BY round(avg(rating), 9) DESC, genres NULLS LAST)::INTEGER AS place,
       genres, {_CONFIDENCE_BAND}
FROM usable GROUP BY genres HAVING {has_min_support(100_000)}
"""

YEAR_PROFILE_SQL = f"""
WITH {USABLE_CTE}
SELECT rating_year, {_COUNT_AND_MEAN}, avg((rating IN (0.5, 1.5, 2.5, 3.5, 4.5))::INTEGER) AS half_star_share
FROM usable GROUP BY rating_year
"""

GENRE_LABEL_PROFILE_SQL = f"""
WITH {USABLE_CTE}, {MOVIE_LABELS_CTE}
SELECT genre_label, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users, {_CONFIDENCE_BAND}
FROM usable JOIN movie_labels USING (movie_id) GROUP BY genre_label
"""

RELEASE_YEAR_PROFILE_SQL = rf"""
WITH {USABLE_CTE}
SELECT release_year, count(DISTINCT movie_id) AS n_movies, {_COUNT_AND_MEAN},
       count(*) FILTER (WHERE rating_year < release_year) AS n_early,
       avg(rating_year - release_year) FILTER (WHERE rating_year >= release_year) AS avg_age
FROM (SELECT *, TRY_CAST(regexp_extract(title, '\(([0-9]{{4}})\) *$', 1) AS INTEGER) AS release_year FROM usable)
GROUP BY release_year
"""

_TOTALS = "count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating FROM usable"

GENRE_YEAR_TOTALS_SQL = f"""
WITH {USABLE_CTE}
SELECT 'genres_year' AS scope, genres, rating_year, {_TOTALS} GROUP BY genres, rating_year
UNION ALL SELECT 'genres', genres, NULL, {_TOTALS} GROUP BY genres
UNION ALL SELECT 'year', NULL, rating_year, {_TOTALS} GROUP BY rating_year
UNION ALL SELECT 'all', NULL, NULL, {_TOTALS} HAVING count(*) > 0
"""

ACTIVITY_DISTRIBUTION_SQL = f"""
WITH {USABLE_CTE},
sided AS (
    SELECT 'user' AS side, user_id AS member_id, rating FROM usable
    UNION ALL SELECT 'movie', movie_id, rating FROM usable)
SELECT side, {floor_power_of_two("support")} AS bucket, count(DISTINCT member_id) AS n_members, count(*) AS n,
       count(*) / (SELECT count(*) FROM usable) AS rating_share, avg(rating) AS avg_rating
FROM (SELECT *, count(*) OVER (PARTITION BY side, member_id) AS support FROM sided) GROUP BY 1, 2
"""
