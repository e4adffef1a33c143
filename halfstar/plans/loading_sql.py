"""DuckDB reference queries for the parsing and enrichment jobs."""

from halfstar.plans.common_sql import with_context


def validate_rating_lines_sql(lines_table: str) -> str:
    """Build a query that returns each rating line's ``verdict`` and, if it is ``ok``, the four parsed fields."""
    return rf"""
    WITH cut AS (
        SELECT *, [trim(piece, ' ' || chr(13)) FOR piece IN string_split(replace(line, '::', chr(9)), chr(9))] AS f
        FROM {lines_table}),
    checked AS (
        SELECT *, CASE
            WHEN line IS NULL OR len(f) <> 4 THEN 'bad_fields'
            WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
                  AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
                  AND regexp_full_match(f[4], '[+-]?[0-9]{{1,10}}')) THEN 'bad_number'
            WHEN TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5 THEN 'ok'
            ELSE 'bad_range' END AS verdict
        FROM cut)
    SELECT line_id, file_name,
           CASE WHEN verdict = 'ok' THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
           CASE WHEN verdict = 'ok' THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
           CASE WHEN verdict = 'ok' THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
           CASE WHEN verdict = 'ok' THEN TRY_CAST(f[4] AS BIGINT) END AS ts, verdict
    FROM checked"""


PARSE_RATINGS_SQL = (
    f"SELECT * EXCLUDE (file_name) FROM ({validate_rating_lines_sql('rating_lines')})"
)

PARSE_MOVIES_SQL = r"""
SELECT line_id,
       CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id,
       coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM (SELECT line_id, string_split(regexp_replace(coalesce(line, ''), '\r$', ''), '::') AS f FROM movie_lines)
"""

ENRICH_RATINGS_SQL = f"""
SELECT rating_id, user_id, movie_id, CASE WHEN NOT isnan(rating) THEN rating END AS rating, ts,
       title, genres, rating_year
FROM ({with_context("ratings")})
"""
