"""DuckDB reference queries for the state of the stored tables after all incremental loads."""

from halfstar.plans.common_sql import EVENTS_CTE, USABLE_CTE
from halfstar.plans.loading_sql import PARSE_MOVIES_SQL

_VALUE_COLUMNS = (
    "user_id, movie_id, CASE WHEN NOT isnan(rating) THEN rating END AS rating, ts"
)

APPEND_NEW_RATINGS_SQL = f"""
WITH history AS (SELECT 'history' AS origin, rating_id AS source_id, {_VALUE_COLUMNS} FROM ratings),
feed AS (SELECT DISTINCT 'feed' AS origin, event_id AS source_id, {_VALUE_COLUMNS} FROM rating_feed)
SELECT * FROM history
UNION ALL
SELECT * FROM feed f WHERE NOT EXISTS (
    FROM history h
    WHERE h.user_id IS NOT DISTINCT FROM f.user_id AND h.movie_id IS NOT DISTINCT FROM f.movie_id
      AND h.rating IS NOT DISTINCT FROM f.rating AND h.ts IS NOT DISTINCT FROM f.ts)
"""

UPSERT_CURRENT_RATINGS_SQL = f"""
WITH {USABLE_CTE}, {EVENTS_CTE}
SELECT * FROM (
    SELECT user_id, movie_id, rating, ts, 'history' AS origin, rating_id AS source_id FROM usable
    UNION ALL
    SELECT user_id, movie_id, rating, ts, 'feed', event_id FROM feed)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC, origin = 'feed' DESC, source_id DESC) = 1
"""

MERGE_MOVIE_CATALOGUE_SQL = f"""
WITH delivered AS (
    SELECT * FROM ({PARSE_MOVIES_SQL}) WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
SELECT coalesce(d.movie_id, m.movie_id) AS movie_id,
       coalesce(d.title, m.title) AS title, coalesce(d.genres, m.genres) AS genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN d.movie_id IS NULL OR (d.title = m.title AND d.genres = m.genres) THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM delivered d FULL JOIN movies m ON d.movie_id = m.movie_id
"""
