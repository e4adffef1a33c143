"""DuckDB reference queries for the serving jobs."""

from halfstar.plans.common_sql import (
    EVENTS_CTE,
    FOUR_EFFECTS,
    IS_USABLE,
    MOVIE_LABELS_CTE,
    REQUESTS_CTE,
    USABLE_CTE,
    snap_to_zero,
    fit,
    score,
    standard_error,
)

SCORE_REQUESTED_PAIRS_SQL = f"""
WITH {USABLE_CTE}, {REQUESTS_CTE}, {fit("usable")}
SELECT request_id, prediction, list_count([b_movie, b_user, b_genres, b_year])::INTEGER AS n_effects
FROM ({score("requests", optional=FOUR_EFFECTS)})
"""

_CANDIDATES_CTE = """candidates AS (
    SELECT movie_id, genres, n, (SELECT max(rating_year) FROM usable) AS rating_year
    FROM movies JOIN model_movie USING (movie_id))"""

PREDICT_UNRATED_PAIRS_SQL = f"""
WITH {USABLE_CTE}, {fit("usable")}, {_CANDIDATES_CTE},
pairs AS (
    FROM (SELECT DISTINCT user_id FROM score_requests WHERE user_id IS NOT NULL),
         (FROM candidates ORDER BY n DESC, movie_id LIMIT 50))
SELECT user_id, movie_id, prediction
FROM ({score("(FROM pairs ANTI JOIN usable USING (user_id, movie_id))", optional=["user"])})
"""

# A user with n ratings has rated at most n of the top n + 10 movies, so no further candidates are needed.
RECOMMEND_UNRATED_MOVIES_SQL = f"""
WITH {USABLE_CTE}, {fit("usable")}, {_CANDIDATES_CTE},
ranked AS (
    SELECT movie_id, genres, rating_year,
           row_number() OVER (ORDER BY round(b_movie + b_genres, 9) DESC, movie_id) AS position
    FROM ({score("candidates", ("movie", "genres"))})),
pairs AS (
    FROM (SELECT user_id, unnest(generate_series(1, n + 10)) AS position FROM model_user)
    JOIN ranked USING (position))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY position)::INTEGER AS place, movie_id, prediction
FROM ({score("(FROM pairs ANTI JOIN usable USING (user_id, movie_id))")}) QUALIFY place <= 10
"""

RECOMMENDATION_EXPOSURE_SQL = f"""
SELECT movie_id, count(*) AS n_users,
       count(*) / (SELECT count(DISTINCT user_id) FROM ratings WHERE {IS_USABLE}) AS user_share,
       avg(place) AS avg_place
FROM ({RECOMMEND_UNRATED_MOVIES_SQL}) GROUP BY movie_id
"""

RECOMMENDATION_HIT_RATE_SQL = f"""
WITH {USABLE_CTE}, {EVENTS_CTE}, {fit("usable")}, {_CANDIDATES_CTE},
liked AS (
    SELECT DISTINCT user_id, movie_id
    FROM feed SEMI JOIN model_user USING (user_id) SEMI JOIN candidates USING (movie_id)
    ANTI JOIN usable USING (user_id, movie_id) WHERE rating >= 4),
judged AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id),
names AS (SELECT unnest(['model', 'most_rated']) AS list_name),
lists AS (
    SELECT list_name, user_id, movie_id
    FROM (FROM names, judged, ({score("candidates", ("movie", "genres"))})) ANTI JOIN usable USING (user_id, movie_id)
    QUALIFY row_number() OVER (
        PARTITION BY list_name, user_id
        ORDER BY IF(list_name = 'model', round(b_movie + b_genres, 9), n) DESC, movie_id) <= 10),
hits AS (SELECT list_name, user_id, count(*) AS n FROM lists JOIN liked USING (user_id, movie_id) GROUP BY ALL)
SELECT list_name, count(user_id) AS n_users, coalesce(sum(n), 0)::BIGINT AS n_hits,
       count(n) / nullif(count(user_id), 0) AS hit_rate, avg(coalesce(n, 0) / n_liked) AS mean_recall
FROM names LEFT JOIN judged ON true LEFT JOIN hits USING (list_name, user_id) GROUP BY list_name
"""

_MEANS_CTES = f"""{USABLE_CTE},
means AS (
    SELECT movie_id, title, count(*) AS n, avg(rating) AS avg_rating,
           (sum(rating) + 4.5 * (SELECT avg(rating) FROM usable)) / (count(*) + 4.5) AS shrunk_rating
    FROM usable GROUP BY movie_id, title)"""


def _build_top_ten_sql(list_name: str, score_col: str, sort_order: str) -> str:
    return f"""
SELECT '{list_name}' AS list_name,
       row_number() OVER (ORDER BY round({score_col}, 9) {sort_order}, movie_id)::INTEGER AS place, *
FROM means QUALIFY place <= 10"""


BEST_AND_WORST_MOVIES_SQL = f"""
WITH {_MEANS_CTES}
{_build_top_ten_sql("best_plain", "avg_rating", "DESC")}
UNION ALL {_build_top_ten_sql("worst_plain", "avg_rating", "ASC")}
UNION ALL {_build_top_ten_sql("best_shrunk", "shrunk_rating", "DESC")}
UNION ALL {_build_top_ten_sql("worst_shrunk", "shrunk_rating", "ASC")}
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {_MEANS_CTES}, {MOVIE_LABELS_CTE}
SELECT genre_label,
       row_number() OVER (
           PARTITION BY genre_label ORDER BY round(shrunk_rating, 9) DESC, movie_id)::INTEGER AS place,
       movie_id, title, n, shrunk_rating
FROM means JOIN movie_labels USING (movie_id) QUALIFY place <= 10
"""

HARSH_AND_LENIENT_USERS_SQL = f"""
WITH {_MEANS_CTES},
gaps AS (
    SELECT user_id, count(*) AS n_ratings, {snap_to_zero("avg(rating - shrunk_rating)", "1e-7")} AS mean_gap,
           {snap_to_zero(standard_error("rating - shrunk_rating"), "1e-7")} AS se_gap
    FROM usable JOIN means USING (movie_id) GROUP BY user_id)
SELECT *, CASE WHEN mean_gap + 2 * se_gap < 0 THEN 'harsh'
               WHEN mean_gap - 2 * se_gap > 0 THEN 'lenient' ELSE 'neither' END AS verdict
FROM gaps
"""
