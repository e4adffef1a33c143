"""DuckDB reference queries for the user preference jobs that have deterministic results."""

from halfstar.plans.common_sql import (
    MOVIE_LABELS_CTE,
    REQUESTS_CTE,
    TWO_EFFECTS,
    USABLE_CTE,
    clamp,
    snap_to_zero,
    fit,
    score,
)

USER_GENRE_AFFINITY_SQL = f"""
WITH {USABLE_CTE}, {MOVIE_LABELS_CTE}, {fit("usable", TWO_EFFECTS)}
SELECT user_id, genre_label, count(*) AS n, {snap_to_zero("sum(rating - raw) / (count(*) + 4.5)")} AS affinity
FROM ({score("usable", TWO_EFFECTS)}) JOIN movie_labels USING (movie_id) GROUP BY user_id, genre_label
"""

_NEAREST_CTES = f"""{USABLE_CTE}, {fit("usable", TWO_EFFECTS)},
remainders AS MATERIALIZED (
    SELECT user_id, movie_id, avg(rating - raw) AS remainder
    FROM ({score("usable", TWO_EFFECTS)}) GROUP BY user_id, movie_id),
similarities AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
           sum(a.remainder * b.remainder)
           / (4.5 + sqrt(sum(pow(a.remainder, 2)) * sum(pow(b.remainder, 2)))) AS similarity
    FROM remainders a JOIN remainders b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2 HAVING count(*) >= 5),
nearest AS (
    SELECT movie_id,
           row_number() OVER (
               PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS place,
           neighbour_id, n_common, similarity
    FROM similarities WHERE similarity > 1e-9 QUALIFY place <= 20)"""

SIMILAR_MOVIES_SQL = f"WITH {_NEAREST_CTES} FROM nearest"

NEIGHBOUR_PREDICTIONS_SQL = f"""
WITH {_NEAREST_CTES}, {REQUESTS_CTE},
corrections AS (
    SELECT request_id, count(*) AS n_neighbours, sum(similarity * remainder) / (1 + sum(similarity)) AS correction
    FROM requests q JOIN nearest s ON s.movie_id = q.movie_id
    JOIN remainders r ON r.user_id = q.user_id AND r.movie_id = s.neighbour_id
    GROUP BY request_id)
SELECT request_id, coalesce(n_neighbours, 0)::INTEGER AS n_neighbours,
       {clamp("raw + coalesce(correction, 0)")} AS prediction
FROM ({score("requests", TWO_EFFECTS, TWO_EFFECTS)}) LEFT JOIN corrections USING (request_id)
"""
