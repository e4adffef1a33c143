"""DuckDB reference queries for the expected output of the feed jobs once all events have been processed."""

from halfstar.plans.common_sql import (
    EVENTS_CTE,
    FOUR_EFFECTS,
    REQUESTS_CTE,
    USABLE_CTE,
    snap_to_zero,
    fit,
    rmse,
    score,
    utc_date,
)

_EVERYTHING = f"{USABLE_CTE}, {EVENTS_CTE}, everything AS (FROM usable UNION ALL BY NAME FROM feed)"

STREAM_DAILY_PROFILE_SQL = f"""
WITH {EVENTS_CTE}
SELECT {utc_date("ts")} AS rating_date, genres, count(*) AS n, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE epoch_us(received_at) > (ts + 3600) * 1000000) AS n_late
FROM feed GROUP BY 1, 2
"""

STREAM_MOVIE_EFFECTS_SQL = f"""
WITH {_EVERYTHING}
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating,
       {snap_to_zero("sum(rating - mu) / (count(*) + 4.5)")} AS effect
FROM everything, (SELECT avg(rating) AS mu FROM everything) GROUP BY movie_id
"""

STREAM_USER_EFFECTS_SQL = f"""
WITH {_EVERYTHING}, {fit("usable", ["movie"])}
SELECT user_id, count(rating_id) AS n_history, count(event_id) AS n_feed,
       {snap_to_zero("sum(rating - raw) / (count(*) + 4.5)")} AS effect
FROM ({score("everything", ["movie"], optional=["movie"])}) GROUP BY user_id HAVING count(event_id) > 0
"""

STREAM_ERROR_MONITOR_SQL = f"""
WITH {USABLE_CTE}, {EVENTS_CTE}, {fit("usable")}
SELECT {utc_date("ts")} AS rating_date, count(*) AS n, {rmse()} AS rmse, {rmse("mu")} AS baseline_rmse
FROM ({score("feed", optional=FOUR_EFFECTS)}) GROUP BY 1
"""

STREAM_REQUEST_OUTCOMES_SQL = f"""
WITH {EVENTS_CTE}, {REQUESTS_CTE}
SELECT request_id, event_id, rating, f.ts - r.ts AS wait_seconds
FROM requests r JOIN feed f USING (user_id, movie_id) WHERE f.ts - r.ts BETWEEN 0 AND 86400
"""
