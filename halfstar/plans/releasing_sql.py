"""DuckDB reference query for the release job. Scores each week's events with every candidate up to that week."""

from halfstar.plans.common_sql import (
    EVENTS_CTE,
    FOUR_EFFECTS,
    USABLE_CTE,
    fit,
    rmse,
    score,
)

_FIELDS = "user_id, movie_id, rating, rating_year, genres"

GATED_MODEL_RELEASE_SQL = f"""
WITH RECURSIVE {USABLE_CTE}, {EVENTS_CTE},
arrived AS (SELECT {_FIELDS}, date_trunc('week', received_at)::DATE AS week_start FROM feed),
weeks AS (SELECT week_start AS version, row_number() OVER (ORDER BY week_start) AS week_no FROM arrived GROUP BY 1),
known AS MATERIALIZED (
    SELECT {_FIELDS}, version FROM usable, weeks
    UNION ALL SELECT {_FIELDS}, version FROM arrived JOIN weeks ON week_start < version),
{fit("known", by=["version"])},
errors AS MATERIALIZED (
    SELECT version, week_start, count(*) AS n, {rmse()} AS rmse, {rmse("mu")} AS baseline_rmse
    FROM ({score("(FROM arrived JOIN weeks ON week_start >= version)", optional=FOUR_EFFECTS, by=["version"])})
    GROUP BY ALL),
contests AS MATERIALIZED (
    SELECT week_no, own.week_start, own.n, coalesce(model_mu.n, 0) AS n_train, live.version AS live_week,
           live.rmse AS live_rmse, own.rmse AS candidate_rmse, own.baseline_rmse,
           coalesce(own.rmse < least(own.baseline_rmse, live.rmse) - 1e-9, false) AS promoted
    FROM weeks JOIN errors own USING (version) LEFT JOIN model_mu USING (version)
    JOIN errors live ON live.week_start = own.week_start WHERE own.week_start = weeks.version),
course AS (
    FROM contests WHERE week_no = 1
    UNION ALL
    SELECT contests.* FROM course JOIN contests ON contests.week_no = course.week_no + 1
    AND contests.live_week = IF(course.promoted, course.week_start, course.live_week))
SELECT * EXCLUDE (week_no) FROM course
"""
