"""DuckDB reference queries for the evaluation jobs."""

from halfstar.plans.common_sql import (
    EVENTS_CTE,
    FOUR_EFFECTS,
    HOLDOUT_CTES,
    SPLITS_CTES,
    TWO_EFFECTS,
    USABLE_CTE,
    snap_to_zero,
    fit,
    floor_power_of_two,
    rmse,
    score,
    utc_date,
)

_SCORED_CTES = f"""{HOLDOUT_CTES}, {fit("dev")},
scored AS MATERIALIZED (
    SELECT *, rating - prediction AS error FROM ({score("validation")}) WHERE prediction IS NOT NULL)"""

_ERROR_METRICS = f"""count(*) AS n, {snap_to_zero("avg(error)")} AS mean_error, {snap_to_zero("avg(abs(error))")} AS mae,
    {snap_to_zero(rmse())} AS rmse FROM scored"""

ERROR_BY_SEGMENT_SQL = f"""
WITH {_SCORED_CTES}
SELECT 'genres' AS segment_kind, genres AS segment, {_ERROR_METRICS} GROUP BY genres
UNION ALL SELECT 'year', rating_year::VARCHAR, {_ERROR_METRICS} GROUP BY rating_year
UNION ALL SELECT 'all', 'all', {_ERROR_METRICS} HAVING count(*) > 0
"""

ERROR_BY_SUPPORT_SQL = f"""
WITH {HOLDOUT_CTES}, {fit("dev", TWO_EFFECTS, "0", model="plain")}, {fit("dev", TWO_EFFECTS)},
scored AS (
    SELECT s.*, p.prediction AS plain
    FROM ({score("validation", TWO_EFFECTS)}) s
    JOIN ({score("validation", TWO_EFFECTS, model="plain")}) p USING (rating_id))
SELECT side, {floor_power_of_two("support")} AS bucket, count(*) AS n,
       {snap_to_zero(rmse("plain"))} AS rmse_plain, {snap_to_zero(rmse())} AS rmse_shrunk
FROM (SELECT *, 'movie' AS side, n_movie AS support FROM scored UNION ALL SELECT *, 'user', n_user FROM scored)
GROUP BY 1, 2
"""

LARGEST_ERRORS_SQL = f"""
WITH {_SCORED_CTES}
SELECT row_number() OVER (ORDER BY round(abs(error), 9) DESC, rating_id)::INTEGER AS place,
       rating_id, user_id, movie_id, title, rating, prediction, error
FROM scored QUALIFY place <= 100
"""

PREDICTION_CALIBRATION_SQL = f"""
WITH {_SCORED_CTES}
SELECT stars, count(*) AS n, avg(prediction) AS avg_prediction, avg(rating) AS avg_rating,
       avg((abs(rating - stars) <= 0.5)::INTEGER) AS close_share
FROM (SELECT *, round(2 * prediction) / 2 AS stars FROM scored) GROUP BY stars
"""

RANKING_QUALITY_SQL = f"""
WITH {_SCORED_CTES},
placed AS (
    SELECT user_id, rating,
           row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, rating_id) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal_place
    FROM scored)
SELECT user_id, count(*) AS n,
       sum(rating / log2(place + 1)) FILTER (WHERE place <= 10)
       / sum(rating / log2(ideal_place + 1)) FILTER (WHERE ideal_place <= 10) AS ndcg
FROM placed GROUP BY user_id HAVING count(*) >= 2
"""

COLD_START_EVALUATION_SQL = f"""
WITH {USABLE_CTE}, {EVENTS_CTE}, {fit("usable")}
SELECT n_user IS NOT NULL AS user_known, n_movie IS NOT NULL AS movie_known, count(*) AS n,
       {rmse()} AS rmse, {rmse("mu")} AS baseline_rmse
FROM ({score("feed", optional=FOUR_EFFECTS)}) GROUP BY 1, 2
"""

YEARLY_BACKTEST_SQL = f"""
WITH {USABLE_CTE}, years AS (SELECT DISTINCT rating_year AS target FROM usable),
{fit("(FROM usable, years WHERE rating_year < target)", TWO_EFFECTS, by=["target"])},
errors AS (
    SELECT target, count(*) AS n_test, count(*) FILTER (WHERE b_movie IS NULL OR b_user IS NULL) AS n_cold,
           {rmse()} AS rmse, {rmse("mu")} AS baseline_rmse
    FROM ({score("(SELECT *, rating_year AS target FROM usable)", TWO_EFFECTS, TWO_EFFECTS, ["target"])})
    GROUP BY target)
SELECT target AS rating_year, n AS n_train, n_test, n_cold, rmse, baseline_rmse
FROM errors JOIN model_mu USING (target)
"""

POINT_IN_TIME_PREDICTIONS_SQL = f"""
WITH {USABLE_CTE}
SELECT rating_id, mu, n_earlier, (coalesce(stars, 0) + 4.5 * mu) / (n_earlier + 4.5) AS prediction
FROM (
    SELECT rating_id, avg(rating) OVER overall AS mu, count(*) OVER own AS n_earlier, sum(rating) OVER own AS stars
    FROM usable
    WINDOW overall AS (ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           own AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

RERATING_NOISE_SQL = f"""
WITH {USABLE_CTE},
rerated AS (
    SELECT count(*) - 1 AS freedom, var_samp(rating) AS variance, count(DISTINCT rating) > 1 AS changed,
           (max(ts) - min(ts)) // 86400 AS days
    FROM usable GROUP BY user_id, movie_id HAVING count(*) > 1)
SELECT IF(days = 0, 0, {floor_power_of_two("days")}) AS days_apart, count(*) AS n_pairs,
       avg(changed::INTEGER) AS changed_share,
       {snap_to_zero("sqrt(sum(freedom * variance) / sum(freedom))", "1e-7")} AS noise_rmse
FROM rerated GROUP BY 1
"""

UNUSUAL_RATING_DAYS_SQL = f"""
WITH {USABLE_CTE}, {fit("usable", TWO_EFFECTS)}, scored AS MATERIALIZED ({score("usable", TWO_EFFECTS)})
SELECT movie_id, {utc_date("ts")} AS rating_date, count(*) AS n, {snap_to_zero("avg(rating - raw)")} AS mean_error,
       mean_error * sqrt(n) / nullif((SELECT {rmse("raw")} FROM scored), 0) AS z_score
FROM scored GROUP BY 1, 2 HAVING n >= 3 AND abs(z_score) >= 2.5
"""


def _scorable_rmse(prediction_col: str) -> str:
    return snap_to_zero(
        f"sqrt(avg(pow(rating - {prediction_col}, 2)) FILTER (b_year IS NOT NULL))"
    )


_SPLIT_ERRORS = [
    f"""
SELECT '{model}' AS fitted_on, '{split}' AS split_name, count(*) AS n, count(*) - count(b_year) AS n_unscored,
       {_scorable_rmse("prediction")} AS rmse, {_scorable_rmse("mu")} AS baseline_rmse
FROM ({score(split, model=f"of_{model}")})"""
    for model in ("train", "dev")
    for split in ("train", "test", "validation")
]

EVALUATE_STORED_MODELS_SQL = f"""
WITH {SPLITS_CTES}, {fit("train", model="of_train")}, {fit("dev", model="of_dev")}
{" UNION ALL ".join(_SPLIT_ERRORS)}
"""
