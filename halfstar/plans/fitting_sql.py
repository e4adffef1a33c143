"""DuckDB reference queries for the fitting jobs."""

from halfstar.plans.common_sql import (
    EVENTS_CTE,
    HOLDOUT_CTES,
    EFFECT_KEYS,
    SPLITS_CTES,
    TWO_EFFECTS,
    USABLE_CTE,
    clamp,
    effect_rows,
    fit,
    rmse,
    score,
)

_EFFECTS_AND_MU = (
    f"{effect_rows()} UNION ALL SELECT 'mu', 'all', n, mu FROM model_mu WHERE n > 0"
)

PLAIN_EFFECTS_SQL = f"WITH {SPLITS_CTES}, {fit('train', lam='0')} {_EFFECTS_AND_MU}"

REGULARISED_EFFECTS_SQL = f"WITH {USABLE_CTE}, {fit('usable')} {_EFFECTS_AND_MU}"

_BASELINES = {
    "p_mean": "mu",
    "p_movie": "mu + b_movie",
    "p_user": "mu + b_movie + b_user",
    "p_genres": "mu + b_movie + b_user + b_genres",
    "p_user_clamped": clamp("mu + b_movie + b_user"),
    "p_genres_clamped": clamp("mu + b_movie + b_user + b_genres"),
    "p_year_clamped": "prediction",
}

BASELINE_PREDICTIONS_SQL = f"""
WITH {SPLITS_CTES}, {fit("train", lam="0")}
SELECT rating_id, rating, {", ".join(f"{expr} AS {name}" for name, expr in _BASELINES.items())}
FROM ({score("test")})
"""

BASELINE_ERRORS_SQL = (
    f"WITH scored AS MATERIALIZED ({BASELINE_PREDICTIONS_SQL})"
    + " UNION ALL ".join(
        f" SELECT '{name}' AS prediction_name, {rmse(name)} AS rmse FROM scored"
        for name in _BASELINES
    )
)

OUT_OF_RANGE_COUNTS_SQL = f"""
WITH {SPLITS_CTES}, {fit("train", TWO_EFFECTS, lam="0")}
SELECT count(*) AS n, count(*) FILTER (WHERE raw > 5 + 1e-9) AS n_above,
       count(*) FILTER (WHERE raw < 0.5 - 1e-9) AS n_below, {rmse("raw")} AS rmse_raw, {rmse()} AS rmse_clamped
FROM ({score("test", TWO_EFFECTS)})
"""

FINAL_MODEL_SQL = f"""
WITH {HOLDOUT_CTES}, {fit("dev")}
SELECT rating_id, user_id, movie_id, rating, prediction FROM ({score("validation")})
"""

FINAL_MODEL_AS_WRITTEN_SQL = f"""
WITH {SPLITS_CTES}, {fit("dev", TWO_EFFECTS)},
model_genres AS (
    SELECT genres, count(*) AS n, sum(rating - raw) / (count(*) + 4.5) AS effect
    FROM ({score("train", TWO_EFFECTS)}) GROUP BY genres),
model_year AS (
    SELECT rating_year, count(*) AS n, sum(rating - raw) / (count(*) + 4.5) AS effect
    FROM ({score("dev", (*TWO_EFFECTS, "genres"))}) GROUP BY rating_year),
scored AS MATERIALIZED ({score("validation")})
SELECT row_number() OVER (ORDER BY rating_id)::INTEGER AS place, rating_id, prediction,
       (SELECT {rmse()} FROM scored) AS validation_rmse
FROM scored QUALIFY place <= 50
"""

INCREMENTAL_MODEL_REFRESH_SQL = f"""
WITH {USABLE_CTE}, {EVENTS_CTE},
everything AS MATERIALIZED (FROM usable UNION ALL BY NAME FROM feed),
{fit("usable", model="earlier")}, {fit("everything", model="later")}
SELECT l.effect_name, l.group_value, l.n, e.effect AS old_effect, l.effect AS new_effect
FROM ({effect_rows("later")}) l LEFT JOIN ({effect_rows("earlier")}) e
ON l.effect_name = e.effect_name AND l.group_value IS NOT DISTINCT FROM e.group_value
"""


def _build_backfit_sql(n_cycles: int) -> str:
    """Build the backfitting query. Each row holds all four effects, and each CTE refits one with a window over its key."""
    raw_prediction = "mu + " + " + ".join(f"b_{effect}" for effect in EFFECT_KEYS)
    ctes = [f"""step_0 AS (
    SELECT *, (SELECT avg(rating) FROM train) AS mu, {", ".join(f"0::DOUBLE AS b_{e}" for e in EFFECT_KEYS)}
    FROM (SELECT *, true AS fits FROM train UNION ALL SELECT *, false FROM test))"""]
    for step, (effect, key) in enumerate(list(EFFECT_KEYS.items()) * n_cycles):
        ctes.append(f"""step_{step + 1} AS MATERIALIZED (
    SELECT * REPLACE (
        sum(rating - ({raw_prediction}) + b_{effect}) FILTER (WHERE fits) OVER (PARTITION BY {key})
        / (count(*) FILTER (WHERE fits) OVER (PARTITION BY {key}) + 4.5) AS b_{effect})
    FROM step_{step})""")
    rmse_queries = (
        f"""
SELECT {cycle} AS round_no,
       (SELECT {rmse(clamp(raw_prediction))} FROM step_{cycle * len(EFFECT_KEYS)} WHERE fits) AS train_rmse,
       (SELECT {rmse(clamp(raw_prediction))} FROM step_{cycle * len(EFFECT_KEYS)} WHERE NOT fits) AS test_rmse"""
        for cycle in range(1, n_cycles + 1)
    )
    return f"WITH {SPLITS_CTES}, {', '.join(ctes)} {' UNION ALL '.join(rmse_queries)}"


BACKFIT_ROUNDS_SQL = _build_backfit_sql(5)
