"""DuckDB reference queries for the tuning jobs. Each candidate model is fitted on its own copy of the training data."""

from halfstar.plans.common_sql import (
    FOUR_EFFECTS,
    LAM_GRID,
    SPLITS_CTES,
    TWO_EFFECTS,
    USABLE_CTE,
    clamp,
    error_curve_cte,
    snap_to_zero,
    fit,
    seeded_hash,
    is_best,
    rmse,
    score,
    standard_error,
)

SWEEP_FULL_SQL = f"WITH {SPLITS_CTES}, {error_curve_cte('curve')} FROM curve"

SWEEP_MOVIE_USER_SQL = (
    f"WITH {SPLITS_CTES}, {error_curve_cte('curve', TWO_EFFECTS)} FROM curve"
)

SWEEP_MOVIE_USER_YEAR_SQL = (
    f"WITH {SPLITS_CTES}, {error_curve_cte('curve', (*TWO_EFFECTS, 'year'))} FROM curve"
)

_LAM_PAIR_GRID = "SELECT m::DOUBLE AS lam_movie, u::DOUBLE AS lam_user FROM range(11) a(m), range(11) b(u)"

PER_EFFECT_LAMBDA_GRID_SQL = f"""
WITH {SPLITS_CTES}, {error_curve_cte("curve", TWO_EFFECTS, grid=_LAM_PAIR_GRID, by=("lam_movie", "lam_user"), lam="lam_{effect}")}
FROM curve
"""

MODEL_LEADERBOARD_SQL = f"""
WITH {SPLITS_CTES}, {fit("train", lam="0")}, {error_curve_cte("two", TWO_EFFECTS)}, {error_curve_cte("four")},
scored AS MATERIALIZED (SELECT *, mu + b_movie AS p_movie, mu + b_movie + b_user AS p_user FROM ({score("test")}))
SELECT 'mean' AS model_name, 0::DOUBLE AS lam, {rmse("mu")} AS rmse FROM scored
UNION ALL SELECT 'movie', 0, {rmse("p_movie")} FROM scored
UNION ALL SELECT 'movie_user', 0, {rmse("p_user")} FROM scored
UNION ALL SELECT 'movie_user_clamped', 0, {rmse(clamp("p_user"))} FROM scored
UNION ALL SELECT 'movie_user_genres_clamped', 0, {rmse(clamp("p_user + b_genres"))} FROM scored
UNION ALL SELECT 'full_clamped', 0, {rmse()} FROM scored
UNION ALL SELECT 'reg_movie_user', min(lam), min(rmse) FROM two WHERE is_best
UNION ALL SELECT 'reg_full', min(lam), min(rmse) FROM four WHERE is_best
"""

CROSS_VALIDATED_LAMBDA_SQL = f"""
WITH {USABLE_CTE}, grid AS ({LAM_GRID}),
folded AS MATERIALIZED (SELECT user_id, movie_id, rating, {seeded_hash(3)} % 5 AS fold FROM usable),
{fit("(FROM folded, grid, range(5) folds(held) WHERE fold <> held)", TWO_EFFECTS, "lam", ("lam", "held"))},
errors AS (
    SELECT lam, {rmse()} AS rmse
    FROM ({score("(SELECT *, fold AS held FROM folded, grid)", TWO_EFFECTS, TWO_EFFECTS, ("lam", "held"))})
    GROUP BY lam, held)
SELECT lam, mean_rmse, sd_rmse, {is_best("mean_rmse", "lam")} AS is_best
FROM grid LEFT JOIN (
    SELECT lam, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse FROM errors GROUP BY lam HAVING count(*) > 1
) USING (lam)
"""


def _build_ablation_ctes(left_out: str) -> str:
    effects = [effect for effect in FOUR_EFFECTS if effect != left_out]
    model_name = f"without_{left_out}"
    return f"""{fit("train", effects, model=model_name)},
{model_name} AS (
    SELECT rating_id, pow(rating - prediction, 2) AS square FROM ({score("test", effects, model=model_name)})
    WHERE rating_year IN (SELECT rating_year FROM train))"""


def _build_ablation_loss_sql(left_out: str) -> str:
    return f"""
SELECT '{left_out}' AS left_out, count(*) AS n, {snap_to_zero("sqrt(avg(a.square))")} AS rmse,
       {snap_to_zero("avg(a.square - b.square)")} AS mean_loss,
       {snap_to_zero(standard_error("a.square - b.square"))} AS se_loss
FROM without_{left_out} a JOIN without_none b USING (rating_id)"""


EFFECT_ABLATION_SQL = f"""
WITH {SPLITS_CTES}, {", ".join(map(_build_ablation_ctes, ("none", *FOUR_EFFECTS)))}
{" UNION ALL ".join(map(_build_ablation_loss_sql, ("none", *FOUR_EFFECTS)))}
"""

LEARNING_CURVE_SQL = f"""
WITH {SPLITS_CTES}, sizes AS (SELECT size::INTEGER AS tenths FROM range(1, 11) sizes(size)),
{fit(f"(FROM train, sizes WHERE {seeded_hash(4)} % 10 < tenths)", TWO_EFFECTS, by=["tenths"])},
errors AS (
    SELECT tenths, count(*) FILTER (WHERE b_movie IS NULL OR b_user IS NULL) AS n_cold, {rmse()} AS rmse
    FROM ({score("(FROM test, sizes)", TWO_EFFECTS, TWO_EFFECTS, ["tenths"])}) GROUP BY tenths)
SELECT tenths, coalesce(n, 0) AS n_train, coalesce(n_cold, 0) AS n_cold, rmse
FROM sizes LEFT JOIN model_mu USING (tenths) LEFT JOIN errors USING (tenths)
"""

TIME_VARYING_EFFECTS_SQL = f"""
WITH {SPLITS_CTES}, {fit("train")},
grid AS (
    FROM (SELECT unnest(['movie', 'user', 'both']) AS drift_kind),
         (SELECT unnest([4.5, 45, 450])::DOUBLE AS drift_lam)),
fitted AS (FROM ({score("train")}), grid),
movie_drifts AS (
    SELECT drift_kind, drift_lam, movie_id, rating_year, sum(rating - raw) / (count(*) + drift_lam) AS by_movie
    FROM fitted WHERE drift_kind <> 'user' GROUP BY 1, 2, 3, 4),
user_drifts AS (
    SELECT drift_kind, drift_lam, user_id, rating_year,
           sum(rating - raw - coalesce(by_movie, 0)) / (count(*) + drift_lam) AS by_user
    FROM fitted NATURAL LEFT JOIN movie_drifts WHERE drift_kind <> 'movie' GROUP BY 1, 2, 3, 4),
drifted AS (
    SELECT *, {clamp("raw + coalesce(by_movie, 0) + coalesce(by_user, 0)")} AS with_drift
    FROM grid LEFT JOIN (FROM ({score("test")}) WHERE raw IS NOT NULL) ON true
    NATURAL LEFT JOIN movie_drifts NATURAL LEFT JOIN user_drifts),
errors AS (
    SELECT drift_kind, drift_lam, count(raw) AS n, {rmse()} AS shared, {rmse("with_drift")} AS own
    FROM drifted GROUP BY 1, 2)
SELECT drift_kind, drift_lam, n, {snap_to_zero("shared")} AS shared_rmse, {snap_to_zero("own")} AS rmse,
       {snap_to_zero("shared - own")} AS gain
FROM errors
"""
