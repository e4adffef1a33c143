"""DuckDB reference queries for the end-to-end tuning and refitting jobs."""

from collections.abc import Collection

from halfstar.plans.common_sql import (
    SPLITS_CTES,
    error_curve_cte,
    fit,
    holdout_ctes,
    rmse,
    score,
    utc_year,
)


def _build_tuning_ctes(optional: Collection[str] = ()) -> str:
    return f"""{error_curve_cte("curve", optional=optional)},
best AS MATERIALIZED (SELECT min(lam) AS best_lam, min(rmse) AS test_rmse FROM curve WHERE is_best),
{fit("dev", lam="(SELECT best_lam FROM best)")},
verdict AS (
    SELECT count(*) AS n_validation, {rmse()} AS validation_rmse
    FROM ({score("validation", optional=optional)}))"""


TUNE_AND_REFIT_SQL = f"""
WITH {SPLITS_CTES}, {_build_tuning_ctes()}
SELECT best_lam, test_rmse, mu, n_validation, validation_rmse FROM best, model_mu, verdict
"""

# SQL cannot read the archives, so this query starts from ``loaded``, a table of the extracted ratings.
FINAL_RMSE_OF_LOADED_RATINGS_SQL = f"""
WITH usable AS (SELECT *, archive_id || '-' || line_no AS rating_id, {utc_year("ts")} AS rating_year FROM loaded),
{holdout_ctes("usable", "dev", "validation", 10, 1)}, {holdout_ctes("dev", "train", "test", 5, 2)}, {_build_tuning_ctes(["genres"])}
SELECT (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test, n_validation,
       best_lam, test_rmse, validation_rmse
FROM best, verdict
"""
