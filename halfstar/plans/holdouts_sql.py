"""DuckDB reference queries for the holdout jobs."""

from halfstar.plans.common_sql import (
    HOLDOUT_CTES,
    SPLITS_CTES,
    USABLE_CTE,
    stratified_sample,
    standard_error,
)
from halfstar.plans.exploration_sql import has_min_support


def _build_audit_sql(split: str, training_table: str | None) -> str:
    def count_where(condition: str) -> str:
        return (
            f"(SELECT count(*) FROM {split} r WHERE {condition})"
            if training_table
            else "NULL::BIGINT"
        )

    def exists_in_training(*keys: str) -> str:
        return f"EXISTS (FROM {training_table} f WHERE {' AND '.join(f'f.{key} = r.{key}' for key in keys)})"

    return f"""
SELECT '{split}' AS split_name, count(*) AS n, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       {count_where(f"NOT {exists_in_training('user_id')} OR NOT {exists_in_training('movie_id')}")} AS n_cold,
       {count_where(f"NOT {exists_in_training('rating_year')}")} AS n_unseen_year,
       {count_where(exists_in_training("user_id", "movie_id"))} AS n_leaked
FROM {split} HAVING count(*) > 0"""


def _build_section_sql(section: str, key: str, min_support: int = 0) -> str:
    return f"""
SELECT '{section}' AS section, {key}::VARCHAR AS group_value, count(*) AS n, avg(rating) AS avg_rating,
       {standard_error("rating")} AS se_rating
FROM dev GROUP BY {key} HAVING {has_min_support(min_support, "dev")}"""


STRATIFIED_SPLIT_SQL = f"WITH {USABLE_CTE} SELECT rating_id, stratum, drawn FROM ({stratified_sample('usable', 10, 1)})"

WARM_HOLDOUT_SQL = f"""
WITH {HOLDOUT_CTES}
SELECT rating_id, IF(held, 'validation', 'dev') AS split_name, drawn AND NOT held AS moved_back, genres
FROM validation_draw
"""

THREE_WAY_SPLIT_SQL = f"""
WITH {SPLITS_CTES}
SELECT rating_id, 'train' AS split_name FROM train
UNION ALL SELECT rating_id, 'test' FROM test
UNION ALL SELECT rating_id, 'validation' FROM validation
"""

SPLIT_AUDIT_SQL = f"""
WITH {SPLITS_CTES}
{_build_audit_sql("train", None)} UNION ALL {_build_audit_sql("test", "train")} UNION ALL {_build_audit_sql("validation", "dev")}
"""

EXPLORATION_REPORT_SQL = f"""
WITH {HOLDOUT_CTES}
{_build_section_sql("rating", "rating")}
UNION ALL {_build_section_sql("movie", "movie_id", 25_000)}
UNION ALL {_build_section_sql("user", "user_id", 3_000)}
UNION ALL {_build_section_sql("genres", "genres", 100_000)}
UNION ALL {_build_section_sql("year", "rating_year")}
"""
