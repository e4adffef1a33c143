"""DuckDB reference query for the join of the bucketed tables."""

from halfstar.plans.common_sql import SPLITS_CTES, TWO_EFFECTS, fit

_SPLIT_NAMES = ("train", "test", "validation")
_LABELLED_SPLITS = " UNION ALL ".join(
    f"SELECT *, '{name}' AS split_name FROM {name}" for name in _SPLIT_NAMES
)

BUCKETED_SPLIT_TABLES_SQL = f"""
WITH {SPLITS_CTES}, {fit("train", TWO_EFFECTS)}
SELECT rating_id, split_name, user_id, rating, n AS user_n, effect AS user_effect
FROM ({_LABELLED_SPLITS}) JOIN model_user USING (user_id)
"""
