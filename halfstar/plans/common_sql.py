"""Shared SQL fragments for the DuckDB reference queries, written for clarity rather than performance."""

from collections.abc import Collection, Sequence

EFFECT_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year": "rating_year",
}
FOUR_EFFECTS = tuple(EFFECT_KEYS)
TWO_EFFECTS = ("movie", "user")

IS_USABLE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5"
LAM_GRID = "SELECT step / 2 AS lam FROM range(21) steps(step)"


def utc_date(ts: str) -> str:
    return f"CAST(make_timestamp({ts} * 1000000) AS DATE)"


def utc_year(ts: str) -> str:
    return f"CAST(year({utc_date(ts)}) AS INTEGER)"


def clamp(value: str) -> str:
    return f"CASE WHEN {value} > 5 THEN 5 WHEN {value} < 0.5 THEN 0.5 ELSE {value} END"


def rmse(prediction: str = "prediction") -> str:
    return f"CASE WHEN count({prediction}) = count(*) THEN sqrt(avg(pow(rating - {prediction}, 2))) END"


def standard_error(value: str) -> str:
    return f"stddev_samp({value}) / sqrt(count(*))"


def snap_to_zero(value: str, tolerance: str = "1e-9") -> str:
    return f"CASE WHEN abs({value}) < {tolerance} THEN 0 ELSE {value} END"


def seeded_hash(seed: int) -> str:
    return f"CAST('0x' || left(md5('{seed}:' || rating_id), 8) AS BIGINT)"


def floor_power_of_two(count: str) -> str:
    return f"CAST(pow(2, floor(log2({count} + 0.5))) AS BIGINT)"


def with_context(source: str) -> str:
    """Build a query that enriches ``source`` with the rating year, movie title and genres."""
    return f"""
    SELECT r.*, {utc_year("ts")} AS rating_year, title, genres FROM {source} r LEFT JOIN movies USING (movie_id)"""


def stratified_sample(source: str, denominator: int, seed: int) -> str:
    """Build a query that adds ``stratum`` and flags the first ``1 / denominator`` of each stratum in hash order."""
    return f"""
    WITH breaks AS (
        SELECT DISTINCT quartile
        FROM (SELECT unnest(quantile_cont(rating, [0.25, 0.5, 0.75])) AS quartile FROM {source})
        WHERE quartile > (SELECT min(rating) FROM {source})),
    layered AS (
        SELECT *, CAST((SELECT count(*) FROM breaks WHERE quartile < rating) AS INTEGER) AS stratum FROM {source})
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || rating_id))
              <= (count(*) OVER (PARTITION BY stratum) + {denominator - 1}) // {denominator} AS drawn
    FROM layered"""


def holdout_ctes(
    source: str, remaining: str, holdout: str, denominator: int, seed: int
) -> str:
    """Build the CTEs ``<remaining>`` and ``<holdout>``, plus ``<holdout>_draw`` with the split assignment flags."""
    return f"""
{holdout}_lots AS MATERIALIZED ({stratified_sample(source, denominator, seed)}),
{holdout}_draw AS MATERIALIZED (
    SELECT *, drawn AND user_id IN (SELECT user_id FROM {holdout}_lots WHERE NOT drawn)
                    AND movie_id IN (SELECT movie_id FROM {holdout}_lots WHERE NOT drawn) AS held
    FROM {holdout}_lots),
{remaining} AS (SELECT * EXCLUDE (stratum, drawn, held) FROM {holdout}_draw WHERE NOT held),
{holdout} AS (SELECT * EXCLUDE (stratum, drawn, held) FROM {holdout}_draw WHERE held)"""


def fit(
    train: str,
    effects: Sequence[str] = FOUR_EFFECTS,
    lam: str = "4.5",
    by: Sequence[str] = (),
    model: str = "model",
) -> str:
    """Build the CTEs ``<model>_mu`` and ``<model>_<effect>``, fitting one model per group of the ``by`` columns.

    ``lam`` may name a ``by`` column, and may contain an ``{effect}`` placeholder for per-effect regularization.
    """
    group_columns = "".join(f"{column}, " for column in by)
    ctes = [
        f"{model}_mu AS (SELECT {group_columns}avg(rating) AS mu, count(*) AS n FROM {train} GROUP BY ALL)"
    ]
    for index, effect in enumerate(effects):
        ctes.append(
            f"""
{model}_{effect} AS MATERIALIZED (
    SELECT {group_columns}{EFFECT_KEYS[effect]}, count(*) AS n,
           sum(rating - raw) / (count(*) + {lam.format(effect=effect)}) AS effect
    FROM ({score(train, effects[:index], by=by, model=model)}) GROUP BY {group_columns}{EFFECT_KEYS[effect]})"""
        )
    return ",".join(ctes)


def score(
    source: str,
    effects: Sequence[str] = FOUR_EFFECTS,
    optional: Collection[str] = (),
    by: Sequence[str] = (),
    model: str = "model",
) -> str:
    """Build a query that adds ``mu``, ``b_<effect>``, ``n_<effect>``, the ``raw`` score and clamped ``prediction``."""

    def build_left_join(table: str, join_keys: Sequence[str]) -> str:
        condition = " AND ".join(
            f"r.{key} IS NOT DISTINCT FROM {model}_{table}.{key}" for key in join_keys
        )
        return f" LEFT JOIN {model}_{table} ON {condition or 'true'}"

    effect_columns = "".join(
        f", {model}_{e}.effect AS b_{e}, {model}_{e}.n AS n_{e}" for e in effects
    )
    joins = build_left_join("mu", by) + "".join(
        build_left_join(effect, [*by, EFFECT_KEYS[effect]]) for effect in effects
    )
    raw_score = "mu" + "".join(
        f" + coalesce(b_{e}, 0)" if e in optional else f" + b_{e}" for e in effects
    )
    return f"""
    SELECT *, {raw_score} AS raw, {clamp(raw_score)} AS prediction FROM (SELECT r.*, mu{effect_columns} FROM {source} r{joins})"""


def effect_rows(model: str = "model") -> str:
    return " UNION ALL ".join(f"""
    SELECT '{effect}' AS effect_name, CAST({key} AS VARCHAR) AS group_value, n, {snap_to_zero("effect")} AS effect
    FROM {model}_{effect}""" for effect, key in EFFECT_KEYS.items())


def is_best(error: str, tie_breakers: str) -> str:
    return f"{error} IS NOT NULL AND row_number() OVER (ORDER BY round({error}, 12) NULLS LAST, {tie_breakers}) = 1"


def error_curve_cte(
    name: str,
    effects: Sequence[str] = FOUR_EFFECTS,
    optional: Collection[str] = (),
    grid: str = LAM_GRID,
    by: Sequence[str] = ("lam",),
    lam: str = "lam",
) -> str:
    """Build the CTE ``<name>`` with the test RMSE at each grid point, each fitted on its own copy of ``train``."""
    grid_columns = ", ".join(by)
    return f"""
{name}_grid AS ({grid}),
{fit(f"(FROM train, {name}_grid)", effects, lam, by, name)},
{name} AS (
    SELECT {grid_columns}, rmse, {is_best("rmse", grid_columns)} AS is_best
    FROM {name}_grid LEFT JOIN (
        SELECT {grid_columns}, {rmse()} AS rmse
        FROM ({score(f"(FROM test, {name}_grid)", effects, optional, by, name)}) GROUP BY {grid_columns}
    ) USING ({grid_columns}))"""


USABLE_CTE = f"usable AS MATERIALIZED ({with_context('ratings')} WHERE {IS_USABLE})"
EVENTS_CTE = f"feed AS ({with_context('(SELECT DISTINCT * FROM rating_feed)')} WHERE {IS_USABLE})"
REQUESTS_CTE = (
    f"requests AS ({with_context('(SELECT DISTINCT * FROM score_requests)')})"
)
HOLDOUT_CTES = f"{USABLE_CTE}, {holdout_ctes('usable', 'dev', 'validation', 10, 1)}"
SPLITS_CTES = f"{HOLDOUT_CTES}, {holdout_ctes('dev', 'train', 'test', 5, 2)}"

MOVIE_LABELS_CTE = """movie_labels AS (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS genre_label
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> '')"""
