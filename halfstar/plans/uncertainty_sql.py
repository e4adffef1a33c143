"""DuckDB reference queries for the calibration jobs. Isotonic regression uses the max-min formula over range means."""

from halfstar.plans.common_sql import FOUR_EFFECTS, SPLITS_CTES, clamp, fit, score

_HELD_OUT = (
    "(SELECT *, true AS is_test FROM test UNION ALL SELECT *, false FROM validation)"
)

_SCORED_CTES = f"""{SPLITS_CTES}, {fit("train")},
scored AS MATERIALIZED (
    SELECT rating_id, rating, is_test, prediction AS raw_prediction, floor(100 * prediction + 0.5 + 1e-9) AS level
    FROM ({score(_HELD_OUT, optional=FOUR_EFFECTS)}))"""

CALIBRATED_PREDICTIONS_SQL = f"""
WITH {_SCORED_CTES},
levels AS (SELECT level, count(*) AS n, sum(rating) AS stars FROM scored WHERE is_test GROUP BY level),
stretches AS (
    SELECT a.level AS low, b.level, sum(b.stars) OVER stretch / sum(b.n) OVER stretch AS mean
    FROM levels a JOIN levels b ON a.level <= b.level WINDOW stretch AS (PARTITION BY a.level ORDER BY b.level)),
fitted AS MATERIALIZED (
    SELECT level, max(least_mean) AS value
    FROM (SELECT level, min(mean) OVER (PARTITION BY low ORDER BY level DESC) AS least_mean FROM stretches)
    GROUP BY level),
corrected AS MATERIALIZED (
    SELECT s.*, coalesce(a.value + (b.value - a.value) * (s.level - a.level) / (b.level - a.level),
                         a.value, b.value, raw_prediction) AS prediction
    FROM scored s ASOF LEFT JOIN fitted a ON s.level >= a.level ASOF LEFT JOIN fitted b ON s.level < b.level),
errors AS (
    SELECT coalesce(list_sort(list(abs(rating - prediction)))[(9 * (count(*) + 1) + 9) // 10], 4.5) AS radius
    FROM corrected WHERE is_test)
SELECT rating_id, rating, raw_prediction, prediction,
       {clamp("prediction - radius")} AS rating_low, {clamp("prediction + radius")} AS rating_high
FROM corrected, errors WHERE NOT is_test
"""

RATING_DISTRIBUTIONS_SQL = f"""
WITH {_SCORED_CTES},
asked AS MATERIALIZED (SELECT *, unnest(range(2, 11)) / 2 AS stars FROM scored),
levels AS (SELECT stars, level, count(*) AS n, count_if(rating >= stars) AS hits FROM asked WHERE is_test GROUP BY ALL),
stretches AS (
    SELECT a.stars, a.level AS low, b.level, sum(b.hits) OVER stretch / sum(b.n) OVER stretch AS mean
    FROM levels a JOIN levels b ON a.stars = b.stars AND a.level <= b.level
    WINDOW stretch AS (PARTITION BY a.stars, a.level ORDER BY b.level)),
fitted AS MATERIALIZED (
    SELECT stars, level, max(least_mean) AS value
    FROM (SELECT *, min(mean) OVER (PARTITION BY stars, low ORDER BY level DESC) AS least_mean FROM stretches)
    GROUP BY ALL),
chances AS (
    SELECT s.*, coalesce(a.value + (b.value - a.value) * (s.level - a.level) / (b.level - a.level),
                         a.value, b.value) AS chance
    FROM asked s ASOF LEFT JOIN fitted a ON s.stars = a.stars AND s.level >= a.level
                 ASOF LEFT JOIN fitted b ON s.stars = b.stars AND s.level < b.level)
SELECT rating_id, rating, raw_prediction, max(chance) FILTER (stars = 4) AS like_chance,
       (1 + sum(CAST(chance > 0.5 + 1e-9 AS INTEGER))) / 2 AS median_rating,
       (1 + sum(CAST(chance > 0.95 + 1e-9 AS INTEGER))) / 2 AS rating_low,
       (1 + sum(CAST(chance > 0.05 + 1e-9 AS INTEGER))) / 2 AS rating_high,
       min(if(chance <= 0.95 + 1e-9, 1, chance)) - max(if(chance > 0.05 + 1e-9, 0, chance)) AS interval_chance,
       sum(pow(chance - CAST(rating >= stars AS INTEGER), 2)) / 2 AS crps
FROM chances WHERE NOT is_test GROUP BY ALL
"""
