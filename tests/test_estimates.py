"""Tests that sketch and bootstrap estimates stay within their stated error bounds."""

import math
from datetime import date

import numpy as np
import pytest

from halfstar.operators.resampling import compute_poisson_cdf
from halfstar.operators.sketches import find_frequent_values
from halfstar.plans.common_sql import MOVIE_LABELS_CTE, USABLE_CTE
from halfstar.plans.estimates import (
    MOST_RATED_ERROR,
    MOST_RATED_SHARE,
    approx_distinct_raters,
    approx_most_rated,
    approx_table_summary,
)
from halfstar.plans.evaluation import bootstrap_rmse_interval, unusual_rating_days
from halfstar.plans.fitting_sql import FINAL_MODEL_SQL
from halfstar.sources.tables import RATING_FIELDS
from tests.support.compare import collect_sorted_rows, run_sql
from tests.support.tables import (
    add_row_ids,
    read_rows,
    read_valid_ratings,
    write_tables,
)


def assert_frequent_values(actual, values):
    counts, total = values.value_counts(), len(values)
    assert set(counts.index[counts >= total / 360]) <= {value for value, _, _ in actual}
    for value, estimate, n_total in actual:
        assert (
            n_total == total
            and estimate >= total / 360
            and 0 <= estimate - counts[value] <= total / 2000
        )


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    _, *columns = zip(*read_rows(data_dir, "ratings"))
    summary = {
        name: stats for name, *stats in approx_table_summary(spark, data_dir).collect()
    }
    for name, column in zip(RATING_FIELDS, columns):
        values = np.array(
            [value for value in column if value is not None and math.isfinite(value)],
            float,
        )
        n, min_value, *quartiles, max_value = summary[name]
        assert (n, min_value, max_value) == (len(values), values.min(), values.max())
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < quartile).sum() <= (probability + 0.001) * n + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * n - 1


def test_approx_distinct_raters_is_within_five_percent(spark, data_dir):
    exact_sql = f"""
    WITH {USABLE_CTE}, {MOVIE_LABELS_CTE}
    SELECT genre_label, rating_year, count(*) AS n, count(DISTINCT user_id) AS n_users
    FROM usable JOIN movie_labels USING (movie_id) GROUP BY genre_label, ROLLUP (rating_year)"""
    expected = [
        (*row, pytest.approx(n_users, rel=0.05, abs=2))
        for *row, n_users in collect_sorted_rows(run_sql(exact_sql, data_dir))
    ]
    assert collect_sorted_rows(approx_distinct_raters(spark, data_dir)) == expected


def test_most_rated_movies(spark, data_dir):
    assert_frequent_values(
        collect_sorted_rows(approx_most_rated(spark, data_dir)),
        read_valid_ratings(data_dir).movie_id,
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 600_000, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, id % 211 * (id % 2), id) AS x"
    )
    actual = collect_sorted_rows(
        find_frequent_values(df, "x", MOST_RATED_SHARE, MOST_RATED_ERROR)
    )
    assert actual
    assert_frequent_values(actual, df.toArrow()["x"].to_pandas())


def test_bootstrap_interval_matches_normal_approximation_and_is_deterministic(
    spark, sample_dir
):
    scored_pdf = run_sql(FINAL_MODEL_SQL, sample_dir).to_pandas().dropna()
    squared_errors = (scored_pdf.rating - scored_pdf.prediction) ** 2
    rmse = math.sqrt(squared_errors.mean())
    se = squared_errors.std() / (2 * rmse * math.sqrt(len(squared_errors)))

    first, second = (
        tuple(bootstrap_rmse_interval(spark, sample_dir).first()) for _ in range(2)
    )
    assert first[:2] == (len(squared_errors), pytest.approx(rmse))
    assert first[2:] == pytest.approx((rmse - 1.96 * se, rmse + 1.96 * se), abs=se)
    assert first == pytest.approx(second, abs=1e-12)


def test_poisson_cdf_covers_full_distribution():
    assert compute_poisson_cdf()[-1] == pytest.approx(1, abs=1e-15)


def test_flags_day_of_one_star_ratings_as_outlier(spark, tmp_path):
    rows = [(1, 1, 4.0, 86_400 * day) for day in range(1, 13)] + [
        (1, 1, 1.0, second) for second in range(4)
    ]
    # The mean is 3.25 and both effects are 0, so twelve residuals are 0.75 and four are -2.25.
    z_score = -2.25 * math.sqrt(4) / math.sqrt((12 * 0.75**2 + 4 * 2.25**2) / 16)
    outliers_df = unusual_rating_days(
        spark, write_tables(tmp_path, ratings=add_row_ids(rows))
    )
    assert collect_sorted_rows(outliers_df) == [
        (1, date(1970, 1, 1), 4, -2.25, pytest.approx(z_score))
    ]
