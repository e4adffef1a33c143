"""Tests for fuzzy title matching and change point detection against brute-force references."""

import random
import re
from datetime import date
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.operators import edit_join
from halfstar.operators.duplicates import find_matching_titles
from halfstar.operators.frames import create_small_df
from halfstar.operators.periods import TIE_TOLERANCE, find_optimal_starts
from halfstar.plans.screening import duplicate_catalogue_entries, rating_change_points
from tests.support.compare import assert_same_values, collect_sorted_rows
from tests.support.pandas_site import (
    MOVIE_USER_EFFECTS,
    ReferenceModel,
    ReferenceDataset,
)
from tests.support.plans import get_plan_text
from tests.support.tables import add_row_ids, read_rows, write_tables
from tests.support.titles import compare_titles_pairwise


def test_duplicates_match_pairwise_comparison(spark, larger_dir, odd_dir):
    for data_dir in (larger_dir, odd_dir):
        expected = compare_titles_pairwise(read_rows(data_dir, "movies"))
        assert (
            expected
            and collect_sorted_rows(duplicate_catalogue_entries(spark, data_dir))
            == expected
        )


@pytest.mark.parametrize("bucket_names", [1, 128])
def test_title_matching_finds_edits_at_any_position_for_any_bucket_size(
    spark, no_broadcast, bucket_names
):
    rng = random.Random(5)
    titles = [
        None,
        "",
        " (1999) ",
        "(1999)",
        "İLİK ΟΔΟΣ",
        "i̇li̇k οδος",
        "x (١٩٩٩)",
        "x (1999)",
    ]
    for length in (3, 4, 5, 8, 9, 10, 11, 17, 40, 300):
        original = "".join(rng.choices("abÉ😀 ", k=length))
        for _ in range(25):
            title = original
            for _ in range(rng.randrange(3)):
                position = rng.randint(0, len(title))
                title = (
                    title[:position]
                    + rng.choice(["", "a", "é", "😀"])
                    + title[position + rng.randrange(2) :]
                )
            titles.append(title + rng.choice(["", "", " (2001)", "(2002)  "]))
    movies = list(zip(rng.sample(range(-500, 500), len(titles)), titles))
    matches_df = find_matching_titles(
        create_small_df(spark, movies, "movie_id BIGINT, title STRING"), bucket_names
    )
    assert collect_sorted_rows(matches_df) == compare_titles_pairwise(movies)


def test_shared_prefixes_and_repeated_titles_avoid_quadratic_comparisons(
    spark, monkeypatch
):
    comparison_counts = []
    original_compare = edit_join._compared

    def count_comparisons(bucketed_df):
        side_counts_df = (
            bucketed_df.selectExpr(
                "bucket", "INT(max_distance IS NULL) AS guest", "1 - guest"
            )
            .groupBy("bucket")
            .sum()
        )
        comparison_counts.extend(
            n_probe * n_indexed
            for *_, n_probe, n_indexed in side_counts_df.drop("sum(bucket)").collect()
        )
        assert not re.search(
            "Cartesian|NestedLoop", get_plan_text(original_compare(bucketed_df))
        )
        return original_compare(bucketed_df)

    monkeypatch.setattr(edit_join, "_compared", count_comparisons)
    title_expr = "IF(id < 3000, 'The Long Kelp Saga, part ' || left(md5(STRING(id)), 8), 'Flood (2000)') AS title"
    matches_df = find_matching_titles(
        spark.range(100_000).selectExpr("id AS movie_id", title_expr)
    )
    assert (
        matches_df.where(
            "n_matches = 96999 AND closest_id = IF(movie_id = 3000, 3001, 3000)"
        ).count()
        == 97_000
    )
    assert sum(comparison_counts) < 3000**2 / 10


def compute_segmentation_cost(
    starts: tuple, counts: np.ndarray, totals: np.ndarray, period_cost: float
) -> float:
    return (
        len(starts) * period_cost
        - (np.add.reduceat(totals, starts) ** 2 / np.add.reduceat(counts, starts)).sum()
    )


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 3), st.integers(-2, 2)), min_size=1, max_size=8),
    st.sampled_from([0, 0.5, 2 / 3, 1, 2]),
    st.sampled_from([1, 0.000937]),
)
def test_optimal_segmentation_matches_brute_force_including_ties(
    days, period_cost, scale
):
    counts, means = np.array(days).T
    args = counts, counts * means * scale, period_cost * scale**2
    segmentations = [
        (0, *splits)
        for n_splits in range(len(days))
        for splits in combinations(range(1, len(days)), n_splits)
    ]
    min_cost = min(compute_segmentation_cost(starts, *args) for starts in segmentations)
    assert tuple(find_optimal_starts(*args)) == next(
        starts
        for starts in segmentations
        if compute_segmentation_cost(starts, *args) <= min_cost + TIE_TOLERANCE
    )


@pytest.mark.parametrize("penalty", [0.5, 2.0])
def test_change_points_match_unpruned_search(spark, data_dir, penalty):
    ratings = ReferenceDataset(data_dir).ratings
    ratings = ratings.assign(
        residual=ratings.rating
        - ReferenceModel(ratings, MOVIE_USER_EFFECTS).raw(ratings)
    )
    daily_stats = ratings.groupby("rating_date").residual.agg(["count", "sum"])
    period_cost = penalty * ratings.residual.var(ddof=0) * np.log(len(ratings))
    cum_count, cum_sum = (
        np.append(0, daily_stats[name].cumsum()) for name in daily_stats
    )
    min_costs, segmentations = np.zeros(1), [[]]
    for end in range(1, len(daily_stats) + 1):
        costs = (
            min_costs
            + period_cost
            - (cum_sum[end] - cum_sum[:end]) ** 2 / (cum_count[end] - cum_count[:end])
        )
        min_costs = np.append(min_costs, costs.min())
        segmentations = [
            *segmentations,
            [*segmentations[costs.argmin()], costs.argmin()],
        ]
    periods = ratings.groupby(
        daily_stats.index[segmentations[-1]].searchsorted(ratings.rating_date, "right")
    )
    expected = periods.rating_date.agg(first_date="min", last_date="max", n="size")
    expected = expected.assign(
        avg_rating=periods.rating.mean(), avg_residual=periods.residual.mean()
    )
    assert_same_values(
        rating_change_points(spark, data_dir, penalty=penalty).toArrow(), expected
    )


def test_detects_injected_level_shift_and_ignores_change_in_movie_mix(spark, tmp_path):
    rng, rows = random.Random(0), []
    for day, user in product(range(90), range(30)):
        movie = rng.randrange(5) + 5 * (10 <= day < 40)
        rows.append(
            (
                user,
                movie,
                2 + (movie >= 5) + 0.5 * (day >= 59 and movie < 5) + rng.random(),
                86_400 * day,
            )
        )
    periods = collect_sorted_rows(
        rating_change_points(
            spark, write_tables(tmp_path / "shift", ratings=add_row_ids(rows))
        )
    )
    assert periods[-1][:2] == (date(1970, 3, 1), date(1970, 3, 31))
    pre_shift_dir = write_tables(
        tmp_path / "early", ratings=add_row_ids(rows[: 59 * 30])
    )
    assert rating_change_points(spark, pre_shift_dir).count() == 1
