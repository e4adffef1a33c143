"""Test variance components against a row-by-row reference likelihood, and calibration against its guarantees."""

import json
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.models.calibration import Calibration, isotonic_means
from halfstar.models.shrinkage import estimate_variance_components
from halfstar.operators.frames import create_small_df
from halfstar.plans.holdouts import three_way_split
from halfstar.plans.serving import score_requested_pairs
from halfstar.plans.uncertainty import (
    calibrated_predictions,
    empirical_bayes_effects,
    empirical_bayes_forecasts,
)
from halfstar.storage.folder import Folder
from tests.support.compare import (
    assert_same_rows,
    assert_same_values,
    collect_sorted_rows,
)
from tests.support.pandas_site import (
    EFFECT_KEYS,
    ReferenceModel,
    ReferenceDataset,
    concat_with_labels,
)
from tests.support.tables import to_arrival_time, add_row_ids, write_tables


def compute_deviance(
    groups: list[np.ndarray], effect_var: float, noise_var: float
) -> float:
    """Return -2 * log-likelihood, computed by predicting each residual from the earlier ones in its group."""
    total = 0.0
    for group in groups:
        posterior_var = (
            effect_var * noise_var / (noise_var + np.arange(len(group)) * effect_var)
        )
        prediction_error = (
            group - posterior_var * (np.cumsum(group) - group) / noise_var
        )
        total += (
            np.log(posterior_var + noise_var)
            + prediction_error**2 / (posterior_var + noise_var)
        ).sum()
    return total


def estimate_group_variances(groups: list[np.ndarray]) -> tuple[float, float]:
    between_ss = np.array([group.sum() ** 2 / len(group) for group in groups])
    within_ss = sum(len(group) * group.var() for group in groups)
    return estimate_variance_components(
        np.array(list(map(len, groups))), np.ones(len(groups)), between_ss, within_ss
    )


def test_effects_are_derived_from_maximum_likelihood_variances(
    spark, odd_dir, tmp_path, either_join
):
    actual = empirical_bayes_effects(spark, odd_dir, str(tmp_path)).toArrow()
    dataset = ReferenceDataset(odd_dir)
    model = ReferenceModel(dataset.ratings, effects=())
    effect_tables = {}
    for effect, key in EFFECT_KEYS.items():
        effect_row = next(
            row for row in actual.to_pylist() if row["effect_name"] == effect
        )
        effect_var = effect_row["effect_var"]
        noise_var = effect_row["noise_var"]
        residuals = (dataset.ratings.rating - model.raw(dataset.ratings)).groupby(
            dataset.ratings[key], dropna=False
        )
        groups = [rows.to_numpy() for _, rows in residuals]
        grid = product(
            [0, 0.01, 0.99 * effect_var, 1.01 * effect_var + 1e-5],
            np.array([0.99, 1, 1.01]) * noise_var,
        )
        assert (
            compute_deviance(groups, effect_var, noise_var)
            <= min(compute_deviance(groups, *point) for point in grid) + 1e-9
        )

        lam = noise_var / effect_var if effect_var else np.inf
        model.refit(effect, dataset.ratings, lam)
        table = model.effects[effect].assign(
            effect_var=effect_var, noise_var=noise_var, lam=effect_row["lam"] and lam
        )
        effect_tables[effect] = table.assign(
            group_value=table.index.astype("string"),
            se=np.sqrt(noise_var / (table.n + lam)),
        )
    expected = concat_with_labels(
        "effect_name",
        {name: pdf.astype({"lam": float}) for name, pdf in effect_tables.items()},
    )
    assert_same_values(
        actual,
        expected.eval("effect_low = effect - 2 * se\neffect_high = effect + 2 * se"),
    )

    scored_df = score_requested_pairs(spark, odd_dir, model_dir=str(tmp_path / "model"))
    assert_same_values(
        scored_df.drop("n_effects").toArrow(), model.score(dataset.requests, 0)
    )


def test_recovers_simulated_variances_and_intervals_cover_true_effects(spark, tmp_path):
    rng = np.random.default_rng(0)
    true_effects = rng.normal(0, 0.3, 2000)
    movie_ids = rng.integers(0, 2000, 12_000)
    ratings = np.clip(
        2.75 + true_effects[movie_ids] + rng.normal(0, 0.5, len(movie_ids)), 0.5, 5
    )
    data_dir = write_tables(
        tmp_path,
        ratings=add_row_ids(
            zip(range(len(movie_ids)), movie_ids, ratings, 0 * movie_ids)
        ),
    )
    effects = dict(
        list(empirical_bayes_effects(spark, data_dir).toPandas().groupby("effect_name"))
    )
    movie_effects = effects.pop("movie")
    assert (
        movie_effects.effect_var.max(),
        movie_effects.noise_var.max(),
    ) == pytest.approx((0.09, 0.25), rel=0.1)
    expected = pd.Series(
        true_effects[movie_effects.group_value.astype(int)], movie_effects.index
    )
    assert (
        0.93
        < expected.between(movie_effects.effect_low, movie_effects.effect_high).mean()
        < 0.98
    )
    assert all(
        rows.lam.isna().all() and not rows[["effect", "se"]].any(axis=None)
        for rows in effects.values()
    )


def test_forecasts_sum_posterior_variances_of_stored_effects(
    spark, odd_dir, tmp_path, no_broadcast
):
    effects = empirical_bayes_effects(spark, odd_dir, str(tmp_path)).toPandas()
    dataset = ReferenceDataset(odd_dir)
    fitted = effects.groupby("effect_name").first().fillna({"lam": np.inf})
    model = ReferenceModel(dataset.ratings, lams=fitted.lam.to_dict())
    posterior_var = 0.0
    for effect, params in fitted.iterrows():
        n = np.nan_to_num(model.part(dataset.events, effect, "n"))
        posterior_var += (
            params.effect_var
            * params.noise_var
            / (params.noise_var + n * params.effect_var)
        )
    expected = model.score(dataset.events, 0).assign(
        known_user=dataset.events.user_id.isin(dataset.ratings.user_id),
        known_movie=dataset.events.movie_id.isin(dataset.ratings.movie_id),
        effects_se=np.sqrt(posterior_var),
        rating_se=np.sqrt(posterior_var + fitted.noise_var["user"]),
        fixed_prediction=ReferenceModel(dataset.ratings)
        .score(dataset.events, 0)
        .prediction,
    )
    assert_same_values(
        empirical_bayes_forecasts(spark, odd_dir, effects_dir=str(tmp_path)).toArrow(),
        expected,
    )


def test_forecast_rmse_matches_expected_rmse_on_simulated_effects(spark, tmp_path):
    rng = np.random.default_rng(0)
    user_effects = rng.normal(0, 0.4, 3000)
    movie_effects = rng.normal(0, 0.3, 600)

    def simulate_ratings(n: int, n_users: int, n_movies: int) -> list[tuple]:
        user_ids = rng.integers(0, n_users, n)
        movie_ids = rng.integers(0, n_movies, n)
        ratings = np.clip(
            2.75
            + user_effects[user_ids]
            + movie_effects[movie_ids]
            + rng.normal(0, 0.4, n),
            0.5,
            5,
        )
        return add_row_ids(zip(user_ids, movie_ids, ratings, 0 * user_ids))

    # Half of the feed's users and movies are absent from the history (cold start).
    history = simulate_ratings(9000, 1500, 300)
    feed = [(*row, to_arrival_time(0)) for row in simulate_ratings(12_000, 3000, 600)]
    empirical_bayes_forecasts(
        spark,
        write_tables(tmp_path, ratings=history, rating_feed=feed),
        str(tmp_path / "out"),
    )
    accuracy = pd.read_parquet(tmp_path / "out/accuracy").set_index(
        ["known_user", "known_movie"]
    )
    assert (
        len(accuracy) == 4
        and accuracy.n.sum() == len(feed)
        and accuracy.coverage.between(0.93, 0.98).all()
    )
    assert np.allclose(accuracy.rmse, accuracy.expected_rmse, rtol=0.08)
    warm = accuracy.loc[True, True]
    cold = accuracy.loc[False, False]
    assert warm.rmse < warm.fixed_rmse and cold.expected_rmse > 1.3 * warm.expected_rmse


def test_finds_global_maximum_of_bimodal_likelihood():
    grid = list(product([0, *np.geomspace(1e-3, 100, 40)], np.geomspace(0.3, 5, 25)))
    estimates = []
    for outlier in (3.0, 6.0):
        groups = [
            np.tile([1.0, -1.0], 20),
            np.tile([1.0, -1.0], 20),
            np.array([outlier]),
        ]
        estimates.append(estimate_group_variances(groups))
        assert compute_deviance(groups, *estimates[-1]) <= min(
            compute_deviance(groups, *point) for point in grid
        )
    assert estimates[0].effect_var == 0 and estimates[1].effect_var > 5


@pytest.mark.parametrize(
    ("groups", "noise_var"),
    [
        ([[1.0], [-3.0]], 5.0),
        ([[2.0, 2.0], [-2.0]], 4.0),
        ([[0.0, 0.0]], 0.0),
        ([], 0.0),
    ],
)
def test_attributes_all_variance_to_noise_without_unique_maximum(groups, noise_var):
    assert estimate_group_variances(list(map(np.array, groups))) == (0, noise_var)


def test_intervals_have_90_percent_coverage_without_validation_leakage(
    spark, larger_dir, tmp_path
):
    splits = Folder(spark, str(tmp_path / "splits"))
    altered_splits = Folder(spark, str(tmp_path / "altered"))
    three_way_split(spark, larger_dir, splits.path)
    predictions_df = calibrated_predictions(
        spark, larger_dir, str(tmp_path / "out"), splits_dir=splits.path
    )
    rows = predictions_df.toPandas().sort_values("raw_prediction")
    coverage = rows.rating.between(rows.rating_low, rows.rating_high).mean()
    rmses = [
        np.sqrt(((rows.rating - rows[name]) ** 2).mean())
        for name in ("raw_prediction", "prediction")
    ]
    report = json.loads((tmp_path / "out/validation.json").read_text())
    assert list(report.values()) == pytest.approx([len(rows), coverage, *rmses])
    assert rows.prediction.is_monotonic_increasing and 0.88 < coverage < 0.92

    for name, rating_expr in {
        "train": "rating",
        "test": "rating",
        "validation": "0.5D",
    }.items():
        (altered_splits / name).save(
            (splits / name)
            .read_table()
            .selectExpr("* EXCEPT (rating)", f"{rating_expr} AS rating")
        )
    altered_predictions_df = calibrated_predictions(
        spark, larger_dir, splits_dir=altered_splits.path
    )
    assert_same_rows(
        altered_predictions_df.drop("rating"), predictions_df.drop("rating")
    )


def test_small_calibration_set_interpolates_and_gives_conservative_intervals(spark):
    def make_scored_df(*rows):
        return create_small_df(spark, rows, "raw_prediction DOUBLE, rating DOUBLE")

    query_df = make_scored_df((0.5, None), (2.005, None), (2.5, None), (5.0, None))
    calibration_df = make_scored_df((2.0, 1.0), (3.0, 4.5), (3.004, 3.5), (4.0, 1.0))
    calibration = Calibration.fit(calibration_df)
    assert [
        row[2] for row in collect_sorted_rows(calibration.apply(query_df))
    ] == pytest.approx([1.0, 1.02, 2.0, 3.0])
    assert (
        calibration.radius == 4.5
        and Calibration.fit(calibration_df, Fraction(3, 5)).radius == 1.5
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            Calibration.fit(make_scored_df()).apply(query_df)
        )
    ][1] == (2.005, 0.5, 5.0)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 5), st.integers(0, 20)), min_size=1, max_size=9)
)
def test_isotonic_means_match_max_min_formula(groups):
    counts, totals = np.array(groups).T
    n = len(groups)

    def pooled_mean(first: int, last: int) -> float:
        return totals[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(
            min(pooled_mean(first, last) for last in range(i, n))
            for first in range(i + 1)
        )
        for i in range(n)
    ]
    assert isotonic_means(counts, totals) == pytest.approx(expected)
