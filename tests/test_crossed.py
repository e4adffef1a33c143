"""Tests for the crossed random-effects model against reference EM on synthetic data with known variances."""

import numpy as np
import pandas as pd
import pytest

from halfstar.models.crossed import fit_crossed_effects
from halfstar.models.shrinkage import EmpiricalBayesModel
from halfstar.operators.frames import create_small_df
from halfstar.plans.uncertainty import joint_bayes_effects
from halfstar.sources.tables import Tables
from halfstar.storage.folder import Folder
from tests.support.tables import MAX_ID, write_tables

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
TRUE_VARIANCES = {"movie": 0.2, "user": 0.35, "noise": 0.3}


def make_synthetic_ratings(n: int = 12_000) -> pd.DataFrame:
    """Generate skewed ratings: one movie and one user each account for a third of the rows, so many pairs repeat."""
    rng = np.random.default_rng(3)
    ratings = 2.75
    ids = {}
    for side, n_levels in (("user", 1500), ("movie", 600)):
        level_idx = rng.integers(1, n_levels, n) * (rng.random(n) > 1 / 3)
        ratings, ids[f"{side}_id"] = (
            ratings + rng.normal(0, TRUE_VARIANCES[side], n_levels)[level_idx],
            MAX_ID - level_idx,
        )
    return pd.DataFrame(
        {
            **ids,
            "rating": np.clip(
                ratings + rng.normal(0, TRUE_VARIANCES["noise"], n), 0.5, 5
            ),
        }
    )


def reference_em(ratings: pd.DataFrame) -> tuple[float, float, dict[str, pd.DataFrame]]:
    """Run coordinate-wise mean-field EM updates for far more iterations than convergence requires."""
    y, noise_var = ratings.rating.to_numpy(), 1.0
    sides = {
        side: np.unique(ratings[f"{side}_id"], return_inverse=True)
        for side in ("movie", "user")
    }
    mu = y.mean()
    effect_var = dict.fromkeys(sides, 1.0)
    fitted = {}
    row_vars = {}
    tables = {}
    for _ in range(3000):
        for side, (ids, level_idx) in sides.items():
            fitted[side], weight = (
                0,
                np.bincount(level_idx) + noise_var / effect_var[side],
            )
            effect = np.bincount(level_idx, y - mu - sum(fitted.values())) / weight
            posterior_var = noise_var / weight
            fitted[side], row_vars[side], effect_var[side] = (
                effect[level_idx],
                posterior_var[level_idx],
                np.mean(effect**2 + posterior_var),
            )
            tables[side] = {
                "id": ids,
                "effect": effect,
                "se": np.sqrt(posterior_var),
                "effect_var": effect_var[side],
            }
        residuals = y - sum(fitted.values())
        mu = residuals.mean()
        noise_var = residuals.var() + sum(row_vars.values()).mean()
    return mu, noise_var, {side: pd.DataFrame(table) for side, table in tables.items()}


def test_job_matches_reference_em_and_saved_model_serves_predictions(
    spark, tmp_path, no_broadcast
):
    ratings = make_synthetic_ratings()
    rows = [(*row, 0) for row in ratings.itertuples()] + [
        (-1, None, 1, 3.0, 0),
        (-2, 1, 1, float("nan"), 0),
    ]
    data_dir = write_tables(tmp_path / "site", ratings=rows)
    out_dir = str(tmp_path / "out")
    result = joint_bayes_effects(spark, data_dir, out_dir, tolerance=2e-4).toPandas()
    mu, noise_var, expected = reference_em(ratings)
    for side, table in expected.items():
        actual = result[result.effect_name == side].sort_values("group_value")
        assert list(
            map(int, actual.group_value)
        ) == table.id.tolist() and actual.n.sum() == len(ratings)
        np.testing.assert_allclose(
            actual[["effect", "se", "effect_var"]], table.drop(columns="id"), atol=3e-3
        )
        np.testing.assert_allclose(actual.noise_var, noise_var, atol=3e-4)
        np.testing.assert_allclose(
            actual.effect_var, TRUE_VARIANCES[side] ** 2, rtol=0.2
        )
    assert noise_var == pytest.approx(TRUE_VARIANCES["noise"] ** 2, rel=0.05)

    cold_start_df = create_small_df(
        spark, [(5, 5, 0)], "user_id BIGINT, movie_id BIGINT, ts BIGINT"
    )
    scored = (
        EmpiricalBayesModel.load(Folder(spark, out_dir))
        .serve(cold_start_df, Tables(spark, data_dir).movies())
        .first()
    )
    assert scored.prediction == pytest.approx(mu, abs=1e-3)
    assert scored.rating_se == pytest.approx(
        np.linalg.norm(list(TRUE_VARIANCES.values())), rel=0.05
    )


@pytest.mark.parametrize("rows", [[], [(1, 1, 3.5), (1, 2, 3.5), (2, 2, 3.5)]])
def test_constant_ratings_produce_zero_effects(spark, rows):
    fitted = fit_crossed_effects(create_small_df(spark, rows, RATINGS_SCHEMA))
    assert fitted.model.mu == (3.5 if rows else None)
    assert fitted.effect_rows().select("lam", "effect", "se").collect() == [
        (None, 0.0, 0.0)
    ] * (4 if rows else 0)


def test_rejects_invalid_tolerance(spark):
    with pytest.raises(ValueError, match="tolerance"):
        fit_crossed_effects(create_small_df(spark, [], RATINGS_SCHEMA), tolerance=0)
