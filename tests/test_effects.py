"""Tests for the additive model on eight hand-checkable ratings, and for its jointly fitted variant."""

import pytest

from halfstar.models.bias import BiasModel
from halfstar.models.effects import ALL_EFFECTS, ModelSpec
from halfstar.operators.frames import create_small_df
from halfstar.plans.fitting import converged_effects
from halfstar.storage.folder import Folder
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import read_valid_ratings

TRAIN = [
    (1, 10, 5.0, 1999),
    (1, 20, 5.0, 2000),
    (2, 10, 4.5, 1999),
    (2, 30, 1.0, 2000),
    (3, 20, 1.0, 1999),
    (3, 10, 4.0, 2000),
    (4, 20, 4.5, 2000),
    (4, 30, 2.0, 1999),
]
TEST = [(1, 30, 2.5, 1999), (2, 20, 3.0, 2000), (3, 30, 0.5, 1999), (4, 10, 5.0, 2000)]

# Expected effects (sorted by key) and raw predictions for each lam, derived using exact fractions.
EXPECTED_EFFECTS = {
    0: {
        "movie": [1.125, 0.125, -1.875],
        "user": [1, -0.25, -1.5, 0.75],
        "genres": [0.083333, -0.25],
        "year": [-0.375, 0.375],
        "raw": [1.875, 3.708333, -0.625, 5.708333],
    },
    2: {
        "movie": [0.675, 0.075, -0.9375],
        "user": [0.625, -0.246875, -0.625, 0.153125],
        "genres": [0.199219, -0.4453125],
        "year": [-0.257682, 0.175651],
        "raw": [2.359505, 3.577995, 1.109505, 4.577995],
    },
}


def ratings(spark, rows):
    return create_small_df(
        spark, rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rating_year INT"
    )


@pytest.fixture(scope="module")
def movies(spark):
    return create_small_df(
        spark, [(10, "A|B"), (20, "A|B"), (30, "C")], "movie_id BIGINT, genres STRING"
    )


@pytest.fixture(scope="module")
def model(spark, movies):
    return BiasModel.fit(ratings(spark, TRAIN), movies, lam=0)


@pytest.mark.parametrize("lam", EXPECTED_EFFECTS)
def test_effects_and_predictions(spark, movies, lam):
    model = BiasModel.fit(ratings(spark, TRAIN), movies, lam=lam)
    assert model.mu == 3.375
    effect_rows = collect_sorted_rows(model.effect_rows())
    for effect in ALL_EFFECTS:
        assert [row[-1] for row in effect_rows if row[0] == effect] == pytest.approx(
            EXPECTED_EFFECTS[lam][effect], abs=1e-6
        )
    predictions = collect_sorted_rows(
        model.predict(ratings(spark, TEST)).select("user_id", "raw_prediction")
    )
    assert [raw for _, raw in predictions] == pytest.approx(
        EXPECTED_EFFECTS[lam]["raw"], abs=1e-6
    )


def test_unseen_year_predicts_null_unless_effect_is_optional(spark, model):
    unseen_df = ratings(spark, [(1, 30, 3.0, 2024)])
    assert model.predict(unseen_df).first().prediction is None
    assert model.predict(
        unseen_df, optional=["year"]
    ).first().prediction == pytest.approx(2.25)


def test_model_save_load_round_trip(spark, model, tmp_path):
    folder = Folder(spark, str(tmp_path / "model"))
    model.save(folder)
    loaded = BiasModel.load(folder)
    assert (loaded.mu, loaded.lam, loaded.bounds, loaded.n_train) == (
        3.375,
        0,
        (0.5, 5),
        8,
    )
    assert_same_rows(
        loaded.predict(ratings(spark, TEST)), model.predict(ratings(spark, TEST))
    )


@pytest.mark.parametrize(
    "effects, lam", [(["user", "movie"], 1), (["weekday"], 1), (["movie"], -1)]
)
def test_model_spec_rejects_invalid_parameters(effects, lam):
    with pytest.raises(ValueError):
        ModelSpec.of(effects, lam)


def test_converged_movie_and_user_effects_are_conditionally_optimal(spark, data_dir):
    result = converged_effects(spark, data_dir).toPandas()
    effects = {
        side: group.set_index("member_id").sort_index()
        for side, group in result.groupby("side")
    }
    history = read_valid_ratings(data_dir)
    for side, other in (("movie", "user"), ("user", "movie")):
        residual = (
            history.rating
            - history.rating.mean()
            - history[f"{other}_id"].map(effects[other].effect)
        )
        totals = residual.groupby(history[f"{side}_id"]).agg(["sum", "count"])
        assert effects[side].n.to_dict() == totals["count"].to_dict()
        assert (
            totals["sum"] / (totals["count"] + 4.5) - effects[side].effect
        ).abs().max() < 0.001
