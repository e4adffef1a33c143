"""Empirical Bayes estimation of each effect's shrinkage from the ratings, without a grid search or holdout set.

Each residual is modelled as its group's random effect plus noise, both zero-mean normal. The posterior mean of an
effect is then the usual shrunken mean, with ``lam = noise variance / effect variance``.

The likelihood of these variances needs only a few sufficient statistics per group *size*. The distinct sizes sum to at
most the number of ratings, so there are at most ``sqrt(2 * ratings)`` of them, and the search never rescans the ratings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import double_sql
from halfstar.models.bias import BiasModel
from halfstar.models.effects import EFFECT_KEYS, join_effects
from halfstar.operators.frames import collect_aggregates, create_small_df
from halfstar.operators.lookup import Lookup
from halfstar.operators.profiles import BAND_STD_ERRORS
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import checkpoint

VARIANCES_FILE = "variances.json"

# Variances below this are floating-point rounding error and are treated as zero.
VARIANCE_EPSILON = 1e-12

# Effect-to-noise variance ratios. Local maxima of the likelihood are found by bisection between adjacent grid points.
VARIANCE_RATIO_GRID = np.append(0, np.logspace(-16, 16, 321))
BISECTION_STEPS = 50


class VarianceComponents(NamedTuple):
    effect_var: float
    noise_var: float

    @property
    def lam(self) -> float | None:
        """The shrinkage parameter, or None if the effect variance is zero and shrinkage would be infinite."""
        return self.noise_var / self.effect_var if self.effect_var else None


def estimate_variance_components(
    sizes: np.ndarray, n_groups: np.ndarray, ss_between: np.ndarray, ss_within: float
) -> VarianceComponents:
    """Return the variances that maximize the marginal likelihood, which may have several local maxima.

    ``n_groups`` and ``ss_between`` give the group count and between-group sum of squares per size. If the within-group
    sum of squares ``ss_within`` is zero, as with singleton groups, there is no unique maximum and all variance is noise.
    """
    n = float(sizes @ n_groups)
    if ss_within <= VARIANCE_EPSILON * n:
        return VarianceComponents(0.0, float(ss_between.sum() / n) if n else 0.0)

    def noise_variance(ratio: float) -> float:
        return float(ss_within + (ss_between / (1 + sizes * ratio)).sum()) / n

    def deviance(ratio: float) -> float:
        return n * np.log(noise_variance(ratio)) + n_groups @ np.log1p(sizes * ratio)

    def is_likelihood_increasing(ratio: float) -> bool:
        inflation = 1 + sizes * ratio
        return (sizes / inflation) @ (
            ss_between / inflation / noise_variance(ratio) - n_groups
        ) > 0

    local_maxima = [0.0]
    increasing = np.array(list(map(is_likelihood_increasing, VARIANCE_RATIO_GRID)))
    for index in np.flatnonzero(increasing[:-1] & ~increasing[1:]):
        low, high = VARIANCE_RATIO_GRID[index : index + 2].tolist()
        for _ in range(BISECTION_STEPS):
            middle = (low + high) / 2
            low, high = (
                (middle, high) if is_likelihood_increasing(middle) else (low, middle)
            )
        local_maxima.append(low)
    best_ratio = min(local_maxima, key=deviance)
    return VarianceComponents(
        best_ratio * noise_variance(best_ratio), noise_variance(best_ratio)
    )


@dataclass(frozen=True)
class EmpiricalBayesModel:
    """An additive model in which each effect is shrunk according to its own ``variances``."""

    model: BiasModel
    variances: Mapping[str, VarianceComponents]

    @classmethod
    def fit(cls, ratings: DataFrame, movies: DataFrame) -> EmpiricalBayesModel:
        """Fit the movie, user, genres and year effects sequentially, in three passes over valid ratings."""
        tables, variances = {}, {}

        def fit_effect(effect: str, groups: DataFrame) -> None:
            tables[effect], variances[effect] = _fit_shrunk_effect(effect, groups)

        residuals = _to_singleton_groups(ratings)
        by_movie = checkpoint(
            merge_residual_groups(residuals, "movie_id").join(
                movies.select("movie_id", "genres"), "movie_id", "left"
            )
        )
        n_train, mu = collect_aggregates(
            by_movie, ["coalesce(sum(n), 0)", "sum(total) / sum(n)"]
        )
        fit_effect("movie", _subtract_from_residuals(by_movie, double_sql(mu)))

        fitted_sql = f"{double_sql(mu)} + movie_effect"
        fit_effect(
            "user",
            merge_residual_groups(
                _subtract_from_residuals(
                    _to_singleton_groups(tables["movie"].attach(ratings)), fitted_sql
                ),
                "user_id",
            ),
        )

        residuals = _subtract_from_residuals(
            _to_singleton_groups(join_effects(ratings, tables.values())),
            f"{fitted_sql} + user_effect",
        )
        by_genres_year = checkpoint(
            merge_residual_groups(residuals, "genres", "rating_year")
        )
        fit_effect("genres", merge_residual_groups(by_genres_year, "genres"))
        fit_effect(
            "year",
            merge_residual_groups(
                _subtract_from_residuals(
                    tables["genres"].attach(by_genres_year), "genres_effect"
                ),
                "rating_year",
            ),
        )
        return cls(BiasModel(mu, n_train, None, tables), variances)

    def effect_rows(self) -> DataFrame:
        """Return every effect with its variances, ``lam``, posterior standard deviation ``se`` and credible interval."""
        effects = self.model.effect_rows(with_mu=False)
        schema = "effect_name STRING, effect_var DOUBLE, noise_var DOUBLE, lam DOUBLE"
        variances_df = create_small_df(
            effects.sparkSession,
            [
                (name, *components, components.lam)
                for name, components in self.variances.items()
            ],
            schema,
        )
        effects = effects.join(F.broadcast(variances_df), "effect_name")
        return effects.withColumn(
            "se", F.expr("coalesce(sqrt(noise_var / (n + lam)), 0D)")
        ).selectExpr(
            *(
                "effect_name",
                "group_value",
                "n",
                "effect_var",
                "noise_var",
                "lam",
                "effect",
                "se",
            ),
            f"effect - {BAND_STD_ERRORS} * se AS effect_low",
            f"effect + {BAND_STD_ERRORS} * se AS effect_high",
        )

    def serve(self, df: DataFrame, movies: DataFrame) -> DataFrame:
        """Run :meth:`BiasModel.serve` and add standard errors for the summed effects and for a new rating.

        ``effects_se`` sums the posterior variances, assuming independence. An unseen key contributes the full prior
        variance of its effect. ``rating_se`` adds the noise variance of the user step, because later steps see
        residuals that the user effects were already fitted to, and so underestimate it.
        """
        posterior_variances = (
            f"coalesce({double_sql(components.noise_var)} / (coalesce({effect}_n, 0) + {double_sql(components.lam)}), 0D)"
            for effect, components in self.variances.items()
        )
        predictions = self.model.serve(df, movies).withColumn(
            "effects_se", F.sqrt(F.expr(" + ".join(posterior_variances)))
        )
        return predictions.withColumn(
            "rating_se",
            F.sqrt(F.col("effects_se") ** 2 + self.variances["user"].noise_var),
        )

    def save(self, folder: Folder) -> None:
        """Publish ``variances.json``, then a ``model`` that can be served like any other additive model."""
        payload = {
            effect: components._asdict()
            for effect, components in self.variances.items()
        }
        (folder / VARIANCES_FILE).publish(lambda staging: staging.write_json(payload))
        self.model.save(folder / "model")

    @classmethod
    def load(cls, folder: Folder) -> EmpiricalBayesModel:
        variances = {
            effect: VarianceComponents(**fields)
            for effect, fields in (folder / VARIANCES_FILE).read_json().items()
        }
        return cls(BiasModel.load(folder / "model"), variances)

    @classmethod
    def stage(
        cls, folder: Folder, fit_fn: Callable[[], EmpiricalBayesModel]
    ) -> EmpiricalBayesModel:
        """Load the saved model, fitting and publishing it first if no previous run completed it."""
        if not (folder / "model").exists():
            fit_fn().save(folder)
        return cls.load(folder)


def merge_residual_groups(groups: DataFrame, *keys: str) -> DataFrame:
    """Merge residual groups by ``keys``, summing their sufficient statistics ``n``, ``total`` and ``squares``."""
    return groups.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
    )


def _to_singleton_groups(ratings: DataFrame) -> DataFrame:
    """Represent each rating as a group of size one."""
    return ratings.selectExpr(
        "*", "1L AS n", "rating AS total", "rating * rating AS squares"
    )


def _subtract_from_residuals(groups: DataFrame, offset_sql: str) -> DataFrame:
    """Update each group's statistics to reflect subtracting a SQL expression from every residual."""
    n = F.col("n")
    total = F.col("total")
    offset = F.expr(offset_sql)
    squares = F.col("squares") - offset * (2 * total - n * offset)
    return groups.withColumns({"total": total - n * offset, "squares": squares})


def _fit_shrunk_effect(
    effect: str, groups: DataFrame
) -> tuple[Lookup, VarianceComponents]:
    lookup = Lookup.build(groups, EFFECT_KEYS[effect]).counting("n")
    aggregates = (
        "count(*)",
        "sum(total * total / n)",
        "sum(squares - total * total / n)",
    )
    *stats_by_size, ss_within = map(
        np.asarray,
        lookup.table.groupBy("n").agg(*map(F.expr, aggregates)).toArrow().columns,
    )
    variances = estimate_variance_components(*stats_by_size, ss_within.sum())
    passthrough_columns = ["genres"] if effect == "movie" else []
    effect_sql = f"coalesce(total / (n + {double_sql(variances.lam)}), 0D)"
    effects = lookup.select(
        f"n AS {effect}_n", f"{effect_sql} AS {effect}_effect", *passthrough_columns
    )
    return effects.weighted(f"{effect}_n"), variances
