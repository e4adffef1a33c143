"""A fitted additive bias model: scoring, effect export, saving and loading."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import DEFAULT_LAMBDA, RATING_BOUNDS
from halfstar.functions.numbers import double_sql, snap_to_zero
from halfstar.functions.ratings import clamp_sql, utc_year
from halfstar.models.effects import (
    ALL_EFFECTS,
    EFFECT_KEYS,
    EffectFit,
    ModelSpec,
    join_effects,
)
from halfstar.operators.catalogue import catalogue
from halfstar.operators.frames import create_small_df, union_all
from halfstar.operators.lookup import HotKeys, Lookup
from halfstar.operators.partitions import run_concurrently
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import stash

PARAMETERS_FILE = "model.json"
EFFECT_ROW_SCHEMA = "effect_name STRING, group_value STRING, n BIGINT, effect DOUBLE"


@dataclass(frozen=True)
class BiasModel:
    """The global mean ``mu`` plus one lookup table per effect, with its key, ``<effect>_n`` and ``<effect>_effect``.

    ``mu`` is None if the training set was empty, in which case every prediction is null. ``lam`` is None if each
    effect has its own regularization strength.
    """

    mu: float | None
    n_train: int
    lam: float | None
    effects: Mapping[str, Lookup]
    bounds: tuple[float, float] = RATING_BOUNDS

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        movies: DataFrame | None = None,
        effects: Sequence[str] = ALL_EFFECTS,
        lam: float = DEFAULT_LAMBDA,
    ) -> BiasModel:
        """Fit on valid ratings. ``movies`` supplies the genres if ``train`` has no such column."""
        spec = ModelSpec.of(effects, lam)
        return cls.from_fit(EffectFit(train, [spec], movies), spec)

    @classmethod
    def from_fit(cls, fit: EffectFit, spec: ModelSpec) -> BiasModel:
        """Extract the model for ``spec`` from a set of variants that were fitted together."""
        tables = {}
        for effect in spec.effects:
            lookup = fit.tables[effect]
            extra_columns = (
                ["genres"]
                if effect == "movie" and "genres" in lookup.table.columns
                else []
            )
            count_sql = fit.count_sql(spec, effect)
            effect_sql = fit.effect_sql(spec, effect)
            lookup = lookup.select(
                f"{count_sql} AS {effect}_n",
                f"{effect_sql} AS {effect}_effect",
                *extra_columns,
            )
            tables[effect] = lookup.weighted(f"{effect}_n")
        lam = spec.steps[0].lam if spec.steps else 0.0
        return cls(fit.mu(spec), fit.n_train(spec), lam, tables)

    def reduced_to(self, leading_effects: Sequence[str]) -> BiasModel:
        """Return a model with only the effects that were fitted first. They do not depend on the later ones."""
        return replace(
            self, effects={effect: self.effects[effect] for effect in leading_effects}
        )

    def narrowed_to(self, df: DataFrame) -> BiasModel:
        """Prune large effect tables for a small, materialized ``df``, giving the same scores without a full shuffle."""

        def prune(lookup: Lookup) -> Lookup:
            if lookup.is_broadcast:
                return lookup
            required_keys = Lookup.build(
                df.select(*lookup.keys).distinct(), *lookup.keys
            )
            return replace(lookup, table=required_keys.sifted(lookup.table))

        return replace(
            self,
            effects={effect: prune(lookup) for effect, lookup in self.effects.items()},
        )

    def predict(self, df: DataFrame, optional: Collection[str] = ()) -> DataFrame:
        """Add the effects, their sum with ``mu`` as ``raw_prediction``, and the clamped ``prediction``.

        A key unseen in training contributes 0 for the ``optional`` effects. For the others it makes the prediction
        null, so that gaps in the training data are not silently ignored. Rows need their own ``genres`` only
        if their movie may be unseen.
        """
        terms = [
            f"coalesce({e}_effect, 0D)" if e in optional else f"{e}_effect"
            for e in self.effects
        ]
        raw_sql = " + ".join([double_sql(self.mu), *terms])
        return (
            join_effects(df, self.effects.values())
            .selectExpr("*", f"{raw_sql} AS raw_prediction")
            .selectExpr(
                "*", f"{clamp_sql('raw_prediction', self.bounds)} AS prediction"
            )
        )

    def serve(
        self, df: DataFrame, movies: DataFrame, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Run :meth:`predict` for any user, movie and ``ts``. Unseen keys contribute 0.

        ``skewed_like`` is a cheaper DataFrame with the same hot user and movie keys, for when ``df`` is costly to read.
        """
        with_year = df.withColumn("rating_year", utc_year())
        skew_source = df if skewed_like is None else skewed_like
        return self.predict_new(
            catalogue(movies, "genres").attach(with_year, skew_source), skew_source
        )

    def predict_new(
        self, df: DataFrame, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Run :meth:`predict` on out-of-sample rows, which may have unseen keys and different key skew."""

        def sample_hot_keys(key: str) -> HotKeys | None:
            return (
                HotKeys.sampled(skewed_like, key)
                if skewed_like and key in skewed_like.columns
                else None
            )

        lookups = {
            effect: lookup.expecting(sample_hot_keys(*lookup.keys))
            for effect, lookup in self.effects.items()
        }
        return replace(self, effects=lookups).predict(df, optional=ALL_EFFECTS)

    def remainders(self, train: DataFrame) -> DataFrame:
        """Return ``user_id, movie_id, remainder``: the mean residual of each user-movie pair."""
        pairs = self.predict(train).groupBy("user_id", "movie_id")
        return stash(pairs.agg(F.expr("avg(rating - raw_prediction) AS remainder")))

    def latest_year_effect(self) -> float:
        """Return the effect of the latest training year, used as a proxy for future ratings."""
        if "year" not in self.effects:
            return 0.0
        latest = self.effects["year"].table.orderBy(F.desc("rating_year")).first()
        return latest.year_effect if latest else 0.0

    def effect_rows(self, with_mu: bool = True) -> DataFrame:
        """Return all effects as one table of ``effect_name, group_value, n, effect``."""
        effect_dfs = [
            lookup.table.selectExpr(
                f"'{effect}' AS effect_name",
                f"CAST({EFFECT_KEYS[effect]} AS STRING) AS group_value",
                f"{effect}_n AS n",
                f"{effect}_effect AS effect",
            )
            for effect, lookup in self.effects.items()
        ]
        if with_mu and self.n_train:
            mu_row = ("mu", "all", self.n_train, self.mu)
            effect_dfs.append(
                create_small_df(effect_dfs[0].sparkSession, [mu_row], EFFECT_ROW_SCHEMA)
            )
        return union_all(effect_dfs).withColumn("effect", snap_to_zero("effect"))

    def save(self, folder: Folder) -> None:
        """Atomically publish ``model.json`` and one Parquet table per effect."""
        folder.publish(self._write)

    @classmethod
    def load(cls, folder: Folder) -> BiasModel:
        parameters = (folder / PARAMETERS_FILE).read_json()
        effects = {}
        for effect, stats in parameters["effects"].items():
            lookup = Lookup(
                (folder / f"{effect}_effects").read_table(),
                (EFFECT_KEYS[effect],),
                **stats,
            )
            effects[effect] = lookup.counting(f"{effect}_n").weighted(f"{effect}_n")
        bounds = tuple(parameters["bounds"])
        return cls(
            parameters["mu"], parameters["n_train"], parameters["lam"], effects, bounds
        )

    @classmethod
    def stage(cls, folder: Folder, fit: Callable[[], BiasModel]) -> BiasModel:
        """Load the saved model, fitting and publishing it first if no earlier run completed it."""
        if not folder.exists():
            fit().save(folder)
        return cls.load(folder)

    def _write(self, folder: Folder) -> None:
        table_stats = {
            effect: {
                "n_rows": lookup.n_rows,
                "n_bytes": lookup.n_bytes,
                "has_null_key": lookup.has_null_key,
            }
            for effect, lookup in self.effects.items()
        }
        parameters = {
            "mu": self.mu,
            "lam": self.lam,
            "bounds": self.bounds,
            "n_train": self.n_train,
        }
        (folder / PARAMETERS_FILE).write_json({**parameters, "effects": table_stats})
        run_concurrently(
            folder.spark,
            lambda effect: (folder / f"{effect}_effects").write_table(
                self.effects[effect].table
            ),
            self.effects,
        )
