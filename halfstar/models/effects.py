"""Fit additive effects for any number of model variants in three shared passes.

A model predicts ``mu`` plus one effect each for the movie, user, genres and year. The effects are fitted once,
in that order, each on the residuals of the preceding ones::

    effect(value) = sum(rating - mu - earlier effects) / (number of rows + lam)

Variants differ in their effects, ``lam`` or training rows. They are stored as columns rather than rows, so
comparing 21 variants joins and shuffles no more rows than fitting one. The tables hold sums and counts and
defer the division to scoring, so variants with identical preceding effects can share a column.

The first pass aggregates ratings by movie and the second aggregates residuals by user. The third aggregates
residuals by genres and year together, and both of those effects are derived from that small table.

Fitting many ``lam`` values makes the user table wide. If it is too large to broadcast, the ratings are bucketed by
user once, and the second and third passes both run within those buckets.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Hashable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import double_sql
from halfstar.functions.ratings import clamp_sql
from halfstar.operators.frames import collect_aggregates
from halfstar.operators.gathering import SaltedBuckets
from halfstar.operators.lookup import (
    SLOT_BYTES,
    Lookup,
    join_lookups,
    get_broadcast_threshold,
)
from halfstar.storage.scratch import checkpoint

# Key column of each effect, in fitting order.
EFFECT_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year": "rating_year",
}
ALL_EFFECTS = tuple(EFFECT_KEYS)
MOVIE_USER = ("movie", "user")
CONTEXT_EFFECTS = ("genres", "year")

ALL_ROWS = "true"

# Above this many variants, partial aggregates are so wide that shuffling the raw ratings is cheaper.
NARROW_FIT_THRESHOLD = 16

# Maximum number of movie value columns to carry on each rating through a shuffle join with the user table.
MAX_CARRIED_VALUES = 8

# Above this many distinct sums per user, bucketing the ratings by user is cheaper than shuffling the sums.
MAX_SHUFFLED_SUMS = 8


class EffectSpec(NamedTuple):
    """An effect, its regularization strength, and a SQL predicate selecting its training rows."""

    effect: str
    lam: float
    rows: str = ALL_ROWS


@dataclass(frozen=True)
class ModelSpec:
    """A model variant. ``rows`` is a SQL predicate selecting the training rows whose mean is ``mu``."""

    steps: tuple[EffectSpec, ...]
    rows: str = ALL_ROWS

    def __post_init__(self) -> None:
        if self.effects != tuple(
            effect for effect in ALL_EFFECTS if effect in self.effects
        ):
            raise ValueError(
                f"Effects must be some of {ALL_EFFECTS}, in that order, not {self.effects}"
            )
        if not all(step.lam >= 0 for step in self.steps):
            raise ValueError("lam must not be negative")

    @classmethod
    def of(cls, effects: Iterable[str], lam: float, rows: str = ALL_ROWS) -> ModelSpec:
        """Create a spec that uses the same ``lam`` and training rows for all effects."""
        return cls(
            tuple(EffectSpec(effect, float(lam), rows) for effect in effects), rows
        )

    @property
    def effects(self) -> tuple[str, ...]:
        return tuple(step.effect for step in self.steps)

    def step(self, effect: str) -> EffectSpec:
        return self.steps[self.effects.index(effect)]

    def changing(self, effect: str, **changes: object) -> ModelSpec:
        """Return a copy with ``lam`` or ``rows`` overridden for one effect."""
        steps = (
            step._replace(**changes) if step.effect == effect else step
            for step in self.steps
        )
        return ModelSpec(tuple(steps), self.rows)

    def before(self, effect: str) -> ModelSpec:
        """Return a spec with only the steps fitted before ``effect``."""
        preceding = ALL_EFFECTS[: ALL_EFFECTS.index(effect)]
        return ModelSpec(
            tuple(step for step in self.steps if step.effect in preceding), self.rows
        )


class EffectFit:
    """Effect tables for several model specs, fitted eagerly on construction.

    ``train`` holds valid ratings with the key column of every effect. It may omit ``genres`` if ``movies`` is
    given: genres are then denormalized into the movie table, which avoids joining the ratings to the catalogue.
    If all specs use all rows, pass ``train`` pre-aggregated to ``movie_id, n, stars`` as ``subtotals`` to skip
    the first pass.

    To score a DataFrame, join the tables with :meth:`attach` and select the desired prediction SQL expressions.
    """

    def __init__(
        self,
        train: DataFrame,
        specs: Sequence[ModelSpec],
        movies: DataFrame | None = None,
        subtotals: DataFrame | None = None,
    ):
        self.recipes = list(specs)
        self.tables: dict[str, Lookup] = {}
        self._columns: dict[Hashable, str] = {}
        self._by_user: SaltedBuckets | None = None
        self._fit_movies(train, movies, subtotals)
        if self._using("user"):
            self._fit_users(train)
        if context_effects := [
            effect for effect in CONTEXT_EFFECTS if self._using(effect)
        ]:
            self._fit_context(train, context_effects)

    def n_train(self, spec: ModelSpec) -> int:
        return self._totals[self._column("movie_n", spec.rows)] or 0

    def mu(self, spec: ModelSpec) -> float | None:
        """Return the mean rating of the spec's training rows, or None if there are none."""
        n = self.n_train(spec)
        return self._totals[self._column("stars", spec.rows)] / n if n else None

    def attach(self, df: DataFrame) -> DataFrame:
        if not self._by_user:
            return join_effects(df, self.tables.values())
        # Join the wide user table within its buckets, after the only other join that may shuffle the rows.
        shuffled_effects = [] if self.tables["movie"].is_broadcast else ["movie"]
        joined = join_effects(df, [self.tables[effect] for effect in shuffled_effects])
        joined = self._by_user.attach(joined, self._user_sums(), self.tables["user"])
        remaining_tables = (
            table
            for effect, table in self.tables.items()
            if effect not in (*shuffled_effects, "user")
        )
        return join_effects(joined, remaining_tables)

    def count_sql(self, spec: ModelSpec, effect: str) -> str:
        """Return SQL for the number of training rows used to estimate a row's effect."""
        return self._column(f"{effect}_n", spec.step(effect).rows)

    def effect_sql(self, spec: ModelSpec, effect: str) -> str:
        """Return SQL for a row's effect, which is null if its key was not seen in training."""
        weight = f"{self.count_sql(spec, effect)} + {double_sql(spec.step(effect).lam)}"
        return f"try_divide({self._sum_sql(spec, effect)}, {weight})"

    def unseen_sql(self, spec: ModelSpec) -> str:
        """Return a SQL predicate that is true if a row is missing any of the spec's effects."""
        return (
            "("
            + " OR ".join(f"{self._sum_sql(spec, e)} IS NULL" for e in spec.effects)
            + ")"
        )

    def raw_sql(self, spec: ModelSpec, optional: Collection[str] = ()) -> str:
        """Return SQL for ``mu`` plus the effects. Unseen keys add 0 for ``optional`` effects and otherwise yield null."""
        terms = [double_sql(self.mu(spec))]
        for effect in spec.effects:
            term = self.effect_sql(spec, effect)
            terms.append(f"coalesce({term}, 0D)" if effect in optional else term)
        return f"({' + '.join(terms)})"

    def prediction_sql(self, spec: ModelSpec, optional: Collection[str] = ()) -> str:
        """Return :meth:`raw_sql` clamped to the rating scale."""
        return clamp_sql(self.raw_sql(spec, optional))

    def _using(self, effect: str) -> list[ModelSpec]:
        return [spec for spec in self.recipes if effect in spec.effects]

    def _column(self, kind: str, cache_key: Hashable) -> str:
        """Return a column name shared by all specs that need the same quantity."""
        return self._columns.setdefault(
            (kind, cache_key), f"{kind}_{len(self._columns)}"
        )

    def _sum_column(self, spec: ModelSpec, effect: str) -> str:
        return self._column(
            f"{effect}_sum", (spec.before(effect), spec.step(effect).rows)
        )

    def _sum_sql(self, spec: ModelSpec, effect: str) -> str:
        """Return SQL for an effect's residual sum. The movie table stores raw rating sums, which compress far better."""
        if effect != "movie":
            return self._sum_column(spec, effect)
        rating_sum_col = self._column("stars", spec.step(effect).rows)
        return f"({rating_sum_col} - {self.count_sql(spec, effect)} * {double_sql(self.mu(spec))})"

    def _weight_sql(self, effect: str) -> str:
        """Return SQL for a key's training row count, summed over the distinct subsets used to fit the effect."""
        return (
            " + ".join(
                sorted({self.count_sql(spec, effect) for spec in self._using(effect)})
            )
            or "0"
        )

    def _residual_sql(self, spec: ModelSpec) -> str:
        return f"rating - {self.raw_sql(spec)}"

    def _fit_movies(
        self, train: DataFrame, movies: DataFrame | None, subtotals: DataFrame | None
    ) -> None:
        """Aggregate ratings by movie. The grand totals are used to compute ``mu``."""
        predicates = [spec.rows for spec in self.recipes]
        predicates += [spec.step("movie").rows for spec in self._using("movie")]
        agg_exprs = {
            self._column("movie_n", predicate): f"count_if({predicate})"
            for predicate in predicates
        }
        agg_exprs |= {
            self._column("stars", predicate): f"sum(IF({predicate}, rating, NULL))"
            for predicate in predicates
        }
        if subtotals is not None:
            agg_exprs = {
                self._column("movie_n", ALL_ROWS): "sum(n)",
                self._column("stars", ALL_ROWS): "sum(stars)",
            }
        table, value_exprs = (
            _aggregate_by(
                train if subtotals is None else subtotals, ["movie_id"], agg_exprs
            ),
            {},
        )
        if self._using("genres") and "genres" not in train.columns:
            if movies is None:
                raise ValueError(
                    "The genres effect needs a genres column or the movies table"
                )
            table = table.join(movies.select("movie_id", "genres"), "movie_id", "left")
            value_exprs["genres"] = "genres"
        lookup = Lookup.build(
            table, "movie_id", **{name: F.sum(name) for name in agg_exprs}
        )
        lookup = lookup.counting(
            " + ".join({self._column("movie_n", predicate) for predicate in predicates})
        )
        self._totals = lookup.totals

        for spec in self._using("movie"):
            count_col = self.count_sql(spec, "movie")
            rating_sum_col = self._column("stars", spec.step("movie").rows)
            value_exprs |= {count_col: count_col, rating_sum_col: rating_sum_col}
        lookup = lookup.select(
            *(f"{sql} AS {name}" for name, sql in value_exprs.items())
        )
        self.tables["movie"] = lookup.weighted(self._weight_sql("movie"))

    def _fit_users(self, train: DataFrame) -> None:
        movies = self.tables["movie"]
        agg_exprs = self._user_sums()
        if self._is_worth_gathering(train):
            n_rows = max(map(self.n_train, self.recipes))
            self._by_user = SaltedBuckets.of(
                train.select(self._needed(train)), "user_id", movies, n_rows
            )
            self._keep("user", self._by_user.totals(agg_exprs))
            return
        is_wide = len(self._using("user")) > NARROW_FIT_THRESHOLD
        joined = (
            movies.attach_regrouped(train, "user_id")
            if is_wide
            else movies.attach(train)
        )
        self._keep("user", _aggregate_by(joined, ["user_id"], agg_exprs))

    def _user_sums(self) -> dict[str, str]:
        return self._sums("user", "1L", lambda predicate: predicate, self._residual_sql)

    def _is_worth_gathering(self, train: DataFrame) -> bool:
        """Return whether the user table will be wide and too large to broadcast, while the ratings stay narrow."""
        n_sums = len({self._sum_column(spec, "user") for spec in self._using("user")})
        if (
            n_sums <= MAX_SHUFFLED_SUMS
            or len(_get_value_columns(self.tables["movie"])) > MAX_CARRIED_VALUES
        ):
            return False
        max_broadcast_users = get_broadcast_threshold(train.sparkSession) / (
            SLOT_BYTES * (len(self._user_sums()) + 3)
        )
        if max(map(self.n_train, self.recipes)) <= max_broadcast_users:
            return False
        return (
            collect_aggregates(train, ["approx_count_distinct(user_id)"])[0]
            > max_broadcast_users
        )

    def _needed(self, train: DataFrame) -> list[str]:
        """Return the columns that the effects or their row predicates may reference."""
        predicates = " ".join(step.rows for spec in self.recipes for step in spec.steps)
        keys = {EFFECT_KEYS[effect] for spec in self.recipes for effect in spec.effects}
        names = {"movie_id", "rating", *keys, *re.findall(r"\w+", predicates.lower())}
        return [name for name in train.columns if name.lower() in names]

    def _fit_context(self, train: DataFrame, effects: Sequence[str]) -> None:
        """Fit the genres and year effects on cells, which are ratings pre-aggregated by both keys."""
        steps = [
            (spec, spec.step(effect))
            for effect in effects
            for spec in self._using(effect)
        ]
        flags = {
            self._column("in_rows", step.rows): F.expr(step.rows) for _, step in steps
        }
        base_specs = (spec.before("genres") for spec, _ in steps)
        keys = [*(EFFECT_KEYS[effect] for effect in effects), *flags]
        cells = checkpoint(
            self._cells(
                train,
                keys,
                flags,
                {self._column("cell_sum", base): base for base in base_specs},
            )
        )

        def residual_sql(preceding: ModelSpec) -> str:
            sum_col = self._column("cell_sum", preceding.before("genres"))
            if "genres" not in preceding.effects:
                return sum_col
            return f"{sum_col} - cell_n * {self.effect_sql(preceding, 'genres')}"

        for effect in effects:
            joined = (
                self.tables["genres"].attach(cells)
                if "genres" in self.tables
                else cells
            )
            agg_exprs = self._sums(
                effect,
                "cell_n",
                lambda predicate: self._column("in_rows", predicate),
                residual_sql,
            )
            self._keep(effect, _aggregate_by(joined, [EFFECT_KEYS[effect]], agg_exprs))

    def _cells(
        self,
        train: DataFrame,
        keys: Sequence[str],
        flags: dict[str, Column],
        base_specs: dict[str, ModelSpec],
    ) -> DataFrame:
        """Compute each cell's row count (``cell_n``) and its residual sum under each of the ``base_specs``.

        Effects are additive, so if the movie table is wide, the user terms are aggregated separately. This requires
        all steps of a spec to use the same training rows, which guarantees that none of those rows lacks an effect.
        """

        def aggregate_cells(
            df: DataFrame, count_expr: str, term_sql: Callable[[ModelSpec], str]
        ) -> DataFrame:
            agg_exprs = {
                name: f"sum({term_sql(base)})" for name, base in base_specs.items()
            }
            return _aggregate_by(
                df.withColumns(flags), keys, {"cell_n": count_expr, **agg_exprs}
            )

        def negated_user_effect_sql(base: ModelSpec) -> str:
            return (
                f"-{self.effect_sql(base, 'user')}" if "user" in base.effects else "0D"
            )

        movies = self.tables["movie"]
        users = self.tables.get("user")
        if self._by_user:
            bucketed = self._by_user.attach(
                self._by_user.rows, self._user_sums(), users
            )
            return aggregate_cells(bucketed, "count(*)", self._residual_sql)
        is_uniform = all(
            step.rows == spec.rows for spec in self.recipes for step in spec.steps
        )
        if (
            not users
            or users.is_broadcast
            or len(_get_value_columns(movies)) <= MAX_CARRIED_VALUES
            or not is_uniform
        ):
            return aggregate_cells(self.attach(train), "count(*)", self._residual_sql)
        with_movies = join_effects(train, [movies])
        with_genres = train
        if "genres" in _get_value_columns(movies):
            with_genres = (
                movies.select("genres", f"{self._weight_sql('movie')} AS _n")
                .weighted("_n")
                .attach(train)
            )
        partial_sums = aggregate_cells(
            with_movies,
            "count(*)",
            lambda base: self._residual_sql(base.before("user")),
        )
        partial_sums = partial_sums.union(
            aggregate_cells(
                users.attach(with_genres), "sum(0L)", negated_user_effect_sql
            )
        )
        return _aggregate_by(
            partial_sums,
            keys,
            {name: f"sum({name})" for name in ("cell_n", *base_specs)},
        )

    def _sums(
        self,
        effect: str,
        weight: str,
        predicate_sql: Callable[[str], str],
        residual_sql: Callable[[ModelSpec], str],
    ) -> dict[str, str]:
        """Build the aggregate expressions for an effect table.

        Each input row represents ``weight`` ratings and holds the sum of their residuals.
        """
        agg_exprs = {}
        for spec in self._using(effect):
            predicate = predicate_sql(spec.step(effect).rows)
            residual = residual_sql(spec.before(effect))
            agg_exprs[self.count_sql(spec, effect)] = (
                f"sum(IF({predicate}, {weight}, 0L))"
            )
            agg_exprs[self._sum_column(spec, effect)] = (
                f"sum(IF({predicate}, {residual}, NULL))"
            )
        return agg_exprs

    def _keep(self, effect: str, totals: DataFrame) -> None:
        count_expr = self._weight_sql(effect)
        self.tables[effect] = (
            Lookup.build(totals, EFFECT_KEYS[effect])
            .counting(count_expr)
            .weighted(count_expr)
        )


def join_effects(df: DataFrame, tables: Iterable[Lookup]) -> DataFrame:
    """Join effect tables to ``df``. Its own ``genres`` column takes precedence over the one in the movie table.

    Tables that shuffle many rows but add few bytes per row are joined first, so rows are shuffled while still narrow.
    """
    tables = list(tables)
    if "genres" in df.columns:
        tables = [
            (
                t
                if "genres" not in _get_value_columns(t)
                else replace(t, table=t.table.drop("genres"))
            )
            for t in tables
        ]

    def join_priority(table: Lookup) -> float:
        has_join_keys = set(table.keys) <= set(df.columns)
        return (
            table.shuffled_share * table.n_rows / max(1, table.n_bytes)
            if has_join_keys
            else -1
        )

    joined = join_lookups(df, sorted(tables, key=join_priority, reverse=True))
    return joined.select(
        *df.columns, *(name for table in tables for name in _get_value_columns(table))
    )


def _get_value_columns(table: Lookup) -> list[str]:
    return [name for name in table.table.columns if name not in table.keys]


def _aggregate_by(
    df: DataFrame, keys: Sequence[str], agg_exprs: dict[str, str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
