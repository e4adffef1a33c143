"""Fit effects iteratively by backfitting, instead of once in a fixed order."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import DEFAULT_LAMBDA
from halfstar.functions.numbers import double_sql
from halfstar.functions.ratings import clamp_sql
from halfstar.models.bias import BiasModel
from halfstar.models.blocks import Block
from halfstar.models.crates import Crate, Crates
from halfstar.models.effects import EFFECT_KEYS, join_effects
from halfstar.operators.frames import collect_aggregates, union_all
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups
from halfstar.operators.partitions import run_concurrently, repartition_small_input
from halfstar.storage.scratch import checkpoint, stash

# Each row has one non-null key. ``share`` is that user's effect, or the sum of user effects for that movie or year.
USER_SHARES_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, rating_year INT, n BIGINT, share DOUBLE"
)


def backfit(
    train: DataFrame, lam: float = DEFAULT_LAMBDA, movies: DataFrame | None = None
) -> Iterator[BiasModel]:
    """Yield the four-effect model after each backfitting cycle, indefinitely.

    All effects start at 0, so the first model equals the single-pass fit. ``train`` should be materialized, and must
    have a ``genres`` column unless ``movies`` is given.

    Only the user step scans the ratings, which stay partitioned by :mod:`halfstar.models.crates`. It also sums the new
    user effects by movie and by year. The other three steps need only those sums and each movie's yearly aggregates.
    """
    ratings, mu, n_train = _center_ratings(train)
    crates = Crates.pack(
        ratings.select("user_id", "movie_id", "rating_year", "residual")
    )
    catalogue = train.dropDuplicates(["movie_id"]) if movies is None else movies
    by_movie = checkpoint(
        _sum_residuals_by(ratings, ("movie", "year"), {})
        .groupBy("movie_id")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("collect_list(struct(rating_year, n, residual)) AS years"),
        )
        .join(catalogue.select("movie_id", "genres"), "movie_id", "left")
    ).selectExpr("*", "0D AS by_users", "0D AS genres_effect")

    year_effects: dict[int, float] = {}
    while True:
        when_clauses = "".join(
            f"WHEN {year} THEN {double_sql(effect)} "
            for year, effect in year_effects.items()
        )
        year_effect_sql = (
            f"CASE own.rating_year {when_clauses}END" if when_clauses else "0D"
        )
        residual_sql = f"aggregate(years, -by_users, (total, own) -> total + own.residual - own.n * {year_effect_sql})"
        movie_effect_sql = f"({residual_sql} - n * genres_effect) / (n + {double_sql(lam)}) AS movie_effect"
        by_movie = by_movie.selectExpr(
            "movie_id", "n", "years", "genres", "genres_effect", movie_effect_sql
        )

        crate_inputs = crates.deliver(
            by_movie.selectExpr(
                "movie_id", "array(movie_effect + genres_effect) AS vector"
            )
        )
        crate_inputs = crates.with_user_totals(
            crate_inputs, partial(_user_sums, year_effects=year_effects), 2
        )
        shares = stash(
            crates.visit(
                crate_inputs,
                partial(_compute_user_shares, year_effects=year_effects, lam=lam),
                USER_SHARES_SCHEMA,
            )
        )
        users = shares.where("user_id IS NOT NULL").selectExpr(
            "user_id", "n AS user_n", "share AS user_effect"
        )
        users = checkpoint(users.distinct()) if crates.has_slices else users
        user_effect_sums = shares.groupBy("movie_id").agg(
            F.expr("sum(share) AS by_users")
        )
        by_movie = checkpoint(
            by_movie.drop("genres_effect").join(
                user_effect_sums.hint("merge"), "movie_id"
            )
        )

        movie_residuals = by_movie.withColumn(
            "residual", F.expr(f"{residual_sql} - n * movie_effect")
        )
        genres = Lookup.build(
            _fit_effect(movie_residuals, "genres", {}, lam), "genres"
        ).counting("genres_n")
        movie_effects = by_movie.selectExpr(
            "movie_id", "n AS movie_n", "movie_effect", "genres"
        )
        by_movie = genres.attach(by_movie)

        cells = by_movie.selectExpr(
            "movie_effect + genres_effect AS explained", "inline(years)"
        )
        cells = cells.selectExpr(
            "rating_year", "n", "residual - n * explained AS residual"
        )
        user_offsets = shares.where("rating_year IS NOT NULL").selectExpr(
            "rating_year", "0L", "-share"
        )
        years = Lookup.build(
            _fit_effect(cells.union(user_offsets), "year", {}, lam), "rating_year"
        )
        year_effects = dict(years.table.select("rating_year", "year_effect").collect())

        tables = (
            Lookup.of(movie_effects, "movie_id"),
            Lookup.of(users, "user_id"),
            genres,
            years,
        )
        yield BiasModel(
            mu,
            n_train,
            lam,
            {
                name: table.counting(f"{name}_n")
                for name, table in zip(EFFECT_KEYS, tables)
            },
        )


def predict_cycles(models: Sequence[BiasModel], df: DataFrame) -> DataFrame:
    """Add a ``prediction_<i>`` column for each model from one :func:`backfit` run, using a single join per effect."""
    indices = range(len(models))

    def pivot_by_cycle(effect: str) -> Lookup:
        stacked = union_all(
            models[i].effects[effect].table.withColumn("cycle", F.lit(i))
            for i in indices
        )
        pivot_exprs = (
            F.expr(
                f"max(IF(cycle = {i}, {effect}_effect, NULL)) AS {effect}_effect_{i}"
            )
            for i in indices
        )
        table = stacked.groupBy(stacked.drop("cycle", f"{effect}_effect").columns).agg(
            *pivot_exprs
        )
        return (
            Lookup.build(table, EFFECT_KEYS[effect])
            .counting(f"{effect}_n")
            .weighted(f"{effect}_n")
        )

    joined = join_effects(
        df, run_concurrently(df.sparkSession, pivot_by_cycle, EFFECT_KEYS)
    )
    raw_exprs = (
        " + ".join(
            [double_sql(models[i].mu), *(f"{e}_effect_{i}" for e in EFFECT_KEYS)]
        )
        for i in indices
    )
    return joined.selectExpr(
        *df.columns,
        *(f"{clamp_sql(raw)} AS prediction_{i}" for i, raw in enumerate(raw_exprs)),
    )


def fit_jointly(
    train: DataFrame, lam: float = DEFAULT_LAMBDA, tolerance: float = 5e-4
) -> BiasModel:
    """Fit movie and user effects until each side is optimal given the other, within ``tolerance``.

    Alternating updates alone converge slowly on how a constant offset is split between movies and users. At the
    optimum both sides' effects have the same sum, so each iteration also shifts the offset to make the sums equal.
    Every shift lowers the regularized loss, and together they cut the number of iterations to a third.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    ratings, mu, n_train = _center_ratings(
        checkpoint(
            repartition_small_input(train).select("movie_id", "user_id", "rating")
        )
    )
    # Raising all movie effects by one lowers a user's optimal effect by this amount.
    sensitivity_sql = f"user_n / (user_n + {double_sql(lam)})"
    movies = Lookup.build(
        _fit_effect(ratings, "movie", {}, lam), "movie_id", level=F.sum("movie_effect")
    )
    hot_movies, hot_users = (
        HotKeys.sampled(ratings, key) for key in ("movie_id", "user_id")
    )
    while True:
        user_effects = _fit_effect(
            ratings, "user", {"movie": movies.expecting(hot_movies)}, lam
        )
        users = Lookup.build(
            user_effects,
            "user_id",
            level=F.sum("user_effect"),
            response=F.expr(f"sum({sensitivity_sql})"),
        )
        if n_train:
            shift = (users.totals["level"] - movies.totals["level"]) / (
                movies.n_rows + users.totals["response"]
            )
            movies = movies.select(
                "movie_n", f"movie_effect + {double_sql(shift)} AS movie_effect"
            )
            users = users.select(
                "user_n",
                f"user_effect - {double_sql(shift)} * {sensitivity_sql} AS user_effect",
            )

        previous = movies.table.selectExpr("movie_id", "movie_effect AS previous")
        movie_effects = _fit_effect(
            ratings, "movie", {"user": users.expecting(hot_users)}, lam
        )
        max_change = F.expr("coalesce(max(abs(movie_effect - previous)), 0D)")
        with_previous = movie_effects.join(previous, "movie_id")
        refitted = Lookup.build(
            with_previous, "movie_id", level=F.sum("movie_effect"), gap=max_change
        )
        if refitted.totals["gap"] <= tolerance:
            return BiasModel(mu, n_train, lam, {"movie": movies, "user": users})
        movies = refitted


def _user_sums(
    block: Block, movies: np.ndarray, *, year_effects: Mapping[int, float]
) -> np.ndarray:
    """Return each user's rating count and residual sum after subtracting the other three effects."""
    year_codes, years = pd.factorize(block.pairs["rating_year"].to_numpy())
    year_offsets = np.array([year_effects.get(year, 0.0) for year in years])[year_codes]
    residuals = (
        block.pairs["residual"].to_numpy() - movies[block.partner, 0] - year_offsets
    )
    return np.column_stack(
        [np.bincount(block.member), np.bincount(block.member, residuals)]
    )


def _compute_user_shares(
    crate: Crate, *, year_effects: Mapping[int, float], lam: float
) -> Iterator[dict]:
    """Yield the user effects of ``crate`` and their sums by year and by movie, matching :data:`USER_SHARES_SCHEMA`."""
    by_movie = np.zeros(len(crate.movie_ids))
    for block, movie_indices in crate.blocks():
        n, residual_sums = crate.completed(
            block,
            _user_sums(block, crate.vectors[movie_indices], year_effects=year_effects),
        ).T
        effects, (year_codes, years) = residual_sums / (n + lam), pd.factorize(
            block.pairs["rating_year"].to_numpy()
        )
        by_movie[movie_indices] += np.bincount(block.partner, effects[block.member])
        yield {"user_id": block.members, "n": n.astype(np.int64), "share": effects}
        yield {
            "rating_year": years,
            "share": np.bincount(year_codes, effects[block.member]),
        }
    yield {"movie_id": crate.movie_ids, "share": by_movie}


def _center_ratings(train: DataFrame) -> tuple[DataFrame, float | None, int]:
    """Add ``n`` = 1 and the mean-centered ``residual`` to each rating, and return ``(ratings, mu, n_train)``."""
    mu, n_train = collect_aggregates(train, ["avg(rating)", "count(*)"])
    return (
        train.selectExpr("*", "1L AS n", f"rating - {double_sql(mu)} AS residual"),
        mu,
        n_train,
    )


def _sum_residuals_by(
    df: DataFrame, effects: tuple[str, ...], other_effects: Mapping[str, Lookup]
) -> DataFrame:
    """Sum ``n`` and ``residual`` by the keys of ``effects``, after subtracting ``other_effects``."""
    offset_sql = " + ".join(["0D", *(f"{name}_effect" for name in other_effects)])
    grouped = join_lookups(df, other_effects.values()).groupBy(
        *(EFFECT_KEYS[effect] for effect in effects)
    )
    return grouped.agg(
        F.expr("sum(n) AS n"), F.expr(f"sum(residual - n * ({offset_sql})) AS residual")
    )


def _fit_effect(
    df: DataFrame, effect: str, other_effects: Mapping[str, Lookup], lam: float
) -> DataFrame:
    return _sum_residuals_by(df, (effect,), other_effects).selectExpr(
        EFFECT_KEYS[effect],
        f"n AS {effect}_n",
        f"residual / (n + {double_sql(lam)}) AS {effect}_effect",
    )
