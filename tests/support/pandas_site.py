"""Reference pandas implementation of the input tables, splits and additive model, independent of the package."""

import hashlib
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
USER_MOVIE_KEYS = ["user_id", "movie_id"]
EFFECT_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year": "rating_year",
}
MOVIE_USER_EFFECTS = ("movie", "user")


class ReferenceDataset:
    """Input tables loaded from a folder, with the valid ``ratings`` and ``events`` and the ratings splits."""

    def __init__(self, folder: str):
        self.folder = folder
        self.history, self.movies = self.read("ratings"), self.read("movies")
        self.feed = self.read("rating_feed").drop_duplicates("event_id")
        self.requests = self.enriched(
            self.read("score_requests").drop_duplicates("request_id")
        )
        self.ratings, self.events = (
            self.enriched(rows.dropna().query("0.5 <= rating <= 5"))
            for rows in (self.history, self.feed)
        )
        self.dev, self.validation = split_holdout(self.ratings, 10, seed=1)
        self.train, self.test = split_holdout(self.dev, 5, seed=2)
        self.splits = {
            "train": self.train,
            "test": self.test,
            "validation": self.validation,
        }
        genres = (
            self.movies.set_index("movie_id")
            .genres.str.split("|")
            .explode()
            .str.strip(" ")
            .dropna()
        )
        self.labels = (
            genres[genres != ""].reset_index(name="genre_label").drop_duplicates()
        )

    def read(self, table: str) -> pd.DataFrame:
        nullable_dtypes = {pa.int64(): pd.Int64Dtype()}
        return pq.read_table(Path(self.folder, f"{table}.parquet")).to_pandas(
            types_mapper=nullable_dtypes.get
        )

    def enriched(self, rows: pd.DataFrame) -> pd.DataFrame:
        dates = [
            None if pd.isna(ts) else np.datetime64(int(ts), "s").item().date()
            for ts in rows.ts
        ]
        dated = rows.assign(
            rating_date=dates,
            rating_year=pd.array([date and date.year for date in dates], "Int64"),
        )
        return dated.merge(self.movies, "left", "movie_id")


class ReferenceModel:
    """Global mean ``mu`` plus regularised effects.

    ``lams`` and ``rows`` override the regularisation strength and the training rows for individual effects.
    """

    def __init__(
        self,
        train,
        effects: Sequence[str] = tuple(EFFECT_KEYS),
        lam: float = 4.5,
        lams=None,
        rows=None,
    ):
        self.train = train
        self.mu = train.rating.mean()
        self.effects = {}
        for effect in effects:
            self.refit(
                effect, (rows or {}).get(effect, train), (lams or {}).get(effect, lam)
            )

    def refit(self, effect: str, rows: pd.DataFrame, lam: float = 4.5) -> None:
        self.effects.pop(effect, None)
        residuals = (rows.rating - self.raw(rows, 0)).groupby(
            rows[EFFECT_KEYS[effect]], dropna=False
        )
        n = residuals.size()
        self.effects[effect] = pd.DataFrame(
            {"n": n, "effect": residuals.sum() / (n + lam)}
        )

    def part(
        self, rows: pd.DataFrame, effect: str, column: str = "effect"
    ) -> np.ndarray:
        table = self.effects[effect].reset_index()
        return (
            rows[[EFFECT_KEYS[effect]]]
            .merge(table, "left")[column]
            .to_numpy(float, na_value=np.nan)
        )

    def raw(self, rows: pd.DataFrame, fill_value: float = np.nan) -> pd.Series:
        terms = (
            np.nan_to_num(self.part(rows, effect), nan=fill_value)
            for effect in self.effects
        )
        return pd.Series(self.mu + sum(terms), rows.index)

    def score(self, rows: pd.DataFrame, fill_value: float = np.nan) -> pd.DataFrame:
        return rows.assign(
            prediction=self.raw(rows, fill_value).clip(0.5, 5), mu=self.mu
        )

    def rmse(self, rows: pd.DataFrame, fill_value: float = np.nan) -> float:
        return rmse(self.score(rows, fill_value))

    def n_cold(self, rows: pd.DataFrame) -> int:
        return self.raw(rows).isna().sum()

    def effect_rows(self) -> pd.DataFrame:
        effects = self.effects.items()
        tables = {
            effect: table.assign(group_value=table.index.astype("string"))
            for effect, table in effects
        }
        mu = pd.DataFrame(
            [{"group_value": "all", "n": len(self.train), "effect": self.mu}]
        )
        return concat_with_labels("effect_name", {**tables, "mu": mu})


def rmse(rows: pd.DataFrame, prediction_col: str = "prediction") -> float:
    return np.sqrt(((rows.rating - rows[prediction_col]) ** 2).mean(skipna=False))


def hash_rating_ids(rows: pd.DataFrame, seed: int) -> pd.Series:
    return pd.Series(
        [
            hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()
            for row_id in rows.rating_id
        ],
        rows.index,
    )


def assign_hash_buckets(rows: pd.DataFrame, seed: int, n_buckets: int) -> pd.Series:
    return hash_rating_ids(rows, seed).map(
        lambda digest: int(digest[:8], 16) % n_buckets
    )


def mark_stratified_sample(
    rows: pd.DataFrame, one_in_n: int, seed: int
) -> pd.DataFrame:
    cut_points = set(rows.rating.quantile([0.25, 0.5, 0.75])) - {rows.rating.min()}
    rows = rows.assign(
        stratum=sum(rows.rating > value for value in cut_points),
        digest=hash_rating_ids(rows, seed),
    )
    strata = rows.sort_values("digest").groupby("stratum")
    return rows.assign(
        drawn=strata.cumcount() * one_in_n < strata.digest.transform("size")
    )


def split_holdout(
    rows: pd.DataFrame, one_in_n: int, seed: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    rows = mark_stratified_sample(rows, one_in_n, seed)
    unsampled = rows[~rows.drawn]
    is_holdout = (
        rows.drawn
        & rows.user_id.isin(unsampled.user_id)
        & rows.movie_id.isin(unsampled.movie_id)
    )
    return rows[~is_holdout], rows[is_holdout]


def concat_with_labels(label_col: str, dfs: dict[str, pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(
        [df.assign(**{label_col: label}) for label, df in dfs.items()],
        ignore_index=True,
    )


def aggregate_by_group(rows: pd.DataFrame, keys: list[str], agg_func) -> pd.DataFrame:
    groups = rows.groupby(keys, dropna=False)
    return pd.DataFrame(
        [dict(zip(keys, key)) | agg_func(group) for key, group in groups]
    )


def rank_top_k(
    rows: pd.DataFrame,
    scores: pd.Series,
    tie_col: str,
    group_col: str | None = None,
    k=None,
) -> pd.DataFrame:
    """Return the top ``k`` rows per group, with their rank in ``place``.

    Rows are ordered by descending score, rounded to nine decimals, with ties broken by ``tie_col``.
    """
    rows = rows.assign(order=-scores.astype(float).round(9), everything=0).sort_values(
        ["order", tie_col]
    )
    rows = rows.assign(place=rows.groupby(group_col or "everything").cumcount() + 1)
    return rows[rows.place <= (k or len(rows))]


def anti_join(
    rows: pd.DataFrame, right: pd.DataFrame, keys: list[str] = USER_MOVIE_KEYS
) -> pd.DataFrame:
    joined = rows.merge(right[keys].drop_duplicates(), "left", keys, indicator="found")
    return joined[joined.pop("found") == "left_only"]


def try_parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )
