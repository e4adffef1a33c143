"""Reproducible holdout splits, stratified by rating, with no cold-start users or movies.

Each stratum is sampled by taking its first rows ordered by a seeded hash of ``rating_id``. Ranking the rows
would sort the whole table in four tasks. Instead, an order-statistic query finds each stratum's cutoff hash,
and the sample is selected with a filter.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import (
    MAX_RATING,
    MIN_RATING,
    TEST_SEED,
    TEST_FRACTION,
    VALIDATION_SEED,
    VALIDATION_FRACTION,
)
from halfstar.functions.numbers import seeded_md5_sql, double_sql, seeded_hash
from halfstar.operators.frames import union_all
from halfstar.operators.lookup import Lookup
from halfstar.operators.partitions import run_concurrently, repartition_small_input
from halfstar.operators.quantiles import (
    QUARTILES,
    RankQuery,
    ValueRange,
    compute_exact_quantiles,
    compute_order_statistics,
)
from halfstar.storage.scratch import COMPACT_FORMAT, write_scratch

# A row's sample key (the lot_* column) is a prefix of its hash. Random digits do not compress, so only three are
# stored. The full hash is recomputed for the one row in 4,096 whose key ties with the cutoff.
LOT_DIGITS = 3
LOT_BINS = 1 << 16
NEVER_DRAWN = 16**LOT_DIGITS

# Sentinel that sorts after every hex digest.
BEYOND_DIGESTS = "g"

SPLIT_NAMES = ("train", "test", "validation")


@dataclass(frozen=True)
class Holdout:
    """The remaining and held-out ratings. Their backing ``scratch`` paths can be deleted once both are saved."""

    kept: DataFrame
    held: DataFrame
    scratch: Sequence[str] = ()


@dataclass(frozen=True)
class Splits:
    """Dataset splits: ``train`` for fitting, ``test`` for model selection and ``validation`` for final evaluation."""

    train: DataFrame
    test: DataFrame
    validation: DataFrame
    scratch: Sequence[str] = ()

    @property
    def dev(self) -> DataFrame:
        """The development set: the union of ``train`` and ``test``."""
        return self.train.unionByName(self.test)

    def labelled(self, names: Sequence[str] = SPLIT_NAMES) -> DataFrame:
        """Return the union of the named splits with a ``split_name`` column."""
        return union_all(
            getattr(self, name).withColumn("split_name", F.lit(name)) for name in names
        )


def mark_stratified_sample(
    ratings: DataFrame,
    share: Fraction | float = VALIDATION_FRACTION,
    seed: int = VALIDATION_SEED,
) -> DataFrame:
    """Add ``stratum`` and a ``drawn`` flag to usable ratings, sampling exactly ``share`` of each stratum, rounded up.

    The strata are up to four right-closed intervals bounded by the distinct rating quartiles.
    """
    rows = _SamplingPool(ratings, [seed]).rows()
    stratum_sql, is_sampled_sql = _build_sampling_sql(rows, share, seed)
    return rows.selectExpr(
        *ratings.columns, f"{stratum_sql} AS stratum", f"{is_sampled_sql} AS drawn"
    )


def split_holdout(
    ratings: DataFrame,
    share: Fraction | float = VALIDATION_FRACTION,
    seed: int = VALIDATION_SEED,
) -> Holdout:
    """Sample a holdout set, moving back any rows whose user or movie would have no training data.

    Those rows are flagged by an additional ``moved_back`` column in ``kept``.
    """
    pool = _SamplingPool(ratings, [seed])
    holdout_df = pool.take(share, seed)
    remaining_df = pool.rows().selectExpr(
        *ratings.columns, f"{_sample_key_column(seed)} = {NEVER_DRAWN} AS moved_back"
    )
    return Holdout(remaining_df, holdout_df, pool.paths)


def split_three_ways(
    ratings: DataFrame,
    validation_share: Fraction | float = VALIDATION_FRACTION,
    test_share: Fraction | float = TEST_FRACTION,
) -> Splits:
    """Sample a validation set, then a test set from the remainder, both without cold-start users or movies."""
    pool = _SamplingPool(ratings, [VALIDATION_SEED, TEST_SEED])
    validation = pool.take(validation_share, VALIDATION_SEED)
    test = pool.take(test_share, TEST_SEED)
    return Splits(pool.rows().select(ratings.columns), test, validation, pool.paths)


class _SamplingPool:
    """The ratings not yet assigned to a holdout set.

    Ratings are written once, with one sample key per seed, so later scans only compare integers. Taking a
    holdout does not rewrite them. It filters out the sampled keys and appends the few cold-start rows as new
    files, with the sentinel key ``NEVER_DRAWN``. Reading the pool therefore remains a single filtered scan.
    """

    def __init__(self, ratings: DataFrame, seeds: Sequence[int]):
        sample_keys = {
            _sample_key_column(seed): seeded_hash(seed, digits=LOT_DIGITS)
            for seed in seeds
        }
        keyed_df = repartition_small_input(ratings).withColumns(sample_keys)
        self.spark = ratings.sparkSession
        self.columns = ratings.columns
        self.schema = keyed_df.schema
        self.paths = [write_scratch(keyed_df, COMPACT_FORMAT)]
        self.taken = ["false"]

    def rows(self) -> DataFrame:
        return self._read(self.paths).filter(f"NOT ({' OR '.join(self.taken)})")

    def take(self, share: Fraction | float, seed: int) -> DataFrame:
        """Remove and return a holdout set with no cold-start users or movies."""
        rows = self.rows()
        key_column = _sample_key_column(seed)
        _, is_sampled_sql = _build_sampling_sql(rows, share, seed)

        def build_cold_start_lookup(key: str) -> Lookup:
            cold_flags = rows.groupBy(key).agg(
                F.expr(f"bool_and({is_sampled_sql}) AS cold_{key}")
            )
            return Lookup.build(cold_flags.filter(f"cold_{key}"), key)

        # Few users or movies have all their rows sampled, so these lookups are much smaller than the known-key sets.
        cold_users, cold_movies = run_concurrently(
            self.spark, build_cold_start_lookup, ["user_id", "movie_id"]
        )
        updated_key = F.expr(
            f"IF(cold_user_id OR cold_movie_id, {NEVER_DRAWN}, {key_column})"
        )
        sampled_df = cold_users.attach_rare(
            cold_movies.attach_rare(rows.filter(is_sampled_sql))
        ).withColumn(key_column, updated_key)
        self.paths.append(
            write_scratch(sampled_df.select(rows.columns), COMPACT_FORMAT)
        )
        self.taken.append(is_sampled_sql)
        return (
            self._read(self.paths[-1:])
            .filter(f"{key_column} <> {NEVER_DRAWN}")
            .select(self.columns)
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


def _sample_key_column(seed: int) -> str:
    return f"lot_{abs(seed)}"


def _build_sampling_sql(
    rows: DataFrame, share: Fraction | float, seed: int
) -> tuple[str, str]:
    """Return SQL expressions for a row's stratum and for whether the row is sampled."""
    # Convert via str so that 0.07 becomes exactly 7/100 rather than the slightly larger double.
    share = Fraction(str(share))
    if not 0 < share < 1:
        raise ValueError(f"The share to draw must lie between 0 and 1, not at {share}")

    ranges = {"rating": ValueRange("rating", MIN_RATING, MAX_RATING)}
    min_rating, *quartiles = compute_exact_quantiles(rows, ranges, (0, *QUARTILES)).get(
        "rating", [MIN_RATING]
    )
    boundaries = sorted({quartile for quartile in quartiles if quartile > min_rating})
    stratum_sql = (
        " + ".join(f"CAST(rating > {double_sql(value)} AS INT)" for value in boundaries)
        or "0"
    )
    stratum_filters = [
        f"{stratum_sql} = {stratum}" for stratum in range(len(boundaries) + 1)
    ]

    # Sample keys are uniformly distributed, so the cutoff is close to the sampling fraction of the key range.
    key_column = _sample_key_column(seed)
    low, high = (float(share * factor) * 16**LOT_DIGITS for factor in (0.9, 1.1))
    queries = {
        cond: RankQuery(
            ValueRange(f"IF({cond}, {key_column}, NULL)", low, high),
            lambda n: math.ceil(n * share),
        )
        for cond in stratum_filters
    }
    cutoffs = compute_order_statistics(rows, queries, LOT_BINS)
    cutoff_literals = ", ".join(
        f"{int(cutoffs[cond].value) if cond in cutoffs else -1}L"
        for cond in stratum_filters
    )
    cutoff_sql = f"array({cutoff_literals})[{stratum_sql}]"
    digest_sql = seeded_md5_sql(seed)

    # Break ties at the cutoff using the full hash.
    excess_counts = [
        cutoffs[cond].n_through - cutoffs[cond].rank if cond in cutoffs else 0
        for cond in stratum_filters
    ]
    if not any(excess_counts):
        return stratum_sql, f"({key_column} <= {cutoff_sql})"
    tied_df = rows.filter(f"{key_column} = {cutoff_sql}").selectExpr(
        f"{stratum_sql} AS stratum", f"{digest_sql} AS digest"
    )
    ranked_df = tied_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY stratum ORDER BY digest DESC) AS place"
    )
    first_excluded = dict(
        ranked_df.filter(
            f"place = array({', '.join(map(str, excess_counts))})[stratum]"
        )
        .drop("place")
        .collect()
    )
    digest_bounds = ", ".join(
        f"'{first_excluded.get(stratum, BEYOND_DIGESTS)}'"
        for stratum in range(len(stratum_filters))
    )
    return (
        stratum_sql,
        f"IF({key_column} = {cutoff_sql}, {digest_sql} < array({digest_bounds})[{stratum_sql}], {key_column} < {cutoff_sql})",
    )
