"""Jobs that create holdout splits for tuning and evaluation, and profile the remaining development set."""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import (
    MIN_GENRES_RATINGS,
    MIN_MOVIE_RATINGS,
    MIN_USER_RATINGS,
    VALIDATION_SEED,
    VALIDATION_FRACTION,
)
from halfstar.operators.audits import audit_splits
from halfstar.operators.catalogue import catalogue
from halfstar.operators.frames import union_all
from halfstar.operators.partitions import run_concurrently
from halfstar.operators.profiles import profile_ratings, scale_min_support
from halfstar.operators.splits import (
    SPLIT_NAMES,
    Holdout,
    Splits,
    split_holdout,
    split_three_ways,
    mark_stratified_sample,
)
from halfstar.operators.summary import summarize_numeric, summarize_text
from halfstar.sources.tables import RATING_FIELDS, Tables
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import (
    COMPACT_FORMAT,
    checkpoint_with_aggregates,
    delete_scratch,
    stash,
)

# Maps each exploration report section to its grouping column and the minimum number of ratings per group.
REPORT_SECTIONS = {
    "rating": ("rating", 0),
    "movie": ("movie_id", MIN_MOVIE_RATINGS),
    "user": ("user_id", MIN_USER_RATINGS),
    "genres": ("genres", MIN_GENRES_RATINGS),
    "year": ("rating_year", 0),
}


def get_splits(tables: Tables) -> Splits:
    """Read the splits that :func:`three_way_split` wrote to ``tables.splits_dir``, or compute them if it is unset."""
    if not tables.splits_dir:
        return split_three_ways(tables.ratings())
    return Splits(*(_read_stored_ratings(tables, name) for name in SPLIT_NAMES))


def get_holdout(tables: Tables) -> Holdout:
    """Return the dev and validation sets, reusing :func:`warm_holdout` or :func:`three_way_split` output if given."""
    if not tables.splits_dir:
        return split_holdout(tables.ratings())
    has_dev = (Folder(tables.spark, tables.splits_dir) / "dev").exists()
    dev = _read_stored_ratings(tables, "dev") if has_dev else get_splits(tables).dev
    return Holdout(dev, _read_stored_ratings(tables, "validation"))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    share: Fraction | float = VALIDATION_FRACTION,
    seed: int = VALIDATION_SEED,
) -> DataFrame:
    """Sample an exact, reproducible fraction of each rating stratum and flag the sampled rows as ``drawn``."""
    return mark_stratified_sample(
        Tables(spark, data_dir).ratings(), share, seed
    ).select("rating_id", "stratum", "drawn")


def warm_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a ``dev`` set and a 10% ``validation`` set whose users and movies all appear in ``dev``."""
    tables = Tables(spark, data_dir)
    out = tables.output(out_dir, "warm_holdout", "ratings", "movies")
    split_names = ("dev", "validation")
    if not all((out / name).exists() for name in split_names):
        holdout = split_holdout(tables.ratings())
        movie_lookup = catalogue(tables.movies())
        split_dfs = {
            "dev": holdout.kept,
            "validation": holdout.held.withColumn("moved_back", F.lit(False)),
        }
        _store_and_free_scratch(
            {name: movie_lookup.attach(df) for name, df in split_dfs.items()},
            out,
            holdout.scratch,
        )
    stored_df = union_all(
        (out / name).read_table().withColumn("split_name", F.lit(name))
        for name in split_names
    )
    return stored_df.select("rating_id", "split_name", "moved_back", "genres")


def three_way_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``train``, ``test`` and ``validation`` splits, so that tuning and final evaluation use disjoint rows."""
    tables = Tables(spark, data_dir)
    out = tables.output(out_dir, "three_way_split", "ratings")
    return (
        store_splits(tables.ratings, out).labelled().select("rating_id", "split_name")
    )


def store_splits(ratings: Callable[[], DataFrame], out: Folder) -> Splits:
    """Write the three splits and read them back. The ratings are loaded and split only if a table is missing."""
    if not all((out / name).exists() for name in SPLIT_NAMES):
        splits = split_three_ways(ratings())
        _store_and_free_scratch(
            {name: getattr(splits, name) for name in SPLIT_NAMES}, out, splits.scratch
        )
    return Splits(*((out / name).read_table() for name in SPLIT_NAMES))


def split_audit(
    spark: SparkSession, data_dir: str, splits_dir: str | None = None
) -> DataFrame:
    """Check the three splits for balance, keys unseen in their training data, and leaked user-movie pairs."""
    return audit_splits(get_splits(Tables(spark, data_dir, splits_dir)))


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits_dir: str | None = None,
) -> DataFrame:
    """Write a column summary and five profiles of the development set, and return the union of the profiles."""
    tables = Tables(spark, data_dir, splits_dir)
    out = tables.output(out_dir, "exploration_report", "ratings", "movies")
    return store_exploration(
        lambda: stash(catalogue(tables.movies()).attach(get_holdout(tables).kept)), out
    )


def store_exploration(
    load_enriched_ratings: Callable[[], DataFrame], out: Folder
) -> DataFrame:
    """Write ``summary`` and a ``<section>_profile`` per section. The ratings are loaded only if a table is missing."""
    get_ratings = cache(load_enriched_ratings)

    def build_summary() -> DataFrame:
        return summarize_numeric(get_ratings(), RATING_FIELDS).unionByName(
            summarize_text(get_ratings(), ["title", "genres"])
        )

    if not all((out / f"{section}_profile").exists() for section in REPORT_SECTIONS):
        _store_profiles(get_ratings(), out)
    (out / "summary").stage(build_summary)
    return union_all(
        (out / f"{section}_profile")
        .read_table()
        .selectExpr(
            f"'{section}' AS section",
            f"CAST({key} AS STRING) AS group_value",
            "n",
            "avg_rating",
            "se_rating",
        )
        for section, (key, _) in REPORT_SECTIONS.items()
    )


def _store_profiles(ratings: DataFrame, out: Folder) -> None:
    """Write each section's profile. Low-cardinality sections and the total count share one small pre-aggregation."""
    counts_df = ratings.groupBy("rating", "genres", "rating_year").agg(
        F.count("*").alias("copies")
    )
    counts_df, totals = checkpoint_with_aggregates(
        counts_df, n=F.expr("coalesce(sum(copies), 0)")
    )

    def write_profile(section: str) -> None:
        key, min_support = REPORT_SECTIONS[section]
        profile_df = (
            profile_ratings(counts_df, [key], copies="copies")
            if key in counts_df.columns
            else profile_ratings(ratings, [key])
        )
        profile_df = profile_df.filter(
            f"n >= {scale_min_support(min_support, totals['n'])}"
        )
        if section == "movie":
            titles = (
                ratings.select(key, "title")
                .distinct()
                .groupBy(key)
                .agg(F.expr("min(title) AS title"))
            )
            profile_df = profile_df.join(titles, key)
        (out / f"{section}_profile").save(profile_df)

    run_concurrently(out.spark, write_profile, REPORT_SECTIONS)


def _read_stored_ratings(tables: Tables, name: str) -> DataFrame:
    stored_df = (Folder(tables.spark, tables.splits_dir) / name).read_table()
    return stored_df.select("rating_id", *RATING_FIELDS, "rating_year")


def _store_and_free_scratch(
    split_dfs: Mapping[str, DataFrame], out: Folder, scratch_paths: Sequence[str]
) -> None:
    def write_split(name: str) -> None:
        (out / name).publish(
            lambda staging_dir: staging_dir.write_table(
                split_dfs[name], options=COMPACT_FORMAT
            )
        )

    run_concurrently(out.spark, write_split, split_dfs)
    for path in scratch_paths:
        delete_scratch(out.spark, path)
