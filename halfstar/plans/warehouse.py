"""Write the splits as bucketed tables for repeated joins and aggregations by user."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import DEFAULT_LAMBDA
from halfstar.models.bias import BiasModel
from halfstar.models.effects import MOVIE_USER
from halfstar.operators.partitions import get_shuffle_partitions
from halfstar.operators.slices import busy_keys, with_slice
from halfstar.plans.holdouts import get_splits
from halfstar.sources.tables import RATING_FIELDS, Tables
from halfstar.storage.buckets import BucketedTable

BUCKET_KEYS = ["user_id", "slice"]
SLICES_PER_BUCKET = 16


def bucketed_split_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_buckets: int | None = None,
    lam: float = DEFAULT_LAMBDA,
    splits_dir: str | None = None,
    table_prefix: str | None = None,
) -> DataFrame:
    """Write the split ``ratings`` and the train set's ``user_effects`` as co-bucketed tables and return their join.

    Both are bucketed by ``user_id, slice``, so joins and aggregations on those keys need no shuffle. ``slice`` is a
    salt: most users have one value, while the most active have many, with their effect replicated to each, to avoid skew.

    ``n_buckets`` defaults to the number of shuffle partitions. With a ``table_prefix`` such as ``site.spring_``, the
    tables are also registered in the session catalog.
    """
    tables, n_buckets = Tables(
        spark, data_dir, splits_dir
    ), n_buckets or get_shuffle_partitions(spark)
    out = tables.output(
        out_dir, "bucketed_split_tables", "ratings", n_buckets=n_buckets, lam=lam
    )

    def build_salted_ratings() -> DataFrame:
        ratings = (
            get_splits(tables)
            .labelled()
            .select("rating_id", *RATING_FIELDS, "split_name")
        )
        hot_keys = busy_keys(
            ratings, "user_id", ratings.count() // (n_buckets * SLICES_PER_BUCKET) + 1
        )
        return with_slice(ratings, hot_keys, "rating_id").drop("n_slices")

    def build_user_effects() -> DataFrame:
        model = BiasModel.fit(
            bucketed_dfs["ratings"].filter("split_name = 'train'"),
            effects=MOVIE_USER,
            lam=lam,
        )
        return model.effects["user"].matched(
            bucketed_dfs["ratings"].select(BUCKET_KEYS).distinct()
        )

    bucketed_dfs = {}
    for name, build in (
        ("ratings", build_salted_ratings),
        ("user_effects", build_user_effects),
    ):
        table = BucketedTable(out / name)
        bucketed_dfs[name] = (
            table.read()
            if table.folder.exists()
            else table.save(build(), BUCKET_KEYS, n_buckets)
        )
        if table_prefix:
            table.register(table_prefix + name)
    joined = bucketed_dfs["ratings"].join(bucketed_dfs["user_effects"], BUCKET_KEYS)
    return joined.select(
        "rating_id", "split_name", "user_id", "rating", "user_n", "user_effect"
    )
