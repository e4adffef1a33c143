"""Data quality checks for the models' assumptions about the ratings and their splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating_row, is_in_rating_range
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.partitions import run_concurrently
from halfstar.operators.splits import SPLIT_NAMES, Splits


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``check_name, n``: the number of rows matching each check. A row may match several checks.

    Rows are aggregated by all four columns, then by user-movie pair, then by movie. Each level detects its own
    duplicates and reduces the data, and only the last is joined to the catalogue.
    """
    missing_rating = F.expr("rating IS NULL OR isnan(rating)")
    row_checks = {
        "rows": F.lit(True),
        "null_user": F.isnull("user_id"),
        "null_movie": F.isnull("movie_id"),
        "null_ts": F.isnull("ts"),
        "missing_rating": missing_rating,
        "out_of_range": ~missing_rating & ~is_in_rating_range(),
        "off_step": is_in_rating_range() & F.expr("2 * rating <> rint(2 * rating)"),
        "usable": is_valid_rating_row(),
    }
    check_names = [*row_checks, "repeated_row"]
    by_pair = (
        ratings.groupBy("user_id", "movie_id", "rating", "ts")
        .agg(F.expr("count(*) AS copies"))
        .groupBy("user_id", "movie_id")
        .agg(
            *(
                F.sum(F.when(condition, F.col("copies"))).alias(name)
                for name, condition in row_checks.items()
            ),
            F.expr("sum(copies - 1) AS repeated_row"),
        )
    )
    by_movie = by_pair.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in check_names),
        F.expr(
            "sum(IF(user_id IS NULL OR movie_id IS NULL, 0, rows - 1)) AS repeated_pair"
        ),
    )
    check_names += ["repeated_pair", "unlisted_movie"]
    return (
        by_movie.join(
            movies.selectExpr("movie_id", "true AS listed"), "movie_id", "left"
        )
        .withColumn(
            "unlisted_movie",
            F.expr("IF(listed IS NULL AND movie_id IS NOT NULL, rows, 0)"),
        )
        .selectExpr(*(f"coalesce(sum({name}), 0) AS {name}" for name in check_names))
        .unpivot([], check_names, "check_name", "n")
    )


def audit_splits(splits: Splits) -> DataFrame:
    """Return each split's size, mean rating, and counts of cold-start, unseen-year and leaked rows.

    Each split is scored by a model fitted on the preceding splits. A key therefore counts as seen if and only if it
    first occurs in an earlier split, and a row is leaked if that holds for its user-movie pair.
    """
    split_position = F.array_position(F.lit(list(SPLIT_NAMES)), F.col("split_name"))
    ratings = splits.labelled().withColumn("stage", split_position)
    keys = {
        "user": ["user_id"],
        "movie": ["movie_id"],
        "year": ["rating_year"],
        "pair": ["user_id", "movie_id"],
    }

    def build_first_seen_lookup(name: str) -> Lookup:
        spans = ratings.groupBy(*keys[name]).agg(
            F.expr("min(stage) AS first"), F.expr("max(stage) AS last")
        )
        return Lookup.build(
            spans.filter("first < last").selectExpr(
                *keys[name], f"first AS {name}_from"
            ),
            *keys[name],
        )

    is_seen = {name: f"coalesce({name}_from < stage, false)" for name in keys}
    issue_counts = (
        join_lookups(
            ratings.filter("stage > 1"),
            run_concurrently(ratings.sparkSession, build_first_seen_lookup, keys),
        )
        .groupBy("split_name")
        .agg(
            F.expr(
                f"count_if(NOT ({is_seen['user']} AND {is_seen['movie']})) AS n_cold"
            ),
            F.expr(f"count_if(NOT {is_seen['year']}) AS n_unseen_year"),
            F.expr(f"count_if({is_seen['pair']}) AS n_leaked"),
        )
    )
    split_stats = ratings.groupBy("split_name").agg(
        F.expr("count(*) AS n"),
        F.expr("count(DISTINCT user_id) AS n_users"),
        F.expr("count(DISTINCT movie_id) AS n_movies"),
        F.expr("avg(rating) AS avg_rating"),
    )
    return split_stats.join(issue_counts, "split_name", "left")
