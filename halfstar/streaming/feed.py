"""Streaming jobs on the rating feed: incremental profiles, incremental effects and prediction monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import DEFAULT_LAMBDA
from halfstar.functions.numbers import double_sql, snap_to_zero
from halfstar.functions.ratings import SECONDS_PER_DAY, utc_date
from halfstar.models.bias import BiasModel
from halfstar.operators.catalogue import catalogue
from halfstar.operators.frames import collect_aggregates
from halfstar.plans.fitting import get_serving_model
from halfstar.sources.tables import Tables
from halfstar.storage.batches import AppendTable, MergeOnReadTable
from halfstar.streaming.runner import (
    FILES_PER_BATCH,
    upsert_totals,
    read_event_stream,
    follow_totals,
    run_batches,
)

LATE_SECONDS = 3_600


def stream_daily_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``daily_profile`` by UTC date and genres: rating count, mean rating and count over an hour late."""
    tables = Tables(spark, data_dir)
    out = tables.output(out_dir, "stream_daily_profile", source=data_dir)
    table = MergeOnReadTable(out / "daily_profile", ["rating_date", "genres"])
    genres_lookup = catalogue(tables.movies(), "genres")
    late_cutoff = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, ts + {LATE_SECONDS})"

    def update_profile(events: DataFrame, batch: int) -> None:
        grouped = genres_lookup.attach(events).groupBy(
            utc_date().alias("rating_date"), "genres"
        )
        totals = grouped.agg(
            F.expr("count(*) AS n"),
            F.expr("sum(rating) AS stars"),
            F.expr(f"count_if(received_at > {late_cutoff}) AS n_late"),
        )
        upsert_totals(
            table,
            totals,
            batch,
            lambda df: df.selectExpr("*", "stars / n AS avg_rating"),
        )

    run_batches(read_event_stream(tables, files_per_batch), out, update_profile)
    return table.read().select("rating_date", "genres", "n", "avg_rating", "n_late")


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Maintain regularized movie effects incrementally, aggregating the history once and then only new events.

    ``movie_totals`` stores counts and sums rather than effects: each event changes ``mu``, and therefore every
    movie's effect, but only one movie's totals.
    """
    tables = Tables(spark, data_dir)
    out = tables.output(out_dir, "stream_movie_effects", source=data_dir)
    table = MergeOnReadTable(out / "movie_totals", ["movie_id"])

    def to_increments(ratings: DataFrame) -> DataFrame:
        return ratings.selectExpr("movie_id", "1L AS n", "rating AS stars")

    follow_totals(
        to_increments(read_event_stream(tables, files_per_batch)),
        lambda: to_increments(tables.ratings()),
        table,
        out,
    )
    totals = table.read()
    (mu,) = collect_aggregates(totals, ["sum(stars) / sum(n)"])
    effect = snap_to_zero(f"(stars - n * {double_sql(mu)}) / (n + {double_sql(lam)})")
    return totals.select(
        "movie_id", "n", F.expr("stars / n AS avg_rating"), effect.alias("effect")
    )


def stream_user_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Maintain ``user_effects`` against a frozen ``model`` of ``mu`` and movie effects fitted on the history.

    Returns the users with at least one rating in the feed, including new users.
    """
    tables = Tables(spark, data_dir)
    out = tables.output(out_dir, "stream_user_effects", source=data_dir, lam=lam)
    model = BiasModel.stage(
        out / "model",
        lambda: BiasModel.fit(tables.ratings(), effects=["movie"], lam=lam),
    )
    table = MergeOnReadTable(out / "user_effects", ["user_id"])
    effect = snap_to_zero(f"residual / (n_history + n_feed + {double_sql(lam)})")

    def to_increments(ratings: DataFrame, from_feed: bool) -> DataFrame:
        counts = f"{int(not from_feed)}L AS n_history", f"{int(from_feed)}L AS n_feed"
        return model.predict(ratings, ["movie"]).selectExpr(
            "user_id", *counts, "rating - raw_prediction AS residual"
        )

    def load_history() -> DataFrame:
        return to_increments(tables.ratings(), from_feed=False)

    increments = to_increments(
        read_event_stream(tables, files_per_batch), from_feed=True
    )
    follow_totals(
        increments, load_history, table, out, lambda df: df.withColumn("effect", effect)
    )
    return table.read().filter("n_feed > 0").drop("residual")


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lam: float = DEFAULT_LAMBDA,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each event with a saved model and track daily RMSE against the global mean (``mu``) baseline.

    Events are appended to ``scored_events``, and their squared errors are accumulated in ``daily_errors``. Without
    a ``model_dir``, the first run fits a ``model`` on the history and saves it.
    """
    tables = Tables(spark, data_dir)
    out = tables.output(
        out_dir, "stream_error_monitor", source=data_dir, lam=lam, model_dir=model_dir
    )
    model = get_serving_model(tables, out, lam, model_dir)
    scored_events = AppendTable(out / "scored_events")
    daily_errors = MergeOnReadTable(out / "daily_errors", ["rating_date"])

    def score_batch(events: DataFrame, batch: int) -> None:
        scored = (
            model.narrowed_to(events)
            .serve(events, tables.movies())
            .withColumn("rating_date", utc_date())
        )
        columns = [
            "event_id",
            "user_id",
            "movie_id",
            "rating_date",
            "rating",
            "prediction",
        ]
        totals = (
            scored_events.append(scored.select(columns), batch)
            .groupBy("rating_date")
            .agg(
                F.expr("count(*) AS n"),
                F.expr("sum(pow(rating - prediction, 2)) AS squares"),
                F.expr(
                    f"sum(pow(rating - {double_sql(model.mu)}, 2)) AS baseline_squares"
                ),
            )
        )
        upsert_totals(daily_errors, totals, batch)

    run_batches(read_event_stream(tables, files_per_batch), out, score_batch)
    rmse_exprs = [
        "sqrt(squares / n) AS rmse",
        "sqrt(baseline_squares / n) AS baseline_rmse",
    ]
    return daily_errors.read().selectExpr("rating_date", "n", *rmse_exprs)


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    max_wait_seconds: int = SECONDS_PER_DAY,
    n_salts: int = 3,
) -> DataFrame:
    """Append to ``outcomes`` each rating made within ``max_wait_seconds`` after a request for its user and movie.

    The join key includes a time bucket (``slot``) of width ``max_wait_seconds``. Each request is replicated to its
    own bucket and the next, so a frequently requested pair is spread over many keys and a rating is only compared
    with requests close to it in time. Each bucket is also salted into an ``n_salts`` by ``n_salts`` grid. Requests
    are replicated across one row and ratings across one column, so they match exactly once, and even a burst for
    one pair within one bucket is spread over several tasks. Salting multiplies the state size by ``n_salts``.
    """
    tables = Tables(spark, data_dir)
    settings = {
        "source": data_dir,
        "max_wait_seconds": max_wait_seconds,
        "n_salts": n_salts,
    }
    out = tables.output(out_dir, "stream_request_outcomes", **settings)
    time_bucket = f"floor(ts / {max_wait_seconds})"
    explode_salts = f"explode(sequence(0, {n_salts - 1}))"
    requests = (
        tables.stream("score_requests", files_per_batch)
        .dropna()
        .dropDuplicates(["request_id"])
        .selectExpr(
            "* EXCEPT (ts)",
            "ts AS asked_at",
            f"explode(array({time_bucket}, {time_bucket} + 1)) AS slot",
        )
        .selectExpr(
            "*",
            f"pmod(hash(request_id), {n_salts}) AS grid_row",
            f"{explode_salts} AS grid_column",
        )
    )
    matches = (
        read_event_stream(tables, files_per_batch)
        .selectExpr("*", f"{time_bucket} AS slot")
        .selectExpr(
            "*",
            f"{explode_salts} AS grid_row",
            f"pmod(hash(event_id), {n_salts}) AS grid_column",
        )
        .join(requests, ["user_id", "movie_id", "slot", "grid_row", "grid_column"])
        .selectExpr("request_id", "event_id", "rating", "ts - asked_at AS wait_seconds")
        .filter(f"wait_seconds BETWEEN 0 AND {max_wait_seconds}")
    )
    outcomes = AppendTable(out / "outcomes")
    run_batches(matches, out, outcomes.append)
    return outcomes.read()
