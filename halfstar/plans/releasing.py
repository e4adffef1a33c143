"""Weekly retraining with a promotion gate that prevents a worse model from replacing the live one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import DEFAULT_LAMBDA
from halfstar.models.releases import ReleaseLog
from halfstar.models.versions import TRAINING_COLUMNS
from halfstar.operators.catalogue import catalogue
from halfstar.operators.frames import create_small_df
from halfstar.sources.tables import Tables
from halfstar.storage.scratch import release_stash, stash

VERDICTS = (
    "week_start STRING, n BIGINT, n_train BIGINT, live_week STRING, "
    "live_rmse DOUBLE, candidate_rmse DOUBLE, baseline_rmse DOUBLE, promoted BOOLEAN"
)


def gated_model_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    today: str | None = None,
) -> DataFrame:
    """Train a candidate for each week of the feed, and promote it if it beats the live model on that week's events.

    Weeks start on Monday and are based on arrival time. Each candidate is trained on the historical ratings and all
    earlier weeks, and must also beat its own global-mean baseline. Serving jobs accept the ``releases`` output as
    their ``model_dir`` and load the live model from it.

    A rerun skips weeks that were already evaluated, and raises an error if those weeks or their event counts have
    changed. If the feed is still growing, pass ``today`` as an ISO date so that only complete weeks are evaluated.
    """
    tables = Tables(spark, data_dir)
    release_log = ReleaseLog(
        tables.output(out_dir, "gated_model_release", "ratings", "movies", lam=lam)
        / "releases"
    )
    events = tables.events().select(
        *TRAINING_COLUMNS, F.expr("trunc(DATE(received_at), 'week') AS week_start")
    )
    if today:
        events = events.filter(
            F.date_add("week_start", 7) <= F.lit(date.fromisoformat(today))
        )
    # Sort the files by week so that data skipping prunes most other rows when evaluating a single week.
    events = catalogue(tables.movies(), "genres").attach(
        events, skewed_like=tables.read("rating_feed")
    )
    events = stash(events.sortWithinPartitions("week_start"))

    weekly_counts = sorted(
        map(tuple, events.groupBy(F.col("week_start").cast("string")).count().collect())
    )
    evaluated_counts = [result[:2] for result in release_log.verdicts()]
    if weekly_counts[: len(evaluated_counts)] != evaluated_counts:
        raise ValueError(
            f"The feed no longer has the weeks that {out_dir} has judged; choose a new output folder"
        )
    pending_weeks = [week for week, _ in weekly_counts[len(evaluated_counts) :]]
    release_log.run(
        tables.ratings().select(*TRAINING_COLUMNS),
        events,
        tables.movies(),
        pending_weeks,
        lam,
    )
    release_stash(events)
    date_columns = {name: F.to_date(name) for name in ("week_start", "live_week")}
    return create_small_df(spark, release_log.verdicts(), VERDICTS).withColumns(
        date_columns
    )
