"""Tests for gated model releases: the live model after rejections and crashes, and state kept across restarts."""

import pytest

from halfstar.models.releases import ReleaseLog
from halfstar.plans.releasing import gated_model_release
from halfstar.plans.releasing_sql import GATED_MODEL_RELEASE_SQL
from halfstar.plans.serving import score_requested_pairs
from halfstar.storage.folder import Folder
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.stops import get_file_mtimes, stopped_before
from tests.support.tables import to_arrival_time, deliver, add_row_ids, write_tables

# Monday, 1 January 2024.
FIRST_MONDAY_TS = 1_704_067_200
SECONDS_PER_WEEK = 7 * 86_400

HISTORICAL_RATINGS = add_row_ids(
    (user, movie, rating, 0)
    for user in range(10)
    for movie, rating in ((1, 5.0), (2, 1.0))
)

# Weekly ratings of a new movie. The third week is an outlier that degrades the fourth week's candidate model.
NEW_MOVIE_RATINGS = [5.0, 5.0, 0.5, 5.0]


def make_week_events(week: int) -> list[tuple]:
    """Return rating events spanning the first to the last second of the given week."""
    ratings = [
        (1, 5.0, 0),
        (2, 1.0, SECONDS_PER_WEEK - 1),
        *[(3, NEW_MOVIE_RATINGS[week], 50)] * 8,
    ]
    return [
        (
            100 * week + user,
            user,
            movie,
            rating,
            0,
            to_arrival_time(FIRST_MONDAY_TS + week * SECONDS_PER_WEEK + offset_seconds),
        )
        for user, (movie, rating, offset_seconds) in enumerate(ratings)
    ]


def test_crashes_and_rejections_leave_live_model_unchanged(spark, tmp_path):
    feed = [event for week in range(4) for event in make_week_events(week)]
    data_dir = write_tables(
        tmp_path / "in", ratings=HISTORICAL_RATINGS, rating_feed=feed + feed[::3]
    )
    out_dir = tmp_path / "out"
    requests_dir = write_tables(
        tmp_path / "requests", score_requests=[(1, None, 3, None)]
    )
    release_log = ReleaseLog(Folder(spark, str(out_dir / "releases")))

    def get_live_prediction() -> float:
        return (
            score_requested_pairs(
                spark.newSession(), requests_dir, model_dir=release_log.folder.path
            )
            .first()
            .prediction
        )

    with stopped_before("2024-01-08/verdict.json"):
        gated_model_release(spark, data_dir, str(out_dir))
    assert (
        release_log.live_week() == "2024-01-01"
        and get_live_prediction() == pytest.approx(3.0)
    )

    mtimes_before = get_file_mtimes(out_dir / "releases")
    result_df = gated_model_release(spark, data_dir, str(out_dir))
    assert_same_rows(result_df, run_sql(GATED_MODEL_RELEASE_SQL, data_dir))
    assert mtimes_before.items() <= get_file_mtimes(out_dir / "releases").items()
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [
        False,
        True,
        False,
        False,
    ]
    assert release_log.live_week() == "2024-01-08" and get_live_prediction() > 4


def test_weekly_runs_evaluate_only_complete_weeks_and_reject_changed_history(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", rating_feed=make_week_events(0) + make_week_events(1)[:3]
    )
    out_dir = str(tmp_path / "out")
    (first_week,) = collect_sorted_rows(
        gated_model_release(spark, data_dir, out_dir, today="2024-01-14")
    )
    assert first_week[1:3] + first_week[4:] == (10, 0, None, None, None, False)

    deliver(data_dir, "rating_feed", make_week_events(1))
    result_df = gated_model_release(spark, data_dir, out_dir, today="2024-01-15")
    assert_same_rows(result_df, run_sql(GATED_MODEL_RELEASE_SQL, data_dir))
    assert (
        collect_sorted_rows(result_df)[0] == first_week
        and collect_sorted_rows(result_df)[1][-1]
    )

    deliver(
        data_dir, "rating_feed", [(999, 1, 1, 3.0, 0, to_arrival_time(FIRST_MONDAY_TS))]
    )
    with pytest.raises(ValueError, match="no longer"):
        gated_model_release(spark, data_dir, out_dir)
