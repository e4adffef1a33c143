"""Tests for streaming jobs with multiple micro-batches, out-of-order events, restarts and late-arriving files."""

import random

import pyarrow.parquet as pq
import pytest

from halfstar.sources.tables import Tables
from halfstar.storage.batches import MergeOnReadTable
from halfstar.streaming import feed, feed_sql
from halfstar.streaming.runner import read_event_stream
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import get_plan_text
from tests.support.stops import stopped_before
from tests.support.tables import (
    to_arrival_time,
    deliver,
    add_row_ids,
    make_edge_case_tables,
    write_tables,
)

# Maps each streaming job to the output path in its second batch where a failure is injected.
INTERRUPT_PATHS = {
    "stream_daily_profile": "daily_profile/changes/batch=2",
    "stream_movie_effects": "movie_totals/changes/batch=2",
    "stream_user_effects": "user_effects/changes/batch=2",
    "stream_error_monitor": "daily_errors/changes/batch=2",
    "stream_request_outcomes": "outcomes/batch=2",
}


@pytest.mark.parametrize("name", INTERRUPT_PATHS)
def test_restart_does_not_lose_or_duplicate_rows(spark, tmp_path, name):
    job = getattr(feed, name)
    rows = make_edge_case_tables()
    data_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    deliver(data_dir, "ratings", rows["ratings"])
    deliver(data_dir, "movies", rows["movies"])

    def deliver_chunk(chunk_index):
        for table in ("rating_feed", "score_requests"):
            deliver(
                data_dir,
                table,
                random.Random(3).sample(rows[table], len(rows[table]))[chunk_index::3],
            )

    deliver_chunk(0)
    deliver_chunk(1)
    with stopped_before(INTERRUPT_PATHS[name]):
        job(spark, data_dir, out_dir, files_per_batch=1)
    deliver_chunk(2)
    result = job(spark, data_dir, out_dir, files_per_batch=1)
    assert_same_rows(
        result, run_sql(getattr(feed_sql, f"{name.upper()}_SQL"), data_dir)
    )


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_upsert = MergeOnReadTable.upsert

    def upsert_then_fail(table, totals, batch_id):
        original_upsert(table, totals, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(MergeOnReadTable, "upsert", upsert_then_fail)
        feed.stream_movie_effects(spark, odd_dir, str(tmp_path))

    monkeypatch.delattr("halfstar.sources.tables.Tables.ratings")
    result = feed.stream_movie_effects(spark, odd_dir, str(tmp_path))
    assert_same_rows(result, run_sql(feed_sql.STREAM_MOVIE_EFFECTS_SQL, odd_dir))


def test_salt_count_does_not_change_join_result(spark, odd_dir):
    matches = feed.stream_request_outcomes(spark, odd_dir, n_salts=1)
    assert_same_rows(matches, run_sql(feed_sql.STREAM_REQUEST_OUTCOMES_SQL, odd_dir))


def test_skewed_join_key_is_spread_across_tasks(spark, tmp_path):
    events = add_row_ids([(1, 1, 4.0, 100, to_arrival_time(100))] * 90)
    requests = add_row_ids([(1, 1, 50)] * 90)
    data_dir = write_tables(
        tmp_path / "in", rating_feed=events, score_requests=requests
    )
    feed.stream_request_outcomes(spark, data_dir, str(tmp_path / "out"))
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("out/outcomes/*/*.parquet")
    ]
    assert sum(rows_per_task) == 90 * 90 and max(rows_per_task) < 0.5 * sum(
        rows_per_task
    )


def test_event_stream_deduplicates_without_python_udfs(spark, odd_dir):
    plan = get_plan_text(read_event_stream(Tables(spark, odd_dir), 1))
    assert "Deduplicate" in plan and "Arrow" not in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["stream_movie_effects", "stream_user_effects"])
def test_later_batch_with_scattered_keys_does_not_read_history_or_stored_totals(
    spark, tmp_path, monkeypatch, name
):
    def make_events(keys: range) -> list[tuple]:
        return [(key, key, key, 5.0, 77, to_arrival_time(77)) for key in keys]

    history = add_row_ids((key, key, 0.5 + key % 9 / 2, 0) for key in range(30_000))
    data_dir = write_tables(
        tmp_path / "in", ratings=history, rating_feed=make_events(range(10))
    )
    job = getattr(feed, name)
    out_dir = tmp_path / "out"
    job(spark, data_dir, str(out_dir))

    # Corrupt the ratings and all stored totals while the batch runs, so that any read of them fails.
    patterns = (
        "in/ratings.parquet/*.parquet",
        "out/history_totals/*.parquet",
        "out/*/*/batch=*/*.parquet",
    )
    assert all(any(tmp_path.glob(pattern)) for pattern in patterns)
    original_contents = {
        file: file.read_bytes()
        for pattern in patterns
        for file in tmp_path.glob(pattern)
    }
    original_follow_totals = feed.follow_totals

    def follow_totals_with_corrupt_files(*args):
        for file, content in original_contents.items():
            file.write_bytes(bytes(len(content)))
        original_follow_totals(*args)
        for file, content in original_contents.items():
            file.write_bytes(content)

    monkeypatch.setattr(feed, "follow_totals", follow_totals_with_corrupt_files)
    deliver(data_dir, "rating_feed", make_events(range(0, 35_000, 7)))
    assert_same_rows(
        job(spark, data_dir, str(out_dir)),
        run_sql(getattr(feed_sql, f"{name.upper()}_SQL"), data_dir),
    )
