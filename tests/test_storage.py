"""Tests that table writes are atomic and idempotent, and never delete or overwrite a caller's files."""

import json
from types import SimpleNamespace

import pytest

from halfstar.models.versions import ModelVersionStore
from halfstar.operators.frames import create_small_df
from halfstar.plans.end_to_end import tune_and_refit
from halfstar.plans.end_to_end_sql import TUNE_AND_REFIT_SQL
from halfstar.plans.fitting import incremental_model_refresh, regularised_effects
from halfstar.plans.fitting_sql import (
    INCREMENTAL_MODEL_REFRESH_SQL,
    REGULARISED_EFFECTS_SQL,
)
from halfstar.plans.serving import score_requested_pairs
from halfstar.plans.serving_sql import SCORE_REQUESTED_PAIRS_SQL
from halfstar.plans.upkeep import (
    append_new_ratings,
    current_ratings_table,
    merge_movie_catalogue,
    upsert_current_ratings,
)
from halfstar.plans.upkeep_sql import (
    APPEND_NEW_RATINGS_SQL,
    MERGE_MOVIE_CATALOGUE_SQL,
    UPSERT_CURRENT_RATINGS_SQL,
)
from halfstar.storage.batches import MergeOnReadTable
from halfstar.storage.folder import Folder, open_job_folder
from halfstar.storage.scratch import release_stash, get_shared_folder, stash
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.stops import get_file_mtimes, stopped_before
from tests.support.tables import deliver, make_edge_case_tables, write_tables


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stash(spark.range(3)).inputFiles()
    )


def test_release_stash_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = stash(spark.range(3))
    saved_df = Folder(spark, str(tmp_path / "numbers")).save(spark.range(3))
    release_stash(scratch_df)
    assert not Folder(spark, scratch_df.inputFiles()[0]).exists()
    with pytest.raises(KeyError):
        release_stash(saved_df)
    assert saved_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_save_is_atomic_and_never_overwrites(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with stopped_before("/numbers"):
        (folder / "numbers").save(spark.range(9))
    assert folder.names() == []
    assert (folder / "numbers").save(spark.range(3)).count() == 3
    assert (folder / "numbers").save(spark.range(5)).count() == 3


def test_job_folder_rejects_changed_parameters_or_input(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    input_dirs = [write_tables(tmp_path / "in")]
    assert open_job_folder(spark, out_dir, "job", input_dirs, lam=1) == open_job_folder(
        spark, out_dir, "job", input_dirs, lam=1
    )
    with pytest.raises(ValueError, match="new output folder"):
        open_job_folder(spark, out_dir, "job", input_dirs, lam=2)
    deliver(input_dirs[0], "ratings", [(1, 1, 1, 3.0, 0)])
    with pytest.raises(ValueError, match="new output folder"):
        open_job_folder(spark, out_dir, "job", input_dirs, lam=1)


def test_merge_on_read_table_skips_replayed_batches_and_compacts(spark, tmp_path):
    table = MergeOnReadTable(Folder(spark, str(tmp_path)), ["key"], min_pending=2)
    batches = [
        (0, {"a": 0, None: 0}),
        (1, {"b": 1, None: 1}),
        (2, {"b": 2}),
        (2, {"b": 9}),
        (3, {"a": 3}),
    ]
    for batch_id, rows in batches:
        table.upsert(
            create_small_df(spark, rows.items(), "key STRING, value INT"), batch_id
        )
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 2), (None, 1)]
    assert table.snapshots.batches() == [0, 2]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = MergeOnReadTable(Folder(spark, str(tmp_path)), ["id"], min_pending=2)
    for n_rows in (100_000, 1, 2, 3, 4):
        table.upsert(spark.range(0, n_rows, numPartitions=1))
    assert table.snapshots.batches() == [0] and table.read().count() == 100_000


@pytest.mark.parametrize(
    "job, delivered, sql",
    [
        (append_new_ratings, "rating_feed", APPEND_NEW_RATINGS_SQL),
        (upsert_current_ratings, "rating_feed", UPSERT_CURRENT_RATINGS_SQL),
        (merge_movie_catalogue, "movie_lines", MERGE_MOVIE_CATALOGUE_SQL),
    ],
    ids=["append", "upsert", "catalogue"],
)
def test_incremental_jobs_ingest_new_data_and_are_idempotent(
    spark, tmp_path, job, delivered, sql
):
    tables = make_edge_case_tables()
    data_dir = write_tables(
        tmp_path / "in", **{**tables, delivered: tables[delivered][::2]}
    )
    job(spark, data_dir, str(tmp_path / "out"))
    deliver(data_dir, delivered, tables[delivered][1::2])
    assert_same_rows(
        job(spark, data_dir, str(tmp_path / "out")), run_sql(sql, data_dir)
    )
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert_same_rows(
        job(spark, data_dir, str(tmp_path / "out")), run_sql(sql, data_dir)
    )
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_crash_during_upsert_leaves_table_readable(spark, odd_dir, tmp_path):
    with stopped_before("changes/batch=2"):
        upsert_current_ratings(spark, odd_dir, str(tmp_path))
    partial_df = current_ratings_table(Folder(spark, str(tmp_path))).read()
    assert (
        partial_df.count()
        == partial_df.select("user_id", "movie_id").distinct().count()
        > 0
    )
    final_df = upsert_current_ratings(spark, odd_dir, str(tmp_path), n_batches=2)
    assert_same_rows(final_df, run_sql(UPSERT_CURRENT_RATINGS_SQL, odd_dir))


def test_tuning_reuses_completed_stages_after_crash(
    spark, sample_dir, tmp_path, monkeypatch
):
    with stopped_before("/model"):
        tune_and_refit(spark, sample_dir, str(tmp_path))
    monkeypatch.delattr("halfstar.plans.holdouts.split_three_ways")
    monkeypatch.delattr("halfstar.plans.end_to_end.sweep")

    result_df = tune_and_refit(spark, sample_dir, str(tmp_path))
    assert_same_rows(result_df, run_sql(TUNE_AND_REFIT_SQL, sample_dir))
    metadata = json.loads((tmp_path / "model" / "model.json").read_text())
    assert (metadata["lam"], metadata["mu"], metadata["bounds"]) == (
        result_df.first().best_lam,
        result_df.first().mu,
        [0.5, 5],
    )


def test_model_refresh_keeps_previous_version_on_crash_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    version_store = ModelVersionStore(Folder(spark, str(tmp_path / "versions")))
    with stopped_before("v000002"):
        incremental_model_refresh(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        version_store.model(version_store.latest()).effect_rows(),
        run_sql(REGULARISED_EFFECTS_SQL, odd_dir),
    )

    incremental_model_refresh(spark, odd_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    rerun_df = incremental_model_refresh(spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df, run_sql(INCREMENTAL_MODEL_REFRESH_SQL, odd_dir))
    assert version_store.latest() == 2 and get_file_mtimes(tmp_path) == mtimes_before


def test_scores_requests_from_saved_model_without_ratings_history(
    spark, odd_dir, tmp_path
):
    regularised_effects(spark, odd_dir, str(tmp_path / "fitted"))
    for table in ("movies", "score_requests"):
        deliver(tmp_path / "in", table, make_edge_case_tables()[table])
    model_dir = str(tmp_path / "fitted" / "model")
    scored_df = score_requested_pairs(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), model_dir=model_dir
    )
    assert_same_rows(scored_df, run_sql(SCORE_REQUESTED_PAIRS_SQL, odd_dir))
