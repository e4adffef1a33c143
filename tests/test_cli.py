"""Tests for the command-line interface."""

from fractions import Fraction

from halfstar.cli import discover_jobs, build_parser, main
from halfstar.plans.exploration_sql import YEAR_PROFILE_SQL
from tests.support.compare import assert_same_rows, run_sql


def test_job_parameters_are_parsed_as_typed_options():
    parse = build_parser().parse_args
    assert parse(["sweep_full", "tables", "--lams", "1", "2.5"]).lams == [1.0, 2.5]
    assert parse(["stratified_split", "tables", "--share", "1/8"]).share == Fraction(
        1, 8
    )
    assert parse(["final_model", "tables", "--out-dir", "out"]).out_dir == "out"


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_main_runs_job_and_writes_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("halfstar.cli.build_session", lambda app_name: spark)
    main(["year_profile", sample_dir, "--result", str(tmp_path / "years")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "years")),
        run_sql(YEAR_PROFILE_SQL, sample_dir),
    )
