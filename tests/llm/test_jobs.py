"""Tests for the corpus jobs: parity with reference SQL, and handling of edge-case and empty tables."""

import pyarrow.parquet as pq
import pytest

from halfstar.cli import discover_jobs, build_parser
from halfstar.llm import jobs, jobs_sql
from halfstar.operators.frames import create_small_df
from tests.llm.support import (
    make_edge_case_rows,
    text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, run_sql

JOBS = discover_jobs([jobs])
PER_DOCUMENT_JOBS = [name for name in JOBS if name != "spelling_variants"]
SQL_BY_JOB = {
    "contamination_report": jobs_sql.CONTAMINATION_REPORT_SQL,
    "repeated_passage_report": jobs_sql.REPEATED_PASSAGE_REPORT_SQL,
    "spelling_variants": jobs_sql.SPELLING_VARIANTS_SQL,
    "fill_in_middle_report": jobs_sql.FILL_IN_MIDDLE_REPORT_SQL,
}


def write_corpus(docs, items, labels, output_dir) -> str:
    spark = docs.sparkSession
    tables = {
        "documents": docs,
        "benchmark": create_small_df(spark, items, "item_id BIGINT, text STRING"),
        "labels": create_small_df(spark, labels, "doc_id BIGINT, toxic INT"),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(odd_docs, tmp_path_factory):
    items = [(1, text(20, 7)), (None, None), (2, "")]
    labels = [(7, 1), (7, 1), (1, 0), (8, 0), (4, None), (None, 1)]
    return write_corpus(odd_docs, items, labels, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def empty_corpus(no_docs, tmp_path_factory):
    return write_corpus(no_docs, [], [], tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample_dir, name):
    tables = {
        table_name: pq.read_table(f"{sample_dir}/{table_name}.parquet")
        for table_name in ("documents", "benchmark")
    }
    assert_same_rows(JOBS[name](spark, sample_dir), run_sql(SQL_BY_JOB[name], **tables))


@pytest.mark.parametrize("name", PER_DOCUMENT_JOBS)
def test_reports_each_row_once_and_preserves_schema_on_empty_input(
    spark, odd_corpus, empty_corpus, name
):
    report_df = JOBS[name](spark, odd_corpus)
    empty_report_df = JOBS[name](spark, empty_corpus)
    first_piece_rows = [
        row for row in report_df.collect() if row.asDict().get("piece", 0) == 0
    ]
    assert to_sorted_tuples(row[:1] for row in first_piece_rows) == to_sorted_tuples(
        row[:1] for row in make_edge_case_rows()
    )
    assert (
        empty_report_df.collect() == [] and empty_report_df.dtypes == report_df.dtypes
    )


def test_cli_exposes_jobs_and_their_options():
    assert len(JOBS) == 13
    assert (
        build_parser([jobs])
        .parse_args(["balanced_shards", "corpus", "--n-shards", "4"])
        .n_shards
        == 4
    )
