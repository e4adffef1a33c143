"""Tests for the zip data source: batch reads, filter pushdown and exactly-once streaming ingestion."""

import io
import json
import os

import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan, In, StringStartsWith

from halfstar.plans.loading import zip_release_source
from halfstar.sources.archives import read_archive_blocks
from halfstar.sources.zip_lines import FetchedFile, FetchError, ZipBatchReader
from halfstar.streaming.ingest import stream_zip_releases
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_plan_text
from tests.support.stops import stopped_before
from tests.test_archives import ARCHIVE_CONTENTS, MOVIES, RATINGS, read_member_lines

ZIP_FILES = {
    f"{'ab'[index % 2]} 100%/é{index}.zip": content or b""
    for index, content in enumerate(ARCHIVE_CONTENTS)
}
MEMBERS = (RATINGS, MOVIES)
UNREADABLE_MEMBERS = sorted(
    (name, member)
    for name in ZIP_FILES
    for member in MEMBERS
    if read_member_lines(ZIP_FILES[name], member) is None
)


def write_named_zips(folder, names) -> str:
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(ZIP_FILES.get(name, ARCHIVE_CONTENTS[0]))
    return str(folder)


def expected_zip_lines(names, members=MEMBERS) -> list[tuple]:
    lines_by_member = {
        (name, member): read_member_lines(ZIP_FILES[name], member) or []
        for name in names
        for member in members
    }
    return sorted(
        (*key, *line)
        for key, lines in lines_by_member.items()
        for line in enumerate(lines, start=1)
    )


def test_reads_all_lines_and_reports_unreadable_members(spark, tmp_path):
    folder = write_named_zips(
        tmp_path / "new é+", [*ZIP_FILES, "_partial/x.zip", ".x.zip", "x.zip.part"]
    )
    lines_df = zip_release_source(spark, folder)
    assert lines_df.filter("file_name = 'none.zip'").collect() == []
    rows = collect_sorted_rows(lines_df)
    assert [row[:4] for row in rows if row[4] is None] == expected_zip_lines(ZIP_FILES)
    assert [row[:2] for row in rows if row[4] and row[3] is None] == UNREADABLE_MEMBERS


def test_predicate_is_pushed_down_and_later_filters_do_not_leak_into_source(
    spark, tmp_path
):
    folder = write_named_zips(tmp_path, ZIP_FILES)
    filtered_df = zip_release_source(
        spark,
        folder,
        where=f"member_name = '{MOVIES}' AND file_name LIKE 'a%' AND line_no > 0",
    )
    assert "EqualTo(member_name" in get_plan_text(filtered_df, "formatted")
    union_df = filtered_df.union(filtered_df.filter("file_name = 'none.zip'"))
    assert collect_sorted_rows(union_df.drop("reason")) == expected_zip_lines(
        [name for name in ZIP_FILES if name[0] == "a"], [MOVIES]
    )
    assert (
        zip_release_source(spark, folder, where="file_name = 'none.zip'").collect()
        == []
    )


def test_file_and_member_name_filters_prune_partitions(tmp_path):
    write_named_zips(tmp_path, ZIP_FILES)
    options = {
        "members": json.dumps(MEMBERS),
        "partition_bytes": "1",
        "push_filters": "true",
    }
    reader = ZipBatchReader({"path": tmp_path.as_uri(), **options})
    assert len(reader.partitions()) == 2 * len(ZIP_FILES)
    names = tuple(ZIP_FILES)[:3]
    unsupported_filters = [GreaterThan(("line_no",), 1), EqualTo(("line",), "x")]
    pushed_filters = [
        EqualTo(("member_name",), MOVIES),
        In(("file_name",), names),
        StringStartsWith(("file_name",), "b"),
    ]
    assert (
        reader.pushFilters(pushed_filters + unsupported_filters) == unsupported_filters
    )
    assert [partition.value for partition in reader.partitions()] == [
        ([names[1]], MOVIES)
    ]


def test_file_system_error_is_not_treated_as_corrupt_archive():
    class FlakyFile(io.BytesIO):
        def read(self, n_bytes=None):
            if self.tell():
                raise ConnectionResetError("made up for the test")
            return super().read(n_bytes)

    with pytest.raises(FetchError):
        list(
            read_archive_blocks(FetchedFile(FlakyFile(ARCHIVE_CONTENTS[0])), [RATINGS])
        )


def test_stream_reads_each_file_once_across_restarts_even_with_old_mtime(
    spark, tmp_path
):
    folder = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    names = list(ZIP_FILES)
    with stopped_before("problems/batch=1"):
        stream_zip_releases(spark, write_named_zips(folder, names[1:]), out_dir)
    write_named_zips(folder, names[:1])
    os.utime(folder / names[0], (0, 0))
    for _ in range(2):
        assert collect_sorted_rows(
            stream_zip_releases(spark, str(folder), out_dir)
        ) == expected_zip_lines(ZIP_FILES)
    assert [
        row[:2]
        for row in collect_sorted_rows(spark.read.parquet(f"{out_dir}/problems"))
    ] == UNREADABLE_MEMBERS


def test_reports_empty_first_file_and_reads_remaining_files(spark, tmp_path):
    valid_names = list(ZIP_FILES)[:1]
    (tmp_path / "0.zip").touch()
    rows = collect_sorted_rows(
        zip_release_source(spark, write_named_zips(tmp_path, valid_names))
    )
    assert [row[:4] for row in rows if row[4] is None] == expected_zip_lines(
        valid_names
    )
    assert [row[:2] for row in rows if row[4]] == [
        ("0.zip", member) for member in sorted(MEMBERS)
    ]


def test_stream_continues_after_batch_with_only_an_empty_file(spark, tmp_path):
    folder = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    valid_names = list(ZIP_FILES)[:1]
    folder.mkdir()
    (folder / "0.zip").touch()
    assert collect_sorted_rows(stream_zip_releases(spark, str(folder), out_dir)) == []
    assert collect_sorted_rows(
        stream_zip_releases(spark, write_named_zips(folder, valid_names), out_dir)
    ) == expected_zip_lines(valid_names)
    problems = collect_sorted_rows(spark.read.parquet(f"{out_dir}/problems"))
    assert [row[:2] for row in problems] == [
        ("0.zip", member) for member in sorted(MEMBERS)
    ]
