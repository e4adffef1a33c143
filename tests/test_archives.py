"""Tests for zip archive ingestion against a plain Python reference that reads each archive in memory."""

import io
import re
import zipfile
import zlib

import pyarrow as pa
import pytest

from halfstar.plans.end_to_end import archives_to_final_rmse, zip_files_to_final_rmse
from halfstar.plans.end_to_end_sql import FINAL_RMSE_OF_LOADED_RATINGS_SQL
from halfstar.plans.loading import archives_to_tables, load_archives, read_archive_lines
from halfstar.plans.tuning import model_leaderboard
from halfstar.plans.tuning_sql import MODEL_LEADERBOARD_SQL
from halfstar.sources import archives as zip_source
from halfstar.sources.archives import MAX_FILE_SETTING, read_zip_files, extract_archives
from halfstar.sources.releases import parse_releases
from halfstar.sources.tables import Tables
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.plans import settings
from tests.support.stops import get_file_mtimes, stopped_before
from tests.support.tables import add_row_ids, read_rows, write_tables, make_zip

RATINGS = "release/ratings.dat"
MOVIES = "release/movies.dat"
NUMERIC_FIELD_PATTERNS = (
    r"[+-]?\d+",
    r"[+-]?\d+",
    r"[+-]?\d+(\.\d+)?",
    r"[+-]?\d{1,10}",
)

# These archives, including the deliberately corrupted ones, are synthetic test data.
VALID_MEMBERS = {
    RATINGS: b"1::10::4::5\r\n\r\n1::11::0.5::6\n1::12::9::7\n1::12::3::\xff\n2\t13\t3\t8\r",
    MOVIES: b"10::Caf\xe9 (2001)::A::B\r\n10::Later::C\n 11\r::Short\nx::Bad::Id\n13::Odd\r::D\r\r\n",
    "release/draft/ratings.dat": b"9::9::5::9\n",
}
ARCHIVE_CONTENTS = [
    make_zip(VALID_MEMBERS),
    make_zip(VALID_MEMBERS),
    make_zip(VALID_MEMBERS, zipfile.ZIP_STORED).replace(b"1::11::0.5", b"1::11::1.5"),
    make_zip({RATINGS: VALID_MEMBERS[RATINGS]}),
    make_zip(VALID_MEMBERS)[:-30],
    b"plain text",
    b"",
    None,
    make_zip({RATINGS: b"\n", MOVIES: b""}),
]


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory):
    archives = add_row_ids(
        (f"{i}.zip", content) for i, content in enumerate(ARCHIVE_CONTENTS)
    )
    return write_tables(tmp_path_factory.mktemp("archives"), rating_archives=archives)


@pytest.fixture(params=["sample_dir", "damaged_dir"])
def archives_dir(request):
    return request.getfixturevalue(request.param)


def read_member_lines(content, member_name):
    try:
        text = (
            zipfile.ZipFile(io.BytesIO(content))
            .read(member_name)
            .decode(errors="replace")
        )
    except (zipfile.BadZipFile, zlib.error, KeyError):
        return None
    lines = re.split("\r?\n", text)
    return lines if lines[-1] else lines[:-1]


def expected_lines(data_dir):
    return sorted(
        (archive_id, member_name, line_no, line)
        for archive_id, _, content in read_rows(data_dir, "rating_archives")
        for member_name in (RATINGS, MOVIES)
        for line_no, line in enumerate(
            read_member_lines(content, member_name) or [], start=1
        )
    )


def parse_catalogue(movie_lines):
    catalogue = {}
    for line in movie_lines:
        movie, title, genres, *_ = *line.split("::", 2), "", ""
        if (
            re.fullmatch(NUMERIC_FIELD_PATTERNS[0], movie.strip(" \r"), re.ASCII)
            and -(2**63) <= int(movie) < 2**63
        ):
            catalogue.setdefault(int(movie), (title, genres))
    return catalogue


def expected_tables(data_dir):
    """Return the ratings with sequential ids, joined to the merged catalogue, plus a row for each unrated movie."""
    movies = {}
    for _, _, content in sorted(read_rows(data_dir, "rating_archives")):
        if read_member_lines(content, RATINGS) is not None:
            movies |= parse_catalogue(read_member_lines(content, MOVIES) or [])
    rows = add_row_ids(
        (*row[2:6], *movies.get(row[3], (None, None)))
        for row in collect_sorted_rows(expected_ratings(data_dir))
    )
    rows += [
        (None, None, movie, None, None, *movies[movie])
        for movie in movies.keys() - {row[2] for row in rows}
    ]
    return pa.table(
        list(zip(*rows)),
        names=["rating_id", "user_id", "movie_id", "rating", "ts", "title", "genres"],
    )


def write_zip_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content or b"")
    return str(folder)


def expected_ratings(data_dir):
    rows = []
    for archive_id, _, content in read_rows(data_dir, "rating_archives"):
        rating_lines = read_member_lines(content, RATINGS)
        movie_lines = read_member_lines(content, MOVIES)
        if rating_lines is None or movie_lines is None:
            continue
        catalogue = parse_catalogue(movie_lines)
        for line_no, line in enumerate(rating_lines, start=1):
            fields = [field.strip(" \r") for field in re.split("::|\t", line)]
            if len(fields) == 4 and all(
                re.fullmatch(p, field, re.ASCII)
                for p, field in zip(NUMERIC_FIELD_PATTERNS, fields)
            ):
                user, movie, rating, ts = (
                    cast(field) for cast, field in zip((int, int, float, int), fields)
                )
                if 0.5 <= rating <= 5 and all(
                    -(2**63) <= value < 2**63 for value in (user, movie)
                ):
                    rows.append(
                        (
                            archive_id,
                            line_no,
                            user,
                            movie,
                            rating,
                            ts,
                            *catalogue.get(movie, (None, None)),
                        )
                    )
    columns = [
        "archive_id",
        "line_no",
        "user_id",
        "movie_id",
        "rating",
        "ts",
        "title",
        "genres",
    ]
    return pa.table(list(zip(*rows)), names=columns)


def test_archive_lines_match_reference(spark, archives_dir):
    assert collect_sorted_rows(
        read_archive_lines(spark, archives_dir)
    ) == expected_lines(archives_dir)


@pytest.mark.parametrize("block_bytes", [1, 12])
def test_extracted_lines_are_independent_of_block_size(spark, damaged_dir, block_bytes):
    extracted = extract_archives(
        Tables(spark, damaged_dir).read("rating_archives"),
        [RATINGS, MOVIES],
        block_bytes,
    )
    assert collect_sorted_rows(extracted.lines()) == expected_lines(damaged_dir)


def test_loaded_ratings_match_reference(spark, archives_dir):
    assert_same_rows(load_archives(spark, archives_dir), expected_ratings(archives_dir))


def test_load_records_rejection_reasons_and_is_idempotent(spark, damaged_dir, tmp_path):
    load_archives(spark, damaged_dir, str(tmp_path))
    assert_same_rows(
        load_archives(spark, damaged_dir, str(tmp_path)), expected_ratings(damaged_dir)
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected_archives"))
    ) == [
        (3, RATINGS, "failed_checksum"),
        (4, MOVIES, "missing_member"),
        (5, None, "not_a_zip"),
        (6, None, "not_a_zip"),
        (7, None, "no_content"),
        (8, None, "no_content"),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_lines")).filter(
        "archive_id = 1"
    )
    assert collect_sorted_rows(
        rejected_df.select("member_name", "line_no", "reason")
    ) == [
        (MOVIES, 4, "bad_id"),
        (RATINGS, 2, "bad_fields"),
        (RATINGS, 4, "bad_range"),
        (RATINGS, 5, "bad_number"),
    ]


def test_pipeline_resumes_after_failure(spark, sample_dir, tmp_path):
    with stopped_before("/model"):
        archives_to_final_rmse(spark, sample_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)

    result = archives_to_final_rmse(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        result,
        run_sql(FINAL_RMSE_OF_LOADED_RATINGS_SQL, loaded=expected_ratings(sample_dir)),
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    expected_counts = {
        "exploration/summary": 6,
        "comparison/leaderboard": 8,
        "comparison/lambda_curves": 42,
    }
    expected_counts["predictions"] = result.first().n_validation
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in expected_counts
    } == expected_counts


def test_pipeline_runs_on_zip_files_with_custom_release_folder(spark, tmp_path):
    lines = "".join(
        f"{i % 7}::{i % 5}::{1 + i % 5}::{i}\n" for i in range(200)
    ).encode()
    (tmp_path / "spring.zip").write_bytes(
        make_zip({"spring/ratings.dat": lines, "spring/movies.dat": b"1::A::B\n"})
    )
    result = zip_files_to_final_rmse(
        spark, str(tmp_path), release_folder="spring"
    ).first()
    # The strata have 80, 40, 40 and 40 rows. Validation samples 8, 4, 4 and 4, then test samples 15, 8, 8 and 8.
    assert (result.n_train, result.n_test, result.n_validation, result.best_lam) == (
        141,
        39,
        20,
        0,
    )
    assert result.validation_rmse == pytest.approx(0)


def test_unreadable_members_are_reported_regardless_of_batch_size(
    spark, damaged_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(zip_source, "BATCH_CHARACTERS", 10)
    assert collect_sorted_rows(
        read_archive_lines(spark, damaged_dir, str(tmp_path))
    ) == expected_lines(damaged_dir)
    reasons = [
        "failed_checksum",
        "missing_member",
        "not_a_zip",
        "not_a_zip",
        "no_content",
        "no_content",
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "problems")).drop("member_name")
    ) == list(enumerate(reasons, 3))


def test_zip_files_with_same_name_keep_separate_ids_and_catalogues(spark, tmp_path):
    releases = {
        f"day={day} %/release.zip": make_zip(
            {RATINGS: b"%d::7::4::5\n" % day, MOVIES: b"7::Cut %d::A\n" % day}
        )
        for day in (1, 2)
    }
    first_df, second_df = (
        read_zip_files(spark, write_zip_files(tmp_path / name, releases))
        for name in ("hére +%", "there")
    )
    assert (
        collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
        and {row.file_name for row in first_df.collect()} == releases.keys()
    )
    assert collect_sorted_rows(
        parse_releases(first_df).titled_ratings().select("user_id", "title")
    ) == [(1, "Cut 1"), (2, "Cut 2")]
    with pytest.raises(ValueError, match="the id 4"):
        read_zip_files(
            spark,
            write_zip_files(
                tmp_path / "twins",
                {"archive_id=4/a.zip": b"", "archive_id=4/b.zip": b""},
            ),
        )


def test_rejects_empty_and_oversized_zip_files(spark, tmp_path):
    contents = {
        f"archive_id={n}/a.zip": content
        for n, content in enumerate([make_zip(VALID_MEMBERS), b"", bytes(2000)])
    }
    with settings(spark, {MAX_FILE_SETTING: "1000"}):
        loaded_df = archives_to_tables(
            spark, write_zip_files(tmp_path / "in", contents), str(tmp_path / "out")
        )
    assert loaded_df.dropna().count() == 3
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected_archives"))
    assert collect_sorted_rows(rejected_df) == [
        (1, None, "no_content"),
        (2, None, "too_large"),
    ]


def test_archives_to_tables_output_is_readable_by_downstream_jobs(
    spark, sample_dir, tmp_path
):
    contents = {
        f"archive_id={n}/release.zip": content
        for n, _, content in read_rows(sample_dir, "rating_archives")
    }
    zips_dir = write_zip_files(tmp_path / "in", contents)
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        assert_same_rows(
            archives_to_tables(spark, zips_dir, out_dir), expected_tables(sample_dir)
        )
    assert_same_rows(
        model_leaderboard(spark, out_dir), run_sql(MODEL_LEADERBOARD_SQL, out_dir)
    )
