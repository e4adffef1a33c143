"""Incremental ingestion of rating files and zipped releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.parsing import parse_rating_lines
from halfstar.sources.releases import RELEASE_FOLDER, get_release_members
from halfstar.sources.tables import RATING_FIELDS
from halfstar.sources.text_files import stream_text, to_verbatim_lines
from halfstar.sources.zip_lines import stream_zip_lines
from halfstar.storage.batches import AppendTable
from halfstar.storage.folder import open_job_folder
from halfstar.streaming.runner import FILES_PER_BATCH, run_batches


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each line of the new text files in ``data_dir`` exactly once, to ``ratings`` or ``rejected_lines``.

    Returns a per-file ingestion summary computed from the two stored tables.
    """
    out = open_job_folder(spark, out_dir, "stream_ingest_ratings", source=data_dir)
    ratings = AppendTable(out / "ratings")
    rejected = AppendTable(out / "rejected_lines")

    def write_batch(parsed_df: DataFrame, batch: int) -> None:
        ratings.append(
            parsed_df.filter("verdict = 'ok'").select("file_name", *RATING_FIELDS),
            batch,
        )
        rejected.append(
            parsed_df.filter("verdict <> 'ok'").selectExpr(
                "file_name", "line", "verdict AS reason"
            ),
            batch,
        )

    text_stream = stream_text(spark, data_dir, files_per_batch)
    run_batches(
        text_stream,
        out,
        write_batch,
        prepare=lambda df: parse_rating_lines(to_verbatim_lines(df)),
    )
    return (
        ratings.read()
        .unionByName(rejected.read(), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.expr("count(rating) AS n_stored"),
            F.expr("count(reason) AS n_rejected"),
            F.expr("coalesce(sum(rating), 0D) AS rating_sum"),
        )
    )


def stream_zip_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_folder: str = RELEASE_FOLDER,
) -> DataFrame:
    """Append the numbered lines of each new zip file in ``data_dir`` exactly once to ``lines`` and return that table.

    Read failures are recorded in ``problems``.
    """
    out = open_job_folder(
        spark,
        out_dir,
        "stream_zip_releases",
        source=data_dir,
        release_folder=release_folder,
    )
    lines = AppendTable(out / "lines")
    problems = AppendTable(out / "problems")

    def write_batch(df: DataFrame, batch: int) -> None:
        lines.append(df.filter("reason IS NULL").drop("reason"), batch)
        problems.append(df.filter("reason IS NOT NULL").drop("line_no", "line"), batch)

    run_batches(
        stream_zip_lines(
            spark, data_dir, get_release_members(release_folder), (out / "ledger").path
        ),
        out,
        write_batch,
    )
    return lines.read()
