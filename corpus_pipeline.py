"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last preserve the
input columns, whatever their names. Every stage processes texts without truncation, accepts nulls in any column,
and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.corpus import read_benchmark, read_documents
from halfstar.llm.decontamination import decontaminate
from halfstar.llm.near_duplicates import drop_near_duplicates
from halfstar.llm.packing import tokenize_into_pieces, pack_pieces
from halfstar.llm.quality import keep_good_documents
from halfstar.llm.secret_scan import redact_secrets
from halfstar.llm.tokens import read_tokenizer
from halfstar.storage.folder import open_job_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds for their language and source.

    Null and empty texts are dropped. Values exactly at a threshold pass, and duplicate rows get the same result.
    """
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, and exactly one of any tied or duplicate rows is kept. Null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Documents exactly at the threshold are dropped. Null and empty texts are unchanged, and duplicate rows get the
    same result.
    """
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, merging overlapping matches into one.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows get the same result.
    """
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and their position in a sequence.

    A null or empty text becomes a single end token. Duplicate rows are packed separately, and ties in length are
    broken by hash.
    """
    return pack_pieces(tokenize_into_pieces(docs, read_tokenizer())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, write each result as Parquet, and return the final one.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    job_folder = open_job_folder(
        spark,
        out_dir,
        "corpus",
        [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")],
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = (job_folder / name).stage(partial(stage, spark, docs, sf_dir))
    return docs
