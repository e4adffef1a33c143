"""Readers for the corpus tables, each stored as a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.partitions import repartition_small_input


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source`` and any additional columns."""
    return repartition_small_input(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id, text``) that must be excluded from the training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels (``doc_id, toxic``), which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")
