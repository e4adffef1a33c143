"""Helpers to union DataFrames, collect aggregates and create small DataFrames from driver-side rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def collect_aggregates(df: DataFrame, aggregates: Iterable[str]) -> list:
    """Compute SQL aggregates over the whole DataFrame in a single pass and return their values."""
    aliased_exprs = (f"{sql} AS value_{index}" for index, sql in enumerate(aggregates))
    return list(df.selectExpr(*aliased_exprs).collect()[0])


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Uses Arrow so that reading it starts no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)
