"""Helpers for inspecting query plans and temporarily overriding session configuration."""

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def get_plan_text(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
