"""Edge-case and empty corpus fixtures that every operator must handle."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents(spark, [])
