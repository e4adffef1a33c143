"""Helpers for comparing a job's result with an expected table, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.sources.tables import SCHEMAS

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str | None = None, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and any Arrow tables passed by name."""
    with duckdb.connect() as connection:
        for name in SCHEMAS if data_dir else ():
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance, as summation order can vary."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=TOLERANCE, atol=TOLERANCE, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def assert_same_values(actual: pa.Table, expected: pd.DataFrame) -> None:
    """Like :func:`assert_same_rows`, but cast a pandas DataFrame to ``actual``'s schema, ignoring extra columns."""
    columns = (
        pa.array(expected[field.name], from_pandas=True).cast(field.type)
        for field in actual.schema
    )
    assert_same_rows(actual, pa.table(list(columns), names=actual.column_names))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return [tuple(row.values()) for row in _to_sorted_table(df).to_pylist()]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
