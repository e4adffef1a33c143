"""Summary statistics for a table, with one output row per column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.frames import collect_aggregates, create_small_df
from halfstar.operators.quantiles import QUARTILES, ValueRange, compute_exact_quantiles

SUMMARY_SCHEMA = (
    "column_name STRING, kind STRING, n_rows BIGINT, n_missing BIGINT, "
    "min_value DOUBLE, q1 DOUBLE, median_value DOUBLE, mean_value DOUBLE, q3 DOUBLE, max_value DOUBLE"
)


def summarize_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute min, max, mean and exact interpolated quartiles. Null, NaN and infinite values count as missing."""
    value_exprs = {name: _finite_sql(name) for name in columns}
    agg_exprs = (
        f"struct(count(*), count_if({v} IS NULL), min({v}), avg({v}), max({v}))"
        for v in value_exprs.values()
    )
    stats = dict(zip(columns, collect_aggregates(df, agg_exprs)))
    ranges = {
        name: ValueRange(value_exprs[name], low, high)
        for name, (*_, low, _, high) in stats.items()
        if low is not None
    }
    quartiles = compute_exact_quantiles(df, ranges)

    rows = []
    for name, (n_rows, n_missing, low, mean, high) in stats.items():
        q1, median, q3 = quartiles.get(name, (None, None, None))
        rows.append(
            (name, "numeric", n_rows, n_missing, low, q1, median, mean, q3, high)
        )
    return create_small_df(df.sparkSession, rows, SUMMARY_SCHEMA)


def summarize_text(
    df: DataFrame, columns: Sequence[str], copies: str = "1L"
) -> DataFrame:
    """Count rows and nulls, weighting each row by ``copies``. The schema matches :func:`summarize_numeric`."""
    conditions = ["true", *(f"{name} IS NULL" for name in columns)]
    n_rows, *null_counts = collect_aggregates(
        df, (f"coalesce(sum({copies}) FILTER (WHERE {c}), 0)" for c in conditions)
    )
    rows = [
        (name, "text", n_rows, n_missing)
        for name, n_missing in zip(columns, null_counts)
    ]
    return create_small_df(df.sparkSession, rows, SUMMARY_SCHEMA)


def summarize_numeric_approx(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Compute exact count, min and max in one scan, plus quartiles with relative rank error up to ``rank_error``."""
    stack_args = ", ".join(f"'{name}', {_finite_sql(name)}" for name in columns)
    return (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, value)")
        # Add one null per column so every column has an output row even when the input is empty.
        .unionByName(
            create_small_df(
                df.sparkSession, zip(columns), "column_name STRING, value DOUBLE"
            )
        )
        .groupBy("column_name")
        .agg(
            F.expr("count(value) AS n"),
            F.expr("min(value) AS min_value"),
            F.percentile_approx("value", QUARTILES, round(1 / rank_error)).alias("q"),
            F.expr("max(value) AS max_value"),
        )
        .selectExpr(
            "column_name",
            "n",
            "min_value",
            "q[0] AS q1",
            "q[1] AS median_value",
            "q[2] AS q3",
            "max_value",
        )
    )


def _finite_sql(column: str) -> str:
    value = f"CAST({column} AS DOUBLE)"
    return f"IF(abs({value}) < CAST('Infinity' AS DOUBLE), {value}, NULL)"
