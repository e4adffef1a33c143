"""Convert named features into MLlib feature vectors."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import add_global_rank

MAX_DENSE_SIZE = 128


def index_features(df: DataFrame, feature_col: str) -> Lookup:
    """Assign each distinct value of a column a zero-based index, ``feature_no``, in sorted order."""
    ranked = add_global_rank(df.select(feature_col).distinct(), [feature_col])
    return Lookup.build(
        ranked.selectExpr(feature_col, "place - 1 AS feature_no"), feature_col
    )


def collect_vector(value_sql: str, size: int) -> Column:
    """Aggregate a group of at most ``size`` rows into a vector, with each row's value at index ``feature_no``.

    Long vectors are sparse. Spark has no SQL constructor for sparse vectors, but it can parse them from JSON, which
    avoids a Python call per row.
    """
    entries = f"sort_array(collect_list(struct(feature_no, {value_sql} AS value)))"
    if size <= MAX_DENSE_SIZE:
        dense_values = f"transform(sequence(0, {size - 1}), feature -> coalesce(known[feature], 0D))"
        return array_to_vector(
            F.expr(
                f"transform(array(map_from_entries({entries})), known -> {dense_values})[0]"
            )
        )
    fields = f"'type', 0, 'size', {size}, 'indices', {entries}.feature_no, 'values', {entries}.value"
    vector_json = F.expr(f"to_json(named_struct('vector', named_struct({fields})))")
    return F.from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]
