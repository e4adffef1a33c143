"""Jobs that analyse the connectivity of the user-movie rating graph, which determines whose effects are reliable."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.graph import components, compute_k_core
from halfstar.sources.tables import Tables


def dense_core(spark: SparkSession, data_dir: str, min_links: int = 5) -> DataFrame:
    """Return the k-core: the users and movies left after repeatedly removing those with degree below ``min_links``."""
    return compute_k_core(Tables(spark, data_dir).ratings(), min_links)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the rating graph. Effects are not comparable across components."""
    return components(Tables(spark, data_dir).ratings())
