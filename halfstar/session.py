"""SparkSession factory and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job's stages overflow the default 100-entry cache, and evicted code must be recompiled and warmed up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "halfstar", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The deployment configures the master, memory and checkpoint directory.

    All jobs produce the same results with an externally created session.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )
