"""Spark session setup for the CLI.

These settings do not affect results, so the library also works with an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join partitions and oversized output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # A typical incremental load spans one or two dates, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Micro-batches and successive loads repeat the same plans, so cache the generated code
    # and share it with the streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "bankstrata", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, credentials and `spark.checkpoint.dir` come from the cluster."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
