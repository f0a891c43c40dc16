"""Recommended Spark session settings. Job results do not depend on them."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One job generates more classes than the default codegen cache holds, and streaming reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets tables of a few megabytes be read by more than one or two tasks.
    "spark.sql.files.openCostInBytes": "1m",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller configures the master and resources."""
    return SparkSession.builder.appName("sillon").config(map=DEFAULT_SPARK_CONF)
