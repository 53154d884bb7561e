"""Spark session configuration for vault jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Hash and JSON expressions are large, and capturing a call site per subexpression is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build compiles several hundred stages, which every later run or micro-batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each streaming query start gets a new class loader and recompiles.
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder(app_name: str = "strongroom") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The deployment sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS)
