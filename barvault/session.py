"""SparkSession setup for the CLI and local development. The library itself accepts any session."""

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run has more stages than fit in Spark's default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Without a cap, file listing launches one task per partition path passed to the reader.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Capturing the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("barvault").config(
        map=_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
