"""SparkSession configuration for the CLI."""

from pyspark.sql import SparkSession

# A consumer runs the same few dozen short queries in every batch, so per-query overhead matters.
SPARK_CONF = {
    # A batch needs more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Over TCP, every short Python task waits 40 ms for an ACK.
    "spark.python.unix.domain.socket.enabled": "true",
    # Checkpoints from iterative jobs would otherwise never be deleted.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONF``. The caller sets the master, memory and partitions."""
    return SparkSession.builder.appName("matinee").config(map=SPARK_CONF)
