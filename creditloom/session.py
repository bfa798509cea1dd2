"""Recommended SparkSession configuration. The jobs also run on any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Capturing a call site for every column expression dominates the cost of building a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse generated code across passes, and the default 100-entry cache would evict it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-applicant streaming state may not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder that leaves master, memory and shuffle partitions to the deployment."""
    return SparkSession.builder.appName("creditloom").config(map=SETTINGS)
