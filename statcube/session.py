"""Spark session setup for running the library in local mode."""

from pyspark.sql import SparkSession


def local_session(cores: int = 8, memory: str = "8g", **overrides: str) -> SparkSession:
    """Start a local session sized for ``cores``. On a cluster, use the existing session instead."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        # Cubes and responses compress very well, so even small partitions justify their own task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.files.openCostInBytes": "512k",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Queries share most of their stages, so cache the generated code to compile each only once.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording a Python call site for every column triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("statcube")
    return builder.config(map=defaults | overrides).getOrCreate()
