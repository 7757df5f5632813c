"""Build a Spark session tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Amounts are summed as integer cents; an overflow must fail the job, not wrap around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches for a few thousand groups fit in memory; by default Spark falls back to sorting above 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Sales compress to about ten bytes per row, so even one megabyte justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Capturing the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under `spark-submit`, which sets it."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
