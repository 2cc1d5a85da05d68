"""SparkSession builder with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE's target shuffle partition size, which also determines the output file size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing a Python call site per column expression dominates planning time for small batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("logweir").config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
