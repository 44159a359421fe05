"""SparkSession setup with defaults tuned for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that adds a shuffle to a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming reuses the same plans in every micro-batch, exceeding the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using local mode if `local_cores` is set, else the submit config."""
    builder = SparkSession.builder.appName("rowsmith").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
