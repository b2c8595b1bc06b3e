"""Spark session setup for the CLI and tests. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Every load runs the same few hundred generated classes, more than the codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, a file stream starts one task per file just for file listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Recording the Python call site of every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("casemart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
