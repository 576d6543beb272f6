"""SparkSession configuration tuned for these jobs, which also run on any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DEFAULT_SPARK_CONF = {
    # Let Spark clean up checkpoints from completed steps, which matters for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One batch generates more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no custom classes, and a class loader per stream would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If `master` is omitted, use the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization even if it adds a shuffle, unless the option is already set."""
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")
