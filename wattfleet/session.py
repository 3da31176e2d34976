"""Spark configuration tuned for wide meter tables. It affects performance only; results are the same on any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile methods larger than 8000 bytes. Whole-stage codegen over all measures exceeds
    # that, and would run several times slower than executing the same operators individually.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with these defaults. No other code in this package changes SQL configuration."""
    return (
        SparkSession.builder.appName("wattfleet")
        .config(map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})})
        .getOrCreate()
    )
