"""A Spark session tuned for these jobs. The library also works with any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    # Streams checkpoint every batch to truncate lineage; clean up those checkpoints once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load overflows the default codegen cache, and a stream reuses the generated code in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_DEFAULT_CONFIG = {
    # Spark renders the plan again after every stage, even with the web UI disabled.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "newsflow", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. The master and shared folders come from the cluster configuration."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONFIG, **(overrides or {})})
        .getOrCreate()
    )
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
