"""Build a SparkSession with the recommended configuration for metaferry jobs."""

from pyspark.sql import SparkSession

PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Names and policies are highly compressible, so file size underestimates broadcast size.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Streaming state has one entry per principal or resource and can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "metaferry", web_ui: bool = False) -> SparkSession:
    """Get or create a session and apply any preferred settings that aren't already configured.

    The Spark UI is disabled by default because scheduled jobs don't need an open port.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", web_ui)
        .getOrCreate()
    )
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
