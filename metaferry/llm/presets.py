"""Shared table readers and default parameters for the built-in corpus jobs."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from metaferry import files
from metaferry.llm.domains import DomainModel, train_domain_model
from metaferry.llm.mixing import MixtureConfig
from metaferry.llm.quality_model import QualityModel, train_quality_model

# Target proportion of each language in the training mixture.
DEFAULT_MIXTURE = MixtureConfig({"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2})

# Fixed capture time for archives, since the source pages have no timestamp.
CAPTURED_AT = datetime(2025, 3, 31, tzinfo=UTC)

# Spark's default batch sizes are row counts suited to short rows. Keep document batches small.
LONG_TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def configure_session(spark: SparkSession) -> None:
    """Apply ``LONG_TEXT_SETTINGS`` without overriding values that are already set."""
    for key, value in LONG_TEXT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session for long texts and read ``<table_name>.parquet`` from ``data_dir``."""
    configure_session(spark)
    return spark.read.parquet(files.join(data_dir, f"{table_name}.parquet"))


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the one-third holdout split reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality classifier on the non-holdout labels, with document length as metadata."""
    return train_quality_model(docs, labels.where(~is_held_out()), metadata=["n_chars"])


def train_language_classifier(docs: DataFrame) -> DomainModel:
    """Train a domain classifier using each document's language label as its domain."""
    return train_domain_model(docs.select("text", col("lang").alias("domain")))
