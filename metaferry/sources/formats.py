"""Batch and streaming readers for the supported file formats, selected by path extension."""

from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from metaferry import files

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)

# Fail on malformed records; parsed as nulls, they would be mistaken for valid data.
_STRICT_TEXT_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}

# Reader options by format, in lookup order. CSV supports flat schemas only.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _STRICT_TEXT_OPTIONS,
    "csv": {
        **_STRICT_TEXT_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
    },
}


def read_files(
    spark: SparkSession, path: str, schema: StructType, *partitions: str
) -> DataFrame:
    """Read the table at ``path`` with ``schema``, optionally limited to given partition paths."""
    reader = _configure_reader(spark.read, path, schema)
    if partitions:
        reader = reader.option("basePath", path)
    return reader.load(list(partitions) or path).selectExpr(*schema.names)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_files_per_batch: int
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = _configure_reader(spark.readStream, path, schema)
    if not files.is_folder(spark, path):
        # File streams require a directory or glob, so use a glob for a single file or missing path.
        parent_dir, name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{name}}}"
    # By default Spark skips files over a week older than the newest, which can drop late backfills.
    stream = reader.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    ).load(path)
    return stream.selectExpr(*schema.names)


def _configure_reader(reader: Reader, path: str, schema: StructType) -> Reader:
    file_format = path.rsplit(".", 1)[1]
    return (
        reader.format(file_format).schema(schema).options(**FORMAT_OPTIONS[file_format])
    )
