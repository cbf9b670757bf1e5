"""Migration settings and helpers shared by the predefined queries."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from metaferry.functions.ancestry import format_ancestry
from metaferry.functions.policies import format_policy
from metaferry.sources.inputs import Inputs
from metaferry.sources.workspace import Workspace

RUN_DATE = date(2025, 3, 31)
RUN_START = datetime.combine(RUN_DATE, time.min, timezone.utc)
FORECAST_CUTOFF = RUN_DATE - timedelta(days=7)

ORGANIZATION = "organizations/410000000001"
FOLDER = "folders/520000000001"
PROJECT = "projects/730000000001"

# Target catalog quotas, in requests per minute per region.
POLICY_QUOTA = 1000
PROJECT_QUOTA = 1500
USER_QUOTA = 900


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Return the input tables in ``data_dir`` as of the run date."""
    return Inputs(Workspace(spark, data_dir), RUN_DATE)


def with_ancestry_text(df: DataFrame) -> DataFrame:
    """Format the ``ancestry`` array column as a string."""
    return df.withColumn("ancestry", format_ancestry())


def with_policy_text(df: DataFrame) -> DataFrame:
    """Replace the ``bindings`` column with a formatted ``grants`` string column."""
    return df.withColumn("bindings", format_policy()).withColumnRenamed(
        "bindings", "grants"
    )
