"""Route work items to queues, split them into chunks, and rate-limit them to fit API quotas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from metaferry.model import GLOBAL_LOCATION, TAG_TEMPLATE, TARGET
from metaferry.operators.ranking import with_group_row_number

CHUNK_SIZE = 10_000

# Percentage of a quota that a migration may use; the rest is reserved for regular traffic.
DEFAULT_QUOTA_PERCENT = 20

# The target catalog counts calls on global objects against this region's quota.
GLOBAL_ROUTING_REGION = "us-central1"


def compute_rate_limit(
    quotas_per_minute: Sequence[int], share: int = DEFAULT_QUOTA_PERCENT
) -> int:
    """Return ``share`` percent of the lowest quota in requests per second, rounded up."""
    if not 1 <= share <= 100:
        raise ValueError(f"share must lie between 1 and 100, not {share}")
    if not quotas_per_minute or min(quotas_per_minute) < 1:
        raise ValueError(f"quotas must be positive, not {quotas_per_minute!r}")
    quota_per_second = (min(quotas_per_minute) + 59) // 60
    return (quota_per_second * share + 99) // 100


def routing_location() -> Column:
    """Return the quota region for a policy fetch; null for the source catalog, which has none."""
    is_global = (col("kind") == TAG_TEMPLATE.name) | (
        col("location") == GLOBAL_LOCATION
    )
    region = when(is_global, GLOBAL_ROUTING_REGION).otherwise(col("location"))
    return when(col("policy_system") == TARGET, region)


def assign_chunks(
    items: DataFrame, group: Sequence[str], order: Sequence[str], size: int = CHUNK_SIZE
) -> DataFrame:
    """Add ``item_index`` and ``chunk_index``. Only the last chunk of a group may be partial."""
    if size < 1:
        raise ValueError(f"chunk size must be positive, not {size}")
    numbered = with_group_row_number(items, group, order, "item_index")
    return numbered.selectExpr("*", f"item_index div {size} AS chunk_index")


def assign_dispatch_seconds(
    items: DataFrame, group: Sequence[str], order: Sequence[str], rate: int
) -> DataFrame:
    """Add ``dispatch_second`` so that each group dispatches ``rate`` items per second."""
    chunked = assign_chunks(items, group, order, size=rate)
    return chunked.drop("item_index").withColumnRenamed(
        "chunk_index", "dispatch_second"
    )
