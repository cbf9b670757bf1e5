"""Plans for dispatching requests to the catalog APIs without exhausting their quotas."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from metaferry.model import RESOURCE_KEY, SOURCE, Scope
from metaferry.operators import discovery, pacing
from metaferry.operators.mapping import filter_pending_mappings
from metaferry.operators.quality import filter_accepted
from metaferry.operators.scope import filter_by_managing_system
from metaferry.operators.skew import filter_by_keys
from metaferry.plans import work_items
from metaferry.sources.inputs import Inputs
from metaferry.sources.workspace import Workspace

POLICY_QUEUE = "iam-discovery"

# Rate limit for policy requests to the source catalog, per second.
SOURCE_RATE = 2

# Maximum number of hits that the source catalog returns per search request.
SEARCH_PAGE_SIZE = 500


def search_page_counts(
    workspace: Workspace, run_date: date, page_size: int = SEARCH_PAGE_SIZE
) -> DataFrame:
    """Count the hits and page requests for each resource discovery search.

    A search with no hits still takes one request.
    """
    if page_size < 1:
        raise ValueError(f"page size must be positive, not {page_size}")
    inputs = Inputs(workspace, run_date)
    searches = discovery.build_search_matrix(inputs.latest_projects, run_date)
    return discovery.count_hits(searches, inputs.source_catalog).selectExpr(
        "* EXCEPT (next_page_token, created_at)",
        f"greatest((hit_count + {page_size - 1}) div {page_size}, 1) AS page_count",
    )


def routing_queues(
    workspace: Workspace,
    scope: str,
    run_date: date,
    quota: int,
    share: int = pacing.DEFAULT_QUOTA_PERCENT,
) -> DataFrame:
    """List the queues needed for policy collection, with their rate limits and drain times.

    ``quota`` is the target catalog's per-minute limit in each region; ``share`` percent is used.
    """
    regional_rate = pacing.compute_rate_limit([quota], share)
    items = filter_accepted(
        work_items.build_policy_requests(
            Inputs(workspace, run_date), Scope.parse(scope)
        )
    )
    item_key = [*RESOURCE_KEY, "target_resource_name", "policy_system"]
    return (
        items.groupBy("routing_location")
        .agg(count_distinct(*item_key).alias("item_count"))
        .selectExpr(
            f"concat_ws('-', '{POLICY_QUEUE}', routing_location) AS queue_name",
            "item_count",
            f"if(routing_location IS NULL, {SOURCE_RATE}, {regional_rate}) AS rate_per_second",
        )
        .selectExpr(
            "*",
            "(item_count + rate_per_second - 1) div rate_per_second AS drain_seconds",
        )
    )


def work_chunks(
    workspace: Workspace, run_date: date, chunk_size: int = pacing.CHUNK_SIZE
) -> DataFrame:
    """Write all pending transfers in deterministic chunks, partitioned by kind and chunk index."""
    inputs = Inputs(workspace, run_date)
    pending = filter_by_managing_system(inputs.latest_rows, [SOURCE]).select(
        *RESOURCE_KEY
    )
    items = filter_by_keys(pending, inputs.mappings.select(*RESOURCE_KEY)).distinct()
    chunks = pacing.assign_chunks(
        items, group=["kind"], order=["resource_name"], size=chunk_size
    )
    return workspace.write("work_chunks", chunks, partition_by=["kind", "chunk_index"])


def quota_pacing(
    workspace: Workspace,
    run_date: date,
    project_quota: int,
    user_quota: int,
    share: int = pacing.DEFAULT_QUOTA_PERCENT,
) -> DataFrame:
    """Assign each pending name lookup a dispatch second within its location's rate limit.

    Quotas are per minute; each location uses ``share`` percent of the lower one.
    """
    rate = pacing.compute_rate_limit([project_quota, user_quota], share)
    inputs = Inputs(workspace, run_date)
    unmapped = filter_pending_mappings(inputs.latest_rows, inputs.mappings)
    items = unmapped.select(*RESOURCE_KEY, "location").distinct()
    return pacing.assign_dispatch_seconds(
        items, group=["location"], order=["resource_name", "kind"], rate=rate
    )
