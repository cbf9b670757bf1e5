"""Queries that write a work plan and return its items."""

from pyspark.sql import DataFrame, SparkSession

from metaferry.operators.messages import NAMES
from metaferry.operators.pacing import compute_rate_limit
from metaferry.plans import dispatch, queueing, steps
from metaferry.queries.presets import (
    FOLDER,
    ORGANIZATION,
    POLICY_QUOTA,
    PROJECT,
    PROJECT_QUOTA,
    RUN_DATE,
    RUN_START,
    USER_QUOTA,
)
from metaferry.sources.workspace import Workspace


def project_discovery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one message per project that uses either catalog.

    A project's service records are merged into one row, with a flag for each catalog.
    """
    return steps.project_discovery_plan(Workspace(spark, data_dir), RUN_DATE)


def resource_discovery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog search messages needed to discover all resources in known projects.

    Returns six rows per project: entry groups by transfer state, and templates by transfer state
    and visibility.
    """
    return steps.resource_discovery_plan(Workspace(spark, data_dir), RUN_DATE)


def name_mapping_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup message for each unmapped resource, partitioned by location.

    Returns one row per unmapped row in the latest snapshots. Private templates are skipped because
    they have no copy in the target catalog.
    """
    return steps.name_mapping_plan(Workspace(spark, data_dir), RUN_DATE)


def policy_collection_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the policy fetch messages for one folder, partitioned by quota region.

    Returns one row per mapped resource state, identified by its name in the managing system.
    """
    return steps.policy_collection_plan(Workspace(spark, data_dir), FOLDER, RUN_DATE)


def publish_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a message for each private template in one folder, for review before publishing.

    Returns one row per template name, with its segments.
    """
    return steps.publish_plan(Workspace(spark, data_dir), FOLDER, RUN_DATE)


def transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one project's transfer plan for review, since transfers are irreversible.

    Returns one row per source-managed resource state and mapped name.
    """
    return steps.transfer_plan(Workspace(spark, data_dir), PROJECT, RUN_DATE)


def clean_up_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one folder's clean-up plan for review before any resources are deleted.

    Returns one row per transferred resource state and mapped name, identified by its source name.
    """
    return steps.clean_up_plan(Workspace(spark, data_dir), FOLDER, RUN_DATE)


def routing_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time needed to collect the organization's policies within the API quotas.

    Returns one row per queue, with its fetch count, rate limit and drain time in seconds.
    """
    return dispatch.routing_queues(
        Workspace(spark, data_dir), ORGANIZATION, RUN_DATE, POLICY_QUOTA
    )


def work_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all pending transfers into deterministic batches so that a transfer run can resume.

    Returns one row per mapped, source-managed resource, with its position and batch within its
    resource kind.
    """
    return dispatch.work_chunks(Workspace(spark, data_dir), RUN_DATE)


def quota_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limit the pending name lookups so that no location exceeds its quota.

    Returns one row per unmapped resource and location, with the second it is scheduled for.
    """
    return dispatch.quota_pacing(
        Workspace(spark, data_dir), RUN_DATE, PROJECT_QUOTA, USER_QUOTA
    )


def search_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that resource discovery sends to the source catalog.

    Returns one row per project and search, with its result and page counts.
    """
    return dispatch.search_page_counts(Workspace(spark, data_dir), RUN_DATE)


def enqueue_name_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the pending name lookups and enqueue them for the name consumer.

    Returns one row per new task. Task timestamps are spaced to stay within each location's quota.
    """
    workspace = Workspace(spark, data_dir)
    steps.name_mapping_plan(workspace, RUN_DATE)
    rate_limit = compute_rate_limit([PROJECT_QUOTA, USER_QUOTA])
    return queueing.enqueue_plan(workspace, NAMES, rate_limit, RUN_START)
