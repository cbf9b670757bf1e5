"""Queries that run a stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from metaferry.queries.presets import RUN_DATE, with_ancestry_text, with_policy_text
from metaferry.sources.workspace import Workspace
from metaferry.streaming import audit, consumers, inventory


def export_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source catalog's tracked API calls from the raw log to a date-partitioned table.

    Returns one row per tracked log row, including redeliveries, with the main payload fields.
    """
    exported = audit.export_audit_log(Workspace(spark, data_dir))
    fields = (
        "payload.method_name",
        "payload.resource_name",
        "payload.authentication_info.*",
    )
    return exported.select("insert_id", "event_time", "log_date", "project_id", *fields)


def store_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the logged calls once for reuse across the usage reports.

    Returns one row per source catalog call, with its caller, method, resource and result.
    """
    return audit.store_calls(Workspace(spark, data_dir))


def stream_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each principal's counts of tracked permission checks.

    Returns one row per principal, with counts by permission type and by resource type.
    """
    return audit.stream_access_summary(Workspace(spark, data_dir))


def stream_hourly_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic to monitor the source catalog as it is decommissioned.

    Returns one row per UTC hour and method class. Redelivered calls are deduplicated, and
    late-arriving calls are counted by event time.
    """
    return audit.stream_hourly_calls(Workspace(spark, data_dir))


def stream_transferred_write_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each write call made to a resource after it became read-only.

    Returns one row per such call, with the caller and the transfer date.
    """
    return audit.stream_transferred_write_alerts(Workspace(spark, data_dir), RUN_DATE)


def stream_resource_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming snapshot rows into the current state of every resource seen so far.

    Returns one row per resource, with its first-seen, last-seen and first-transferred dates and
    its latest flags.
    """
    return inventory.stream_resource_inventory(Workspace(spark, data_dir), RUN_DATE)


def consume_project_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert project messages into project snapshot rows enriched with ancestry.

    Returns one row per project and date, from the most recently enqueued task.
    """
    workspace = Workspace(spark, data_dir)
    return with_ancestry_text(consumers.consume_project_tasks(workspace))


def consume_resource_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each queued search against the source catalog and store the results as snapshot rows.

    Returns one row per distinct result and snapshot date, deduplicated across searches.
    """
    return consumers.consume_resource_tasks(Workspace(spark, data_dir))


def consume_name_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup message against the target catalog and store the resolved names.

    Returns one row per requested resource, with its target name, if any, and its task count.
    """
    return consumers.consume_name_tasks(Workspace(spark, data_dir))


def consume_policy_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store the policy requested by each policy message.

    Returns one row per name and system, with the policy as text and its latest request date.
    """
    workspace = Workspace(spark, data_dir)
    return with_policy_text(consumers.consume_policy_tasks(workspace))


def consume_publish_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make each requested template public, handling redeliveries idempotently.

    Returns one row per requested template, with task counts by outcome.
    """
    return consumers.consume_publish_tasks(Workspace(spark, data_dir))


def consume_transfer_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer each requested resource, handling redeliveries idempotently.

    Returns one row per requested resource, with task counts by outcome.
    """
    return consumers.consume_transfer_tasks(Workspace(spark, data_dir))


def consume_clean_up_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete each requested resource after verifying that it has been transferred.

    Returns one row per requested resource, with task counts by outcome.
    """
    return consumers.consume_clean_up_tasks(Workspace(spark, data_dir))
