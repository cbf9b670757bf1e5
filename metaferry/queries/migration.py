"""Queries that run the batch jobs and return their output rows or outcomes."""

from pyspark.sql import DataFrame, SparkSession

from metaferry.jobs import (
    backlog,
    gather,
    history,
    imports,
    maintenance,
    migrate,
    retries,
    summaries,
    sweep,
    views,
    workflows,
)
from metaferry.model import ENTRY_GROUP, TAG_TEMPLATE
from metaferry.queries.presets import (
    FOLDER,
    ORGANIZATION,
    RUN_DATE,
    with_ancestry_text,
    with_policy_text,
)
from metaferry.sources.workspace import Workspace


def discover_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily project snapshot used to resolve all scopes.

    Returns one row per project that uses either catalog and has a resolvable ancestry, with its
    enabled catalogs, ancestor folders and organization.
    """
    workspace = Workspace(spark, data_dir)
    return with_ancestry_text(gather.discover_projects(workspace, RUN_DATE))


def discover_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily snapshots of the source catalog's entry groups and tag templates.

    Returns one row per distinct resource state in a known project, with its name, name segments,
    managing system and, for templates, visibility.
    """
    return gather.discover_resources(Workspace(spark, data_dir), RUN_DATE)


def map_resource_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the target name of each unmapped resource and merge matches into the mappings.

    Returns one row per source and target name pair after the merge. ``is_new`` flags the mappings
    added by this run.
    """
    return gather.map_resource_names(Workspace(spark, data_dir), RUN_DATE)


def collect_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the live policy of each mapped resource in the organization.

    Returns one row per name and managing system, with the policy as text. Resources that no longer
    exist are stored with an empty policy.
    """
    workspace = Workspace(spark, data_dir)
    return with_policy_text(gather.collect_policies(workspace, ORGANIZATION, RUN_DATE))


def publish_private_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the organization's private templates public, since only public ones are copied.

    Returns one row per template, with its outcome and its visibility in the updated catalog state.
    """
    return migrate.publish_private_templates(
        Workspace(spark, data_dir), ORGANIZATION, RUN_DATE
    )


def transfer_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer the organization's mapped, source-managed resources to the target catalog.

    Returns one row per resource, with its outcome and resulting transfer status.
    """
    return migrate.transfer_resources(
        Workspace(spark, data_dir), ORGANIZATION, RUN_DATE
    )


def clean_up_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the organization's transferred resources from the source catalog.

    Returns one row per candidate resource in the snapshot, with its outcome and the number of
    names deleted, counting both the resource and its children.
    """
    return migrate.clean_up_resources(
        Workspace(spark, data_dir), ORGANIZATION, RUN_DATE
    )


def daily_gather_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four discovery jobs in order, as a daily schedule would.

    Returns one row per discovered resource, managing system and mapped name. ``grants`` holds the
    collected policy, or null if the resource is unmapped or outside the organization.
    """
    return workflows.daily_gather_run(
        Workspace(spark, data_dir), ORGANIZATION, RUN_DATE
    )


def extend_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily discovery results to the stored tables, preserving existing rows and views.

    Returns one row per table or view and date, with row counts before and after the run and, for
    views, the unmapped row count.
    """
    return history.extend_stored_history(
        Workspace(spark, data_dir), ORGANIZATION, RUN_DATE
    )


def migrate_scope_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, map, transfer and clean up one folder, refreshing the inventory between steps.

    Returns one row per resource initially in the folder, showing which steps changed it.
    """
    return workflows.migrate_scope_end_to_end(
        Workspace(spark, data_dir), FOLDER, RUN_DATE
    )


def validate_task_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each queued task against the schema for its type and quarantine invalid tasks.

    Returns one row per task, with its delivery count and either ``valid`` or its first error.
    """
    return backlog.validate_task_messages(Workspace(spark, data_dir))


def replay_state_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the backlog of publish, transfer and clean-up tasks in enqueue order.

    Returns one row per valid task, with its outcome after all earlier tasks on the same resource.
    """
    return backlog.replay_state_tasks(Workspace(spark, data_dir))


def sweep_orphaned_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the clean-up queue and remove the orphaned children of the deleted resources.

    Returns one row per orphaned name, marked ``removed`` if a task deleted its parent resource.
    """
    return sweep.sweep_orphaned_contents(Workspace(spark, data_dir))


def requeue_lost_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue discovery tasks whose results are missing from the stored tables.

    Returns one row per requeued task, with its expected and missing key counts.
    """
    return retries.requeue_lost_tasks(Workspace(spark, data_dir))


def entry_groups_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``entry_groups``: all stored rows left-joined to their target names.

    Rows are not filtered or deduplicated. Each appears once per matching mapping row, or once with
    a null target.
    """
    return views.register_resource_view(Workspace(spark, data_dir), ENTRY_GROUP)


def tag_templates_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``tag_templates``: all stored rows left-joined to their aspect types.

    Rows are not filtered or deduplicated. Each appears once per matching mapping row, or once with
    a null target.
    """
    return views.register_resource_view(Workspace(spark, data_dir), TAG_TEMPLATE)


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table that compares each resource's source and target policies.

    Returns one row per combination of newest snapshot row, mapping and stored policy pair. A policy
    that was never collected appears as empty.
    """
    return views.refresh_policy_comparison(Workspace(spark, data_dir))


def build_analytics_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's interactions, access summary and policy comparison views.

    Returns one row per view, with the row count read back from it.
    """
    return views.build_analytics_views(Workspace(spark, data_dir))


def import_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the snapshots, mappings and policies into a workspace so that jobs can extend them.

    Returns one row per table, with its row count after the import.
    """
    return imports.import_stored_tables(Workspace(spark, data_dir))


def validate_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored resource rows and split them into accepted and quarantine tables.

    Returns each rejected row with all of its errors: a malformed name, a name inconsistent with
    its columns, an unknown system or a future date.
    """
    return maintenance.validate_snapshot_rows(Workspace(spark, data_dir), RUN_DATE)


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the resource snapshots to remove duplicates appended by reruns.

    Returns the row with the most advanced migration state per resource and date, with the number
    of rows it replaces.
    """
    return maintenance.compact_snapshots(Workspace(spark, data_dir))


def resource_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each resource's state history as SCD Type 2 periods for point-in-time lookups.

    Returns one row per resource and period. ``valid_to`` is exclusive, and null for the current
    state.
    """
    return summaries.resource_state_history(Workspace(spark, data_dir), RUN_DATE)


def repair_policy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey transferred templates' policies to their aspect types and drop duplicates.

    Returns one row per name, system and distinct policy, with merged and renamed row counts.
    """
    return maintenance.repair_policy_keys(Workspace(spark, data_dir))
