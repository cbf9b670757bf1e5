"""Queries about projects, resources, resource names and migration progress."""

from pyspark.sql import DataFrame, SparkSession

from metaferry.operators import hierarchy
from metaferry.queries.presets import (
    FOLDER,
    ORGANIZATION,
    PROJECT,
    RUN_DATE,
    open_inputs,
)
from metaferry.reports import history, naming, progress, queues


def latest_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project snapshot used by jobs, with each project's organization.

    Uses the latest snapshot on or before the run date, including duplicate and conflicting rows.
    """
    return history.project_overview(open_inputs(spark, data_dir).latest_projects)


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the snapshot tables for missing days, reruns and misdated runs.

    One row per table and date, with its row count, duplicate keys and gap since the previous date.
    """
    inputs = open_inputs(spark, data_dir)
    return history.snapshot_health(inputs.project_rows, inputs.resource_rows, RUN_DATE)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from the daily snapshots.

    One row per resource, date and change: added, removed, transferred, reverted, published or
    hidden.
    """
    return history.snapshot_changes(
        open_inputs(spark, data_dir).resource_rows, RUN_DATE
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the latest snapshots and the live catalog before planning.

    One row per resource and difference: missing from one side, or a flag mismatch.
    """
    inputs = open_inputs(spark, data_dir)
    return history.snapshot_drift(inputs.latest_rows, inputs.source_catalog)


def project_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the projects that moved in the hierarchy, and so entered or left a scope.

    One row per project and date on which its ancestry differs from its previous snapshot.
    """
    return history.project_moves(open_inputs(spark, data_dir).project_rows, RUN_DATE)


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hierarchy's transitive closure, for expanding a folder into its descendants.

    One row per node and ancestor, with the number of edges between them.
    """
    return hierarchy.closure(open_inputs(spark, data_dir).nodes)


def hierarchy_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nodes with no valid path to a root and identify the cause.

    One row per such node, with the first missing parent, unknown type or cycle on its path.
    """
    return hierarchy.faults(open_inputs(spark, data_dir).nodes)


def parse_resource_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every resource name in either catalog or the log into segments.

    One row per distinct name. Valid names are also given in both catalogs' formats.
    """
    inputs = open_inputs(spark, data_dir)
    return naming.parse_resource_names(
        inputs.source_catalog, inputs.target_catalog, inputs.log
    )


def target_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the resources whose target name is shared or already taken.

    One row per such resource, with its fallback name and whether a copy exists under that name.
    """
    inputs = open_inputs(spark, data_dir)
    return naming.target_name_collisions(inputs.latest_rows, inputs.target_catalog)


def resources_in_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the mapped resources under an organization, a folder and a project in one query.

    One row per scope, resource, mapped name and managing system.
    """
    inputs = open_inputs(spark, data_dir)
    return naming.resources_in_scopes(
        inputs.latest_rows,
        inputs.mappings,
        inputs.latest_projects,
        [ORGANIZATION, FOLDER, PROJECT],
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the name mappings that aren't one-to-one or whose target doesn't exist.

    One row per such mapping, with the number of names mapped to its source and to its target.
    """
    inputs = open_inputs(spark, data_dir)
    return naming.mapping_conflicts(inputs.mappings, inputs.target_catalog)


def reconcile_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile resource existence and transfer state between the two live catalogs.

    One row with a status per name mapping, unmapped source resource and unmapped target resource.
    """
    inputs = open_inputs(spark, data_dir)
    return naming.reconcile_catalogs(
        inputs.source_catalog, inputs.target_catalog, inputs.mappings
    )


def migration_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute migration progress over time.

    One row per kind and snapshot date, with the resource count, transferred share and its change.
    """
    return progress.migration_progress(
        open_inputs(spark, data_dir).resource_rows, RUN_DATE
    )


def progress_by_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current progress by ancestor, to help choose the next scope.

    One row per folder and organization, aggregating all descendant projects and resources.
    """
    inputs = open_inputs(spark, data_dir)
    return progress.progress_by_ancestor(
        inputs.latest_rows, inputs.mappings, inputs.latest_projects
    )


def transfer_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify what blocks each resource from being transferred.

    One row per current resource that isn't transferred, with its first blocker or ``none``.
    """
    inputs = open_inputs(spark, data_dir)
    return progress.transfer_blockers(
        inputs.latest_rows, inputs.mappings, inputs.latest_projects
    )


def completion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each folder and organization will finish migrating, at its rate so far.

    One row per folder or organization and kind, with the remaining resources and their daily trend.
    """
    inputs = open_inputs(spark, data_dir)
    return progress.completion_forecast(
        inputs.resource_rows, inputs.latest_projects, RUN_DATE
    )


def task_error_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize redeliveries and malformed messages in the task queues.

    One row per UTC day and task type, with delivery and task counts and the invalid share.
    """
    return queues.task_error_tally(open_inputs(spark, data_dir).messages)


def premature_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find template transfers enqueued before the template could have been fully copied.

    One row per such task, with the publish time and the earliest safe transfer time.
    """
    inputs = open_inputs(spark, data_dir)
    return queues.premature_transfers(inputs.messages, inputs.source_catalog)


def unplanned_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queued transfers and clean-ups that no plan accounts for, before they are consumed.

    One row per task whose resource is missing from the latest snapshots or has no name mapping.
    """
    inputs = open_inputs(spark, data_dir)
    return queues.unplanned_tasks(inputs.messages, inputs.latest_rows, inputs.mappings)
