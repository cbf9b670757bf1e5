"""Queries that analyze source catalog usage from the audit log."""

from pyspark.sql import DataFrame, SparkSession

from metaferry.jobs import summaries
from metaferry.learning import activity, anomalies, profiles
from metaferry.queries.presets import FORECAST_CUTOFF, PROJECT, RUN_DATE, open_inputs
from metaferry.reports import dependencies, estimates, usage
from metaferry.sources.workspace import Workspace


def resource_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the full log into interactions between principals and resource types.

    Returns one row per permission check across all services and methods, including redeliveries.
    """
    return usage.resource_interactions(open_inputs(spark, data_dir).log)


def access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage per principal to identify who is most affected by the migration.

    Returns one row per principal, with permission check counts over the full log by permission
    type and by resource type.
    """
    return usage.access_summary(open_inputs(spark, data_dir).log)


def audit_filter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which calls the audit export includes and why it excludes the rest.

    Returns one row per logged service and method, with the filter result and row and entry counts.
    """
    return usage.audit_filter_coverage(open_inputs(spark, data_dir).log)


def audit_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects whose resources appear idle only because their access isn't logged.

    Returns one row per project that has current resources, with its logged days and latest entry.
    """
    inputs = open_inputs(spark, data_dir)
    return usage.audit_log_coverage(inputs.latest_rows, inputs.log, RUN_DATE)


def resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the usage of each current resource.

    Returns one row per resource, including idle ones, counting calls to it and its children.
    """
    inputs = open_inputs(spark, data_dir)
    return usage.resource_usage(inputs.latest_rows, inputs.calls, RUN_DATE)


def top_callers_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users and service accounts to notify before a project is transferred.

    Returns each project's top five principals by call count, with their share of its calls.
    """
    return usage.top_callers_per_project(open_inputs(spark, data_dir).calls)


def client_integrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clients that still need to be ported to the target API.

    Returns one row per user-agent client name and version, with its users and the methods it calls.
    """
    return usage.client_integrations(open_inputs(spark, data_dir).calls)


def api_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which principals have switched from the source API to the target API.

    Returns one row per principal of either catalog, classified as ``old_only``, ``mixed``,
    ``switched`` or ``new_only``.
    """
    return usage.api_adoption(open_inputs(spark, data_dir).log, RUN_DATE)


def peak_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current peak request rates with the target catalog's per-minute regional quota.

    Returns one row per project and location, with its peak minute and the minutes over quota.
    """
    return usage.peak_request_rates(open_inputs(spark, data_dir).calls)


def transfer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a time of day to transfer each project.

    Returns one row per project with calls, with the four-hour UTC window that has the fewest writes.
    """
    return usage.transfer_windows(open_inputs(spark, data_dir).calls)


def cross_project_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects whose service accounts depend on resources in other projects.

    Returns one row per caller and owner project pair, with call, account and resource counts.
    """
    return dependencies.cross_project_dependencies(open_inputs(spark, data_dir).log)


def migration_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group projects that must migrate together because the same principal writes to them.

    Returns one row per project with calls. Each wave is identified by its minimum project ID.
    """
    return dependencies.migration_waves(open_inputs(spark, data_dir).log)


def dependency_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all direct and transitive dependents that one project's transfer could affect.

    Returns one row per dependent project, with its hop count and the next project on the path.
    """
    inputs = open_inputs(spark, data_dir)
    return dependencies.dependency_reach(inputs.log, inputs.latest_projects, PROJECT)


def approx_principals_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct principals and accessed object names in each project's catalog.

    Returns one row per project, with both counts accurate to within a few percent.
    """
    return estimates.approx_principals_per_project(open_inputs(spark, data_dir).log)


def approx_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly active principals and resources from stored daily sketches.

    Returns one row per day with tracked entries, covering the seven-day window ending on that day.
    """
    return summaries.approx_rolling_activity(Workspace(spark, data_dir))


def approx_heavy_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter principals without computing a count for every principal.

    Returns one row per principal with at least 0.5% of the tracked rows.
    """
    return estimates.approx_heavy_callers(open_inputs(spark, data_dir).log)


def approx_log_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether log delivery latency is low enough for views that can be up to a day stale.

    Returns one row per day, with approximate delay quantiles and the exact count of late entries.
    """
    return estimates.approx_log_delay(open_inputs(spark, data_dir).log)


def predict_resource_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which resources will be called next week so that inactive ones can migrate first.

    Returns one row per resource called before the cutoff, with the predicted probability and the
    actual outcome.
    """
    return activity.predict_resource_activity(
        Workspace(spark, data_dir), FORECAST_CUTOFF
    )


def cluster_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster principals into five usage profiles so that each can receive tailored guidance.

    Returns one row per principal, with its write share, method class shares and cluster.
    """
    return profiles.cluster_principals(Workspace(spark, data_dir))


def detect_unusual_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a principal deviates from its baseline, which may indicate a broken client.

    Returns one row per principal and anomalous day, with the anomalous metrics: call volume,
    failures, writes, or writes rejected as read-only.
    """
    return anomalies.detect_unusual_access(open_inputs(spark, data_dir).calls)
