"""Registry of the jobs and reports exposed by the CLI, keyed by command name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from metaferry.jobs import (
    backlog,
    explore,
    gather,
    imports,
    maintenance,
    migrate,
    retries,
    summaries,
    sweep,
    views,
    workflows,
)
from metaferry.jobs.history import extend_stored_history
from metaferry.learning import activity, anomalies, profiles
from metaferry.operators import hierarchy
from metaferry.plans import dispatch, queueing, steps
from metaferry.reports import (
    dependencies,
    estimates,
    history,
    impact,
    naming,
    policies,
    progress,
    queues,
    roles,
    usage,
)
from metaferry.streaming import audit, consumers, inventory
from metaferry.streaming.usage import daily_usage_from_export

Command = Callable[..., DataFrame]


def _index_by_name(*commands: Command) -> dict[str, Command]:
    return {command.__name__: command for command in commands}


# Jobs persist their results, so they require an output directory.
JOBS = _index_by_name(
    workflows.daily_gather_run,
    extend_stored_history,
    workflows.migrate_scope_end_to_end,
    gather.discover_projects,
    gather.discover_resources,
    gather.map_resource_names,
    gather.collect_policies,
    migrate.publish_private_templates,
    migrate.transfer_resources,
    migrate.clean_up_resources,
    steps.project_discovery_plan,
    steps.resource_discovery_plan,
    steps.name_mapping_plan,
    steps.policy_collection_plan,
    steps.publish_plan,
    steps.transfer_plan,
    steps.clean_up_plan,
    dispatch.work_chunks,
    queueing.enqueue_plan,
    backlog.validate_task_messages,
    backlog.replay_state_tasks,
    retries.requeue_lost_tasks,
    sweep.sweep_orphaned_contents,
    consumers.consume_project_tasks,
    consumers.consume_resource_tasks,
    consumers.consume_name_tasks,
    consumers.consume_policy_tasks,
    consumers.consume_publish_tasks,
    consumers.consume_transfer_tasks,
    consumers.consume_clean_up_tasks,
    audit.export_audit_log,
    daily_usage_from_export,
    audit.store_calls,
    audit.refresh_interactions,
    audit.stream_access_summary,
    audit.stream_hourly_calls,
    audit.stream_transferred_write_alerts,
    inventory.stream_resource_inventory,
    views.build_analytics_views,
    views.refresh_policy_comparison,
    views.view_freshness,
    imports.import_stored_tables,
    imports.reload_catalog,
    maintenance.validate_snapshot_rows,
    maintenance.compact_snapshots,
    summaries.resource_state_history,
    summaries.approx_rolling_activity,
    maintenance.repair_policy_keys,
    activity.predict_resource_activity,
    activity.score_resource_activity,
    profiles.cluster_principals,
)

# Reports are read-only.
REPORTS = {
    "latest_projects": history.project_overview,
    "hierarchy_closure": hierarchy.closure,
    "hierarchy_faults": hierarchy.faults,
} | _index_by_name(
    history.snapshot_health,
    history.snapshot_changes,
    history.snapshot_drift,
    history.project_moves,
    progress.migration_progress,
    progress.progress_by_ancestor,
    progress.transfer_blockers,
    progress.completion_forecast,
    naming.parse_resource_names,
    naming.target_name_collisions,
    naming.resources_in_scopes,
    naming.mapping_conflicts,
    naming.reconcile_catalogs,
    dispatch.routing_queues,
    dispatch.quota_pacing,
    dispatch.search_page_counts,
    queues.task_error_tally,
    queues.premature_transfers,
    queues.unplanned_tasks,
    policies.member_access_summary,
    policies.policy_member_diff,
    policies.open_access_grants,
    policies.policy_profiles,
    policies.policy_collection_gaps,
    policies.similar_policies,
    roles.role_translation,
    roles.grants_to_restore,
    impact.principals_losing_access,
    impact.unused_grants,
    impact.clean_up_risk,
    impact.project_transfer_impact,
    impact.broken_callers,
    usage.resource_interactions,
    usage.access_summary,
    usage.audit_filter_coverage,
    usage.audit_log_coverage,
    usage.resource_usage,
    usage.top_callers_per_project,
    usage.client_integrations,
    usage.api_adoption,
    usage.peak_request_rates,
    usage.transfer_windows,
    dependencies.cross_project_dependencies,
    dependencies.migration_waves,
    dependencies.dependency_reach,
    estimates.approx_principals_per_project,
    estimates.approx_heavy_callers,
    estimates.approx_log_delay,
    anomalies.detect_unusual_access,
    explore.sql,
)

COMMANDS = JOBS | REPORTS
