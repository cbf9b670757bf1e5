"""Reports on cross-project catalog dependencies and projects that must migrate together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr

from metaferry.functions.audit import (
    DEFAULT_FILTER,
    AuditFilter,
    extract_service_account_project,
)
from metaferry.model import Scope
from metaferry.operators import access, graph
from metaferry.operators.scope import projects_in_scope
from metaferry.operators.skew import lookup_join
from metaferry.runtime import materialize


def cross_project_dependencies(
    log: DataFrame, audit_filter: AuditFilter = DEFAULT_FILTER
) -> DataFrame:
    """Find projects whose service accounts call catalog resources in other projects."""
    entries = access.flatten_tracked_entries(log, audit_filter)
    cross_project_entries = entries.where(
        extract_service_account_project("principal") != col("project_id")
    )
    return (
        access.deduplicate_entries(cross_project_entries)
        .groupBy(
            extract_service_account_project("principal").alias("caller_project"),
            col("project_id").alias("owner_project"),
        )
        .agg(
            expr("count(*) AS call_count"),
            expr("count_if(is_write) AS write_count"),
            expr("count(DISTINCT principal) AS account_count"),
            expr("count(DISTINCT root) AS resource_count"),
            expr("max(event_time) AS last_call"),
        )
    )


def migration_waves(
    log: DataFrame, audit_filter: AuditFilter = DEFAULT_FILTER
) -> DataFrame:
    """Group projects that share a writer into waves so that no writer has to use both systems.

    Each of a writer's projects gets a single edge to that writer's minimum project ID. This yields
    the same connected components as linking all pairs, with a linear number of edges.
    """
    writer_expr = "if(is_write AND principal != '', principal, NULL) AS writer"
    entries = access.flatten_tracked_entries(log, audit_filter)
    activity = materialize(entries.selectExpr("project_id", writer_expr).distinct())
    writes = activity.where("writer IS NOT NULL")
    hubs = writes.groupBy("writer").agg(F.min("project_id").alias("hub"))
    edges = lookup_join(writes, hubs, "writer").selectExpr(
        "project_id AS a", "hub AS b"
    )
    components = graph.connected_components(edges).withColumnRenamed(
        "node", "project_id"
    )
    wave_activity = lookup_join(activity, components, "project_id").withColumn(
        "wave_id", coalesce("component", "project_id")
    )
    waves = wave_activity.groupBy("wave_id").agg(
        count_distinct("project_id").alias("wave_size"),
        count_distinct("writer").alias("wave_writers"),
    )
    return lookup_join(
        wave_activity.select("project_id", "wave_id").distinct(), waves, "wave_id"
    )


def dependency_reach(
    log: DataFrame,
    latest_projects: DataFrame,
    scope: str,
    audit_filter: AuditFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Find all projects that depend, directly or transitively, on a project in ``scope``."""
    targets = projects_in_scope(latest_projects, Scope.parse(scope)).toDF("node")
    project_callers = (
        access.flatten_tracked_entries(log, audit_filter)
        .select("principal", "project_id")
        .distinct()
    )
    edges = project_callers.select(
        extract_service_account_project("principal"), "project_id"
    ).toDF("node", "via")
    return graph.shortest_paths(edges, targets).toDF(
        "project_id", "hops", "via_project"
    )
