"""Assess the impact of transfers and clean-ups by comparing access policies with actual usage."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from metaferry.functions.audit import DEFAULT_FILTER, AuditFilter
from metaferry.functions.basics import ascii_lower, utc_midnight
from metaferry.functions.policies import PUBLIC_MEMBERS
from metaferry.model import RESOURCE_KEY, TARGET, Scope
from metaferry.operators import access
from metaferry.operators.mapping import with_is_mapped
from metaferry.operators.policies import explode_grants, join_live_policies
from metaferry.operators.resources import (
    get_catalog_rows,
    aggregate_resource_states,
    get_first_transfer_dates,
)
from metaferry.operators.scope import filter_by_scope, filter_by_managing_system
from metaferry.operators.skew import lookup_join, deduplicate_hot_keys
from metaferry.runtime import materialize

# Members that represent a single identity and therefore appear in the log under their own name.
_DIRECT_MEMBER = "member LIKE ANY ('user:%', 'serviceAccount:%', 'principal://%')"


def principals_losing_access(
    log: DataFrame,
    mappings: DataFrame,
    source_catalog: DataFrame,
    target_catalog: DataFrame,
    audit_filter: AuditFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Find principals that use a pending resource through a grant missing from its target copy.

    The lost grants are materialized first so that Spark knows their size. If they are small enough
    to broadcast, the log is filtered during the scan and only the matching calls are shuffled.
    """
    is_public = arrays_overlap("target_members", lit(list(PUBLIC_MEMBERS)))
    lost_members = when(~is_public, array_except("source_members", "target_members"))
    lost_grants = materialize(
        join_live_policies(mappings, source_catalog, target_catalog)
        .where("NOT is_transferred")
        .select("resource_name", "target_resource_name", explode(lost_members))
        .toDF("root", "target_resource_name", "principal")
    )
    grant_key = ["root", "principal"]
    successful_entries = access.flatten_tracked_entries(log, audit_filter).where(
        "NOT is_failure"
    )
    calls = access.deduplicate_entries(
        lookup_join(
            successful_entries,
            lost_grants.select(*grant_key).distinct(),
            grant_key,
            "inner",
        )
    )
    usage = calls.groupBy(*grant_key).agg(*access.call_aggregates())
    return lookup_join(lost_grants, usage, grant_key, "inner").withColumnRenamed(
        "root", "source_resource_name"
    )


def unused_grants(
    source_catalog: DataFrame,
    log: DataFrame,
    audit_filter: AuditFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Find direct grants that need not be migrated because the member never called the resource.

    The log capitalizes some addresses, so members are matched regardless of ASCII case.
    """
    policies = get_catalog_rows(source_catalog).select("resource_name", "bindings")
    grant_window = Window.partitionBy("use_key", "role_name", "other_spelling").orderBy(
        "use_key"
    )
    # Deduplicating the grants and joining them to the log share a single shuffle and sort.
    grants = (
        explode_grants(
            deduplicate_hot_keys(policies, "resource_name"), ["resource_name"]
        )
        .where(_DIRECT_MEMBER)
        .withColumn("use_key", _usage_key("resource_name", "member"))
        .selectExpr(
            "use_key", "role_name", "nullif(member, use_key.caller) AS other_spelling"
        )
        .repartition("use_key")
        .withColumn("copy", row_number().over(grant_window))
        .where("copy = 1")
    )
    # Only existence and the latest timestamp matter, so redelivered entries need no deduplication.
    usage = (
        access.flatten_tracked_entries(log, audit_filter)
        .groupBy(_usage_key("root", "principal").alias("use_key"))
        .agg(F.max("event_time").alias("last_call"))
    )
    last_calls = usage.groupBy("use_key.caller").agg(
        F.max("last_call").alias("last_call_elsewhere")
    )
    unused = (
        grants.join(usage, "use_key", "left")
        .where("last_call IS NULL")
        .select("use_key.*", "role_name", "other_spelling")
    )
    member = coalesce("other_spelling", "caller").alias("member")
    return lookup_join(unused, last_calls, "caller").select(
        "resource_name", "role_name", member, "last_call_elsewhere"
    )


def clean_up_risk(
    latest_rows: DataFrame,
    mappings: DataFrame,
    latest_projects: DataFrame,
    calls: DataFrame,
    scope: str,
    run_date: date,
    recent_days: int = 7,
) -> DataFrame:
    """List recent callers of resources a clean-up would delete, with the target to use instead."""
    transferred = filter_by_scope(
        filter_by_managing_system(latest_rows, [TARGET]),
        latest_projects,
        Scope.parse(scope),
    )
    target_names = mappings.groupBy(*RESOURCE_KEY).agg(
        F.min("target_resource_name").alias("target_resource_name")
    )
    candidates = (
        transferred.select(*RESOURCE_KEY).distinct().join(target_names, RESOURCE_KEY)
    )
    start = utc_midnight(run_date - timedelta(days=recent_days))
    end = utc_midnight(run_date)
    recent_calls = calls.where((col("event_time") >= start) & (col("event_time") < end))
    usage = (
        recent_calls.where("principal IS NOT NULL")
        .groupBy(col("root").alias("resource_name"), "principal")
        .agg(*access.call_aggregates())
    )
    return lookup_join(usage, candidates, "resource_name", "inner").select(
        *RESOURCE_KEY,
        "principal",
        "target_resource_name",
        "call_count",
        "write_count",
        "last_call"
    )


def project_transfer_impact(
    latest_rows: DataFrame,
    mappings: DataFrame,
    source_catalog: DataFrame,
    target_catalog: DataFrame,
    calls: DataFrame,
) -> DataFrame:
    """Summarize each project's pending resources, their usage, and how many would lose members."""
    sources_with_bindings = source_catalog.where("size(bindings) > 0")
    resources_losing_members = (
        join_live_policies(
            mappings, sources_with_bindings, target_catalog, keep_bindings=False
        )
        .where("size(array_except(source_members, target_members)) > 0")
        .groupBy(*RESOURCE_KEY)
        .agg(expr("count(*) > 0 AS loses"))
    )
    pending = aggregate_resource_states(latest_rows).where("NOT is_transferred")
    resource_counts = (
        with_is_mapped(pending, mappings)
        .join(resources_losing_members, RESOURCE_KEY, "left")
        .groupBy("project_id")
        .agg(
            expr("count(*) AS pending_count"),
            expr("count_if(NOT is_mapped) AS unmapped_count"),
            expr("count_if(loses) AS losing_count"),
        )
    )
    usage = _aggregate_usage_by_project(pending, calls)
    return (
        resource_counts.join(usage, "project_id", "left")
        .select(
            "project_id",
            "pending_count",
            "unmapped_count",
            *usage.columns[1:],
            "losing_count"
        )
        .fillna(0)
    )


def broken_callers(
    resource_rows: DataFrame, calls: DataFrame, run_date: date
) -> DataFrame:
    """Find principals whose failure rate on a resource increased after it was transferred.

    Calls on the transfer date are excluded because snapshots don't record the time of the transfer.
    """
    identified_calls = calls.where("principal IS NOT NULL").withColumnRenamed(
        "root", "resource_name"
    )
    return (
        lookup_join(
            identified_calls,
            get_first_transfer_dates(resource_rows, run_date),
            "resource_name",
            "inner",
        )
        .groupBy("resource_name", "principal", "transferred_on")
        .agg(
            expr("count_if(log_date < transferred_on) AS calls_before"),
            expr("count_if(log_date < transferred_on AND is_failure) AS failed_before"),
            expr("count_if(log_date > transferred_on) AS calls_after"),
            expr("count_if(log_date > transferred_on AND is_failure) AS failed_after"),
        )
        .where(
            "try_divide(failed_after, calls_after) > try_divide(failed_before, calls_before)"
        )
    )


def _usage_key(resource_col: str, caller_col: str) -> Column:
    """Build a null-safe composite join key from a resource and a lowercased caller."""
    return struct(
        col(resource_col).alias("resource_name"),
        ascii_lower(caller_col).alias("caller"),
    )


def _aggregate_usage_by_project(resources: DataFrame, calls: DataFrame) -> DataFrame:
    """Count active resources, calls and distinct principals per project."""
    # A name stored under both kinds counts as two resources, but its calls are counted only once.
    resource_counts = resources.groupBy(
        "project_id", col("resource_name").alias("root")
    ).agg(count("*").alias("resources"))
    call_counts = calls.where("root IS NOT NULL").groupBy("root", "principal").count()
    by_name = ["project_id", "root", "resources"]
    by_principal = ["project_id", "principal"]
    return (
        lookup_join(call_counts, resource_counts, "root", "inner")
        .groupingSets([by_name, by_principal], *by_name, "principal")
        .agg(F.sum("count").alias("calls"))
        .groupBy("project_id")
        .agg(
            expr("sum(resources) AS active_count"),
            expr("sum(calls) FILTER (WHERE root IS NOT NULL) AS call_count"),
            expr("count(principal) AS principal_count"),
        )
    )
