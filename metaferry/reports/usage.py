"""Report source catalog usage: principals, clients and call volumes.

A call is a tracked log entry, successful or failed, deduplicated across redeliveries.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    bit_get,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    find_in_set,
    isnull,
    lit,
    row_number,
    substring_index,
)

from metaferry.functions import names
from metaferry.functions.audit import DEFAULT_FILTER, AuditFilter
from metaferry.functions.basics import (
    MINUTE,
    first_match,
    utc_day,
    utc_floor,
    utc_hour,
    utc_midnight,
)
from metaferry.model import RESOURCE_KEY, SOURCE_SERVICE, TARGET_SERVICE
from metaferry.operators import access
from metaferry.operators.resources import aggregate_resource_states


def resource_interactions(log: DataFrame) -> DataFrame:
    """Flatten a log into one row per permission check, regardless of service or method."""
    return access.extract_interactions(log)


def access_summary(log: DataFrame) -> DataFrame:
    """Count each principal's permission checks in a log by permission and resource type."""
    return access.access_summary(access.extract_interactions(log))


def audit_filter_coverage(
    log: DataFrame, audit_filter: AuditFilter = DEFAULT_FILTER
) -> DataFrame:
    """Report which services and methods the audit export includes, and why it excludes the rest."""
    method_key = ["service_name", "method_name"]
    return (
        access.flatten(log)
        .groupBy(*method_key)
        .agg(
            audit_filter.verdict(*method_key).alias("verdict"),
            count("*").alias("row_count"),
            count_distinct(*access.ENTRY_KEY).alias("entry_count"),
        )
    )


def audit_log_coverage(
    latest_rows: DataFrame,
    log: DataFrame,
    run_date: date,
    quiet_days: int = 7,
    audit_filter: AuditFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Report whether the log contains source catalog calls for each project with resources.

    Access logging is enabled per project and service. Where it is disabled, active resources appear
    idle. Logging is considered stopped after ``quiet_days`` without an entry. Entries from other
    services or dated after the run date are ignored.
    """
    resource_counts = (
        aggregate_resource_states(latest_rows).groupBy("project_id").count()
    )
    is_before_cutoff = col("event_time") < utc_midnight(run_date + timedelta(days=1))
    entries = log.where(
        is_before_cutoff & (col("payload.service_name") == audit_filter.service)
    )
    log_stats = entries.groupBy("project_id").agg(
        count_distinct(utc_day("event_time")).alias("logged_days"),
        F.max("event_time").alias("last_entry"),
    )
    verdict = first_match(
        {
            "no_log": isnull("last_entry"),
            "stopped": col("last_entry")
            < utc_midnight(run_date - timedelta(days=quiet_days)),
        },
        otherwise="logged",
    )
    return (
        resource_counts.withColumnRenamed("count", "resource_count")
        .join(log_stats, "project_id", "left")
        .fillna({"logged_days": 0})
        .withColumn("verdict", verdict)
    )


def resource_usage(
    latest_rows: DataFrame, calls: DataFrame, run_date: date
) -> DataFrame:
    """Summarize usage of each current resource and its children, including idle resources.

    Calls are aggregated by day and by principal with grouping sets, and the resulting rows counted.
    This expands each call into two rows, whereas two distinct counts plus totals would need three.
    """
    by_day = ["root", "day"]
    by_principal = ["root", "principal"]
    usage = (
        calls.where("root IS NOT NULL")
        .withColumn("day", utc_day("event_time"))
        .groupingSets([by_day, by_principal], "root", "day", "principal")
        .agg(*access.call_aggregates())
        .groupBy(col("root").alias("resource_name"))
        .agg(
            expr("sum(call_count) FILTER (WHERE day IS NOT NULL) AS call_count"),
            expr("sum(write_count) FILTER (WHERE day IS NOT NULL) AS write_count"),
            expr("count(principal) AS principal_count"),
            expr("count(day) AS active_days"),
            expr("max(last_call) AS last_call"),
        )
    )
    count_cols = ["call_count", "write_count", "principal_count", "active_days"]
    idle_days = datediff(lit(run_date), utc_day("last_call")).alias("idle_days")
    return (
        aggregate_resource_states(latest_rows)
        .join(usage, "resource_name", "left")
        .select(*RESOURCE_KEY, "is_transferred", *count_cols, "last_call", idle_days)
        .fillna(0, count_cols)
    )


def top_callers_per_project(calls: DataFrame, top: int = 5) -> DataFrame:
    """Rank each project's top callers by call count, so they can be notified before a transfer.

    The project total is ranked in the same window as the callers and sorts first, avoiding a join.
    Spark applies the rank limit before the shuffle, so even a project with many callers shuffles
    only ``top + 1`` rows per task.
    """
    call_counts = (
        calls.where("principal IS NOT NULL")
        .groupingSets(
            [["project_id", "principal"], ["project_id"]], "project_id", "principal"
        )
        .agg(expr("count(*) AS call_count"), expr("max(event_time) AS last_call"))
    )
    project_window = Window.partitionBy("project_id")
    rank_window = project_window.orderBy(
        desc("call_count"), asc_nulls_first("principal")
    )
    return (
        call_counts.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top + 1)
        .withColumn("project_calls", F.max("call_count").over(project_window))
        .where("place > 1")
        .selectExpr(
            "project_id",
            "place - 1 AS caller_rank",
            "principal",
            "call_count",
            "call_count / project_calls AS call_share",
            "last_call",
        )
    )


def client_integrations(
    calls: DataFrame, audit_filter: AuditFilter = DEFAULT_FILTER
) -> DataFrame:
    """List the clients that still call the source API and the methods each needs to migrate."""
    methods = sorted(audit_filter.methods)
    if len(methods) > 63:
        raise ValueError(
            f"this report tells at most 63 methods apart, not {len(methods)}"
        )
    # A bitmask of tracked methods allows hash aggregation; collecting a set would require a sort.
    bit_position = find_in_set(
        substring_index("method_name", ".", -1), lit(",".join(methods))
    )
    used_methods = F.filter(
        lit(methods), lambda _, index: bit_get("methods", index + 1) == 1
    )
    return (
        calls.withColumn("bit", bit_position)
        .selectExpr("*", "substring_index(coalesce(user_agent, ''), ' ', 1) AS product")
        .selectExpr("*", "substring_index(product, '/', 1) AS client_name")
        .selectExpr(
            "*", "substring(product, length(client_name) + 2) AS client_version"
        )
        .groupBy("client_name", "client_version")
        .agg(
            expr("count(*) AS call_count"),
            expr("count_if(is_write) AS write_count"),
            expr("count(DISTINCT principal) AS principal_count"),
            expr("count(DISTINCT project_id) AS project_count"),
            expr("bit_or(shiftleft(1L, bit)) AS methods"),
            expr("max(event_time) AS last_call"),
        )
        .withColumn("methods", array_join(used_methods, ","))
    )


def api_adoption(log: DataFrame, run_date: date, quiet_days: int = 7) -> DataFrame:
    """Report whether each principal has switched from the source API to the target API.

    A principal that has used both counts as switched after ``quiet_days`` without a source call.
    """
    api_entries = (
        access.flatten(log)
        .where(col("service_name").isin(SOURCE_SERVICE, TARGET_SERVICE))
        .withColumn("is_old", col("service_name") == SOURCE_SERVICE)
    )
    stage = first_match(
        {
            "old_only": expr("new_count = 0"),
            "new_only": expr("old_count = 0"),
            "switched": col("last_old")
            < utc_midnight(run_date - timedelta(days=quiet_days)),
        },
        otherwise="mixed",
    )
    return (
        access.deduplicate_entries(api_entries)
        .where("principal IS NOT NULL")
        .groupBy("principal")
        .agg(
            expr("count_if(is_old) AS old_count"),
            expr("count_if(NOT is_old) AS new_count"),
            expr("max(event_time) FILTER (WHERE is_old) AS last_old"),
            expr("min(event_time) FILTER (WHERE NOT is_old) AS first_new"),
        )
        .withColumn("stage", stage)
    )


def peak_request_rates(calls: DataFrame, quota: int = 60) -> DataFrame:
    """Find the peak minute per project and location, and count minutes above ``quota`` calls."""
    location_key = ["project_id", "location"]
    per_minute = (
        calls.where("root IS NOT NULL")
        .withColumns(names.parse_segments("root"))
        .groupBy(*location_key, utc_floor("event_time", MINUTE).alias("minute"))
        .count()
    )
    return per_minute.groupBy(*location_key).agg(
        expr("sum(count) AS call_count"),
        expr("count(*) AS active_minutes"),
        expr("max(count) AS peak_calls"),
        expr("min(struct(-count, minute)).minute AS peak_minute"),
        count_if(col("count") > quota).alias("minutes_over_quota"),
    )


def transfer_windows(calls: DataFrame, window_hours: int = 4) -> DataFrame:
    """Find the least disruptive time of day to make each project's resources read-only.

    A window of ``window_hours`` may start at any UTC hour and wrap past midnight. The window with
    the fewest writes is selected, with ties broken by fewest calls and then by earliest start.
    """
    if not 1 <= window_hours <= 24:
        raise ValueError(f"the window must be from 1 to 24 hours, not {window_hours}")

    def count_by_hour(condition: str) -> Column:
        count_exprs = (f"count_if(hour = {hour} AND {condition})" for hour in range(24))
        return expr(f"array({', '.join(count_exprs)})")

    def build_window_sum(counts_col: str) -> str:
        window_slice = (
            f"slice(concat({counts_col}, {counts_col}), start + 1, {window_hours})"
        )
        return f"reduce({window_slice}, 0L, (total, one) -> total + one) AS window_{counts_col}"

    window_struct = f"struct({build_window_sum('writes')}, {build_window_sum('calls')}, start AS start_hour)"
    return (
        calls.withColumn("hour", utc_hour("event_time"))
        .groupBy("project_id")
        .agg(
            count_by_hour("is_write").alias("writes"),
            count_by_hour("true").alias("calls"),
            count_if("is_write").alias("write_count"),
        )
        .withColumn(
            "best",
            expr(f"array_min(transform(sequence(0, 23), start -> {window_struct}))"),
        )
        .select("project_id", "best.*", "write_count")
        .select(
            "project_id", "start_hour", "window_writes", "window_calls", "write_count"
        )
    )
