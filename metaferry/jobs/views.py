"""Build, register and refresh the views used by the impact-analysis dashboard."""

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from metaferry.errors import MissingTablesError
from metaferry.functions.audit import DEFAULT_FILTER, AuditFilter
from metaferry.functions.policies import format_policy
from metaferry.model import KINDS, Kind
from metaferry.operators import access
from metaferry.operators.policies import compare_policies
from metaferry.operators.skew import (
    REPEAT_COUNT,
    skew_left_join,
    join_with_counts_sql,
    explode_repeats_sql,
)
from metaferry.runtime import run_in_parallel, union_all
from metaferry.sources import tables
from metaferry.sources.catalog import is_published, publish_view
from metaferry.sources.inputs import Inputs
from metaferry.sources.tables import BINDINGS, STRING, TIMESTAMP, Table, struct
from metaferry.sources.workspace import Workspace
from metaferry.streaming.audit import read_interactions, refresh_interactions

REFRESH_INTERVAL = timedelta(hours=12)
MAX_STALENESS = timedelta(hours=24)

INTERACTIONS_VIEW = "resource_interactions"
SUMMARY_VIEW = "access_summary"
COMPARISON_VIEW = "policy_comparison"

POLICY_COMPARISON = Table(
    "policy_comparison",
    struct(
        resource_type=STRING,
        resource_name=STRING,
        target_resource_name=STRING,
        source_bindings=BINDINGS,
        target_bindings=BINDINGS,
    ),
    key=("resource_type", "resource_name"),
)

VIEW_REFRESHES = Table(
    "view_refreshes",
    struct(view_name=STRING, refreshed_at=TIMESTAMP),
    key=("view_name",),
)


def resource_view_name(kind: Kind) -> str:
    """Return the view name for a kind: ``entry_groups`` or ``tag_templates``."""
    return f"{kind.slug}s"


def build_resource_view(workspace: Workspace, kind: Kind) -> DataFrame:
    """Left join a kind's currently stored snapshot rows to their target resource names."""
    snapshots_df = workspace.read(tables.SNAPSHOTS[kind])
    name_col, *other_cols = snapshots_df.columns
    mappings_df = workspace.read(tables.MAPPINGS[kind]).toDF(
        name_col, "target_resource_name"
    )
    return skew_left_join(snapshots_df, mappings_df, [name_col]).select(
        *mappings_df.columns, *other_cols
    )


def register_resource_view(workspace: Workspace, kind: Kind) -> DataFrame:
    """Register the equivalent of ``build_resource_view`` in Spark's catalog for all sessions.

    The view covers all dates; filters on ``created_at`` are pushed down to the snapshot scan.
    Once registered, it is refreshed by every job that writes this workspace's snapshots or
    mappings.
    """
    name_col, *other_cols = columns = tables.SNAPSHOTS[kind].schema.names
    target_col = "target_resource_name"

    def build_query(table_sql: Callable[[Table], str]) -> str:
        snapshots_sql = (
            f"(SELECT *, 1L AS {REPEAT_COUNT} FROM {table_sql(tables.SNAPSHOTS[kind])})"
        )
        mappings_sql = f"(SELECT * FROM {table_sql(tables.MAPPINGS[kind])} AS pair({name_col}, {target_col}))"
        joined_sql = join_with_counts_sql(
            snapshots_sql, mappings_sql, [name_col], columns, [target_col]
        )
        exploded_sql = explode_repeats_sql(workspace.spark, f"({joined_sql})")
        return f"SELECT {', '.join([name_col, target_col, *other_cols])} FROM ({exploded_sql})"

    return publish_view(workspace, resource_view_name(kind), build_query)


def refresh_resource_views(workspace: Workspace) -> None:
    """Refresh the resource views that are already registered for this workspace."""
    for kind in KINDS:
        if is_published(workspace, resource_view_name(kind)):
            register_resource_view(workspace, kind)


def refresh_policy_comparison(workspace: Workspace) -> DataFrame:
    """Fully rebuild the stored comparison of source and target policies, and return its view."""
    inputs = Inputs(workspace)
    comparison_df = compare_policies(
        inputs.newest_rows, inputs.mappings, inputs.policies
    )
    return _format_policy_comparison(
        workspace.versioned(POLICY_COMPARISON).replace(comparison_df)
    )


def register_analytics_views(workspace: Workspace) -> dict[str, DataFrame]:
    """Register the three analytics views as temp views, using the data from the last refresh."""
    interactions_df = read_interactions(workspace).select(*access.INTERACTION_COLUMNS)
    views = {
        INTERACTIONS_VIEW: interactions_df,
        SUMMARY_VIEW: access.access_summary(interactions_df),
        COMPARISON_VIEW: _format_policy_comparison(
            workspace.versioned(POLICY_COMPARISON).read()
        ),
    }
    return {name: _register_view(name, df) for name, df in views.items()}


def view_freshness(workspace: Workspace, now: datetime | None = None) -> DataFrame:
    """Return each materialized view's last refresh time and whether it is due or stale."""
    age = lit(now or datetime.now(timezone.utc)) - col("refreshed_at")
    refreshes_df = workspace.versioned(VIEW_REFRESHES).read()
    return (
        _create_view_names_df(workspace, [INTERACTIONS_VIEW, COMPARISON_VIEW])
        .join(refreshes_df, "view_name", "left")
        .withColumns(
            {"is_due": age >= REFRESH_INTERVAL, "is_stale": age > MAX_STALENESS}
        )
        .fillna(True)
    )


def build_analytics_views(
    workspace: Workspace,
    now: datetime | None = None,
    force: bool = False,
    audit_filter: AuditFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Refresh the analytics views that are due, or all with ``force``, and return row counts.

    Interactions are loaded incrementally from log files added since the last refresh. The policy
    comparison is fully rebuilt. The access summary is computed on read from stored interactions.
    """
    _require_inputs(workspace)
    now = now or datetime.now(timezone.utc)
    refresh_tasks = {
        INTERACTIONS_VIEW: partial(
            refresh_interactions, workspace, audit_filter=audit_filter
        ),
        COMPARISON_VIEW: partial(refresh_policy_comparison, workspace),
    }
    statuses = view_freshness(workspace, now).take(len(refresh_tasks))
    due_views = [status.view_name for status in statuses if force or status.is_due]
    if due_views:
        run_in_parallel(workspace.spark, *(refresh_tasks[name] for name in due_views))
        refreshed_df = _create_view_names_df(workspace, due_views).withColumn(
            "refreshed_at", lit(now)
        )
        workspace.versioned(VIEW_REFRESHES).upsert(refreshed_df)
    return union_all(
        df.selectExpr(f"'{name}' AS view_name", "count(*) AS row_count")
        for name, df in register_analytics_views(workspace).items()
    )


def _require_inputs(workspace: Workspace) -> None:
    """Raise a single error listing any missing inputs, so they can all be fixed at once."""
    required_tables = (tables.AUDIT_LOG, tables.IAM_POLICIES)
    missing_names = [
        table.name for table in required_tables if not workspace.exists(table)
    ]
    for kind in KINDS:
        base_tables = (tables.SNAPSHOTS[kind], tables.MAPPINGS[kind])
        missing_base_names = [
            table.name for table in base_tables if not workspace.exists(table)
        ]
        if missing_base_names:
            missing_names += [resource_view_name(kind), *missing_base_names]
    if missing_names:
        raise MissingTablesError(missing_names)


def _format_policy_comparison(comparison_df: DataFrame) -> DataFrame:
    return comparison_df.select(
        "resource_type",
        "resource_name",
        "target_resource_name",
        format_policy("source_bindings").alias("source_grants"),
        format_policy("target_bindings").alias("target_grants"),
    )


def _create_view_names_df(workspace: Workspace, names: list[str]) -> DataFrame:
    return workspace.spark.sql(
        "SELECT explode(:names) AS view_name", args={"names": lit(names)}
    )


def _register_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df
