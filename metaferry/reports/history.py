"""Reports on stored snapshots and the changes between them.

Window functions here run on data already aggregated to one row per key and date, so window
partition size is bounded by the number of snapshot dates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lag, lead, struct, when

from metaferry.functions.ancestry import format_ancestry, get_organization_id
from metaferry.functions.basics import map_values
from metaferry.model import RESOURCE_KEY, TAG_TEMPLATE
from metaferry.operators.changes import detect_state_changes
from metaferry.operators.resources import (
    get_live_resources,
    aggregate_resource_states,
    filter_as_of,
)
from metaferry.sources.snapshots import MIN_SNAPSHOT_DATE
from metaferry.sources.tables import PROJECT_SNAPSHOTS, SNAPSHOTS


def project_overview(latest_projects: DataFrame) -> DataFrame:
    """Return the latest usable project snapshot, with each project's organization."""
    return latest_projects.select(
        "project_id",
        "project_number",
        "source_api_enabled",
        "target_api_enabled",
        format_ancestry().alias("ancestry"),
        get_organization_id().alias("organization_id"),
        "created_at",
    )


def snapshot_health(
    project_rows: DataFrame, resource_rows: DataFrame, run_date: date
) -> DataFrame:
    """Report each snapshot's size, duplicate key count and days since the previous snapshot.

    ``is_latest`` flags the snapshot that jobs read, and ``is_newest`` flags the one that the policy
    comparison reads. They differ when a run was incorrectly given a future date.
    """
    table_name = map_values(
        "kind", {kind.name: table.name for kind, table in SNAPSHOTS.items()}
    )
    snapshot_keys = project_rows.selectExpr(
        f"'{PROJECT_SNAPSHOTS.name}' AS table_name", "created_at", "project_id AS key"
    ).union(resource_rows.select(table_name, "created_at", "resource_name"))
    day = col("created_at")
    table_window = Window.partitionBy("table_name")

    def is_max_date_where(condition: Column) -> Column:
        return day.eqNullSafe(F.max(when(condition, day)).over(table_window))

    return (
        snapshot_keys.groupBy("table_name", "created_at", "key")
        .count()
        .groupBy("table_name", "created_at")
        .agg(
            expr("sum(count) AS row_count"),
            expr("count(*) AS key_count"),
            expr("count_if(count > 1) AS repeated_keys"),
        )
        .withColumns(
            {
                "gap_days": datediff(day, lag(day).over(table_window.orderBy(day))),
                "is_latest": is_max_date_where(day <= run_date),
                "is_newest": is_max_date_where(day >= MIN_SNAPSHOT_DATE),
            }
        )
    )


def snapshot_changes(resource_rows: DataFrame, run_date: date) -> DataFrame:
    """Build a change feed of resource additions, removals and updates from the daily snapshots."""
    change_types_expr = """array_compact(array(
        CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' END,
        CASE WHEN after.is_transferred != before.is_transferred
            THEN if(after.is_transferred, 'transferred', 'reverted') END,
        CASE WHEN after.is_public != before.is_public
            THEN if(after.is_public, 'published', 'hidden') END
    ))"""
    changes = detect_state_changes(filter_as_of(resource_rows, run_date)).where(
        "ordinal > 0"
    )
    return changes.selectExpr(
        *RESOURCE_KEY,
        "created_at",
        f"explode({change_types_expr}) AS change_type",
        "previous_date",
    )


def build_state_periods(resource_rows: DataFrame, run_date: date) -> DataFrame:
    """Collapse consecutive snapshots with the same resource state into SCD Type 2 periods.

    ``valid_to`` is exclusive, and null for the current period. A date with no snapshot for the
    whole table doesn't close a period, but a snapshot that omits the resource does.
    """
    resource_window = Window.partitionBy(*RESOURCE_KEY).orderBy("ordinal")
    end_ordinal = coalesce(lead("ordinal").over(resource_window), "date_count")
    return (
        detect_state_changes(filter_as_of(resource_rows, run_date))
        .withColumns(
            {
                "valid_to": lead("created_at").over(resource_window),
                "end_ordinal": end_ordinal,
            }
        )
        .where("after IS NOT NULL")
        .selectExpr(
            *RESOURCE_KEY,
            "created_at AS valid_from",
            "valid_to",
            "after.*",
            "end_ordinal - ordinal AS snapshot_count",
        )
    )


def snapshot_drift(latest_rows: DataFrame, source_catalog: DataFrame) -> DataFrame:
    """Report differences between the latest snapshots and the live catalog."""
    flags = "struct(is_transferred, is_public)"
    stored = aggregate_resource_states(latest_rows).selectExpr(
        *RESOURCE_KEY, f"{flags} AS stored"
    )
    live = get_live_resources(source_catalog, "is_transferred", "is_public")
    drift_types_expr = f"""array_compact(array(
        CASE WHEN stored IS NULL THEN 'only_live' WHEN live IS NULL THEN 'only_snapshot' END,
        CASE WHEN stored.is_transferred != live.is_transferred THEN 'transfer_differs' END,
        CASE WHEN kind = '{TAG_TEMPLATE.name}' AND stored.is_public != live.is_public
            THEN 'visibility_differs' END
    ))"""
    joined = stored.join(
        live.selectExpr(*RESOURCE_KEY, f"{flags} AS live"), RESOURCE_KEY, "full"
    )
    return joined.selectExpr(*RESOURCE_KEY, f"explode({drift_types_expr}) AS drift")


def project_moves(project_rows: DataFrame, run_date: date) -> DataFrame:
    """Find projects whose ancestry, and therefore scope membership, changed between snapshots."""
    ancestry = struct(
        format_ancestry().alias("text"), get_organization_id().alias("organization")
    )
    project_window = Window.partitionBy("project_id").orderBy("created_at")
    return (
        filter_as_of(project_rows, run_date)
        .groupBy("project_id", "created_at")
        .agg(F.min(ancestry).alias("new"))
        .withColumns(
            {
                "old": lag("new").over(project_window),
                "previous_date": lag("created_at").over(project_window),
            }
        )
        .where("old.text != new.text")
        .selectExpr(
            "project_id",
            "created_at",
            "previous_date",
            "old.text AS old_ancestry",
            "new.text AS new_ancestry",
            "NOT old.organization <=> new.organization AS changed_organization",
        )
    )
