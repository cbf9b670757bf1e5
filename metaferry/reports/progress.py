"""Report migration progress, transfer blockers and completion forecasts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, expr, lag, lit, try_divide

from metaferry.functions import names
from metaferry.functions.basics import first_match
from metaferry.model import RESOURCE_KEY
from metaferry.operators.mapping import with_is_mapped
from metaferry.operators.resources import aggregate_resource_states, filter_as_of
from metaferry.operators.scope import explode_project_ancestors
from metaferry.operators.skew import lookup_join

_ANCESTOR_KEY = ["ancestor_type", "ancestor_id"]

# Slopes with a magnitude below this many resources per day are treated as zero.
_SLOPE_EPSILON = 1e-9


def migration_progress(resource_rows: DataFrame, run_date: date) -> DataFrame:
    """Count resources, transferred resources and private templates per snapshot date and kind."""
    snapshots = filter_as_of(resource_rows, run_date)
    snapshot_key = ["kind", "created_at"]
    project_counts = snapshots.groupBy(*snapshot_key).agg(
        expr("count(DISTINCT project_id) AS project_count")
    )
    # Each window partition holds only one row per snapshot date.
    previous_count = lag("transferred_count").over(
        Window.partitionBy("kind").orderBy("created_at")
    )
    return (
        aggregate_resource_states(snapshots, per_date=True)
        .groupBy(*snapshot_key)
        .agg(
            expr("count(*) AS resource_count"),
            expr("count_if(is_transferred) AS transferred_count"),
            expr("count_if(NOT visibility) AS private_count"),
        )
        .join(project_counts, snapshot_key)
        .select(
            *snapshot_key,
            "resource_count",
            "project_count",
            "transferred_count",
            "private_count",
            expr("transferred_count / resource_count AS transferred_share"),
            (col("transferred_count") - previous_count).alias("transferred_change"),
        )
    )


def progress_by_ancestor(
    latest_rows: DataFrame, mappings: DataFrame, latest_projects: DataFrame
) -> DataFrame:
    """Roll up current progress by folder and organization to help choose the next scope."""
    per_project = (
        with_is_mapped(aggregate_resource_states(latest_rows), mappings)
        .groupBy("project_id")
        .agg(
            expr("count(*) AS resources"),
            expr("count_if(is_mapped) AS mapped"),
            expr("count_if(is_transferred) AS transferred"),
        )
    )
    return (
        explode_project_ancestors(latest_projects)
        .join(per_project, "project_id", "left")
        .groupBy(*_ANCESTOR_KEY)
        .agg(
            expr("count(*) AS project_count"),
            expr("coalesce(sum(resources), 0) AS resource_count"),
            expr("coalesce(sum(mapped), 0) AS mapped_count"),
            expr("coalesce(sum(transferred), 0) AS transferred_count"),
            expr("count_if(transferred = resources) AS finished_projects"),
        )
        .withColumn(
            "transferred_share", try_divide("transferred_count", "resource_count")
        )
    )


def transfer_blockers(
    latest_rows: DataFrame, mappings: DataFrame, latest_projects: DataFrame
) -> DataFrame:
    """Label each pending resource with the first condition, if any, that blocks its transfer."""
    pending = with_is_mapped(
        aggregate_resource_states(latest_rows).where("NOT is_transferred"), mappings
    )
    projects = latest_projects.groupBy("project_id").agg(
        expr("bool_or(size(ancestry) > 0) AS has_ancestry")
    )
    blocker = first_match(
        {
            "bad_name": ~names.matches_kind("resource_name"),
            "unknown_system": expr("NOT is_source_managed"),
            "unknown_project": expr("has_ancestry IS NULL"),
            "no_ancestry": expr("NOT has_ancestry"),
            "private": expr("NOT is_mapped AND NOT is_public"),
            "unmapped": expr("NOT is_mapped"),
        },
        otherwise="none",
    )
    return lookup_join(pending, projects, "project_id").select(
        *RESOURCE_KEY, "project_id", blocker.alias("blocker")
    )


def completion_forecast(
    resource_rows: DataFrame, latest_projects: DataFrame, run_date: date
) -> DataFrame:
    """Forecast days to completion per folder and organization from the trend in pending resources.

    A least-squares slope depends only on sums over the data points, so the sums are computed per
    project and rolled up per ancestor. No time series is built, and days with no pending resources
    need no row.
    """
    snapshots = filter_as_of(resource_rows, run_date)
    day_offset = datediff("created_at", lit(run_date)).cast("bigint")
    # Small enough to broadcast: one row per kind.
    date_stats = broadcast(
        snapshots.select("kind", "created_at")
        .distinct()
        .withColumn("x", day_offset)
        .groupBy("kind")
        .agg(
            expr("count(*) AS n"),
            expr("sum(x) AS sum_x"),
            expr("sum(x * x) AS sum_xx"),
            expr("max(x) AS last_x"),
        )
    )
    per_project = (
        aggregate_resource_states(snapshots, per_date=True)
        .withColumn("x", day_offset)
        .join(date_stats, "kind")
        .groupBy("kind", "project_id")
        .agg(
            expr("count_if(NOT is_transferred) AS sum_y"),
            expr("sum(if(is_transferred, 0, x)) AS sum_xy"),
            expr("count_if(NOT is_transferred AND x = last_x) AS remaining"),
        )
    )
    slope_numerator = (
        "n * CAST(sum_xy AS DECIMAL(38)) - sum_x * CAST(sum_y AS DECIMAL(38))"
    )
    return (
        per_project.join(explode_project_ancestors(latest_projects), "project_id")
        .groupBy(*_ANCESTOR_KEY, "kind")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("sum_y", "sum_xy", "remaining")
            )
        )
        .join(date_stats, "kind")
        .selectExpr(
            "*",
            f"try_divide(double({slope_numerator}), n * sum_xx - sum_x * sum_x) AS slope",
        )
        .selectExpr(
            *_ANCESTOR_KEY,
            "kind",
            "remaining",
            f"if(abs(slope) < {_SLOPE_EPSILON}, 0D, slope) AS daily_change",
            f"""CASE
                WHEN remaining = 0 THEN 0D
                WHEN slope <= -{_SLOPE_EPSILON} THEN remaining / -slope
            END AS days_left""",
        )
    )
