"""Select the projects and resources under an organization, folder or project."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, size, struct

from metaferry.model import RESOURCE_KEY, SYSTEMS, TAG_TEMPLATE, Scope
from metaferry.operators.skew import lookup_join


def scope_predicate(scope: Scope, include_orphans: bool = False) -> Column:
    """Build a predicate that matches project snapshot rows in the scope.

    A project outside any organization has an empty ancestry. It is excluded from every scope,
    including its own project scope, unless ``include_orphans`` is set.
    """
    if scope.type != "PROJECT":
        ancestor = struct(lit(scope.type).alias("type"), lit(scope.number).alias("id"))
        return array_contains("ancestry", ancestor)
    matches_project = col("project_number") == lit(scope.number).try_cast("bigint")
    return (
        matches_project if include_orphans else matches_project & (size("ancestry") > 0)
    )


def projects_in_scope(
    projects: DataFrame, scope: Scope, include_orphans: bool = False
) -> DataFrame:
    """Return the distinct IDs of projects with at least one row in the scope."""
    return (
        projects.where(scope_predicate(scope, include_orphans))
        .select("project_id")
        .distinct()
    )


def filter_by_scope(
    df: DataFrame, projects: DataFrame, scope: Scope, include_orphans: bool = False
) -> DataFrame:
    """Return rows whose ``project_id`` is in the scope. The join key may be heavily skewed."""
    project_ids = projects_in_scope(projects, scope, include_orphans)
    return lookup_join(df, project_ids, "project_id", "left_semi")


def filter_by_managing_system(
    resource_rows: DataFrame, systems: Sequence[str]
) -> DataFrame:
    """Return rows whose managing system is one of ``systems``."""
    if not systems or not set(systems) <= set(SYSTEMS):
        raise ValueError(f"systems must be among {SYSTEMS}, not {systems!r}")
    return resource_rows.where(col("managing_system").isin(*systems))


def mapped_resources_in_scope(
    latest_rows: DataFrame,
    mappings: DataFrame,
    latest_projects: DataFrame,
    scope: Scope,
    systems: Sequence[str] = SYSTEMS,
    include_orphans: bool = False,
) -> DataFrame:
    """Return one row per distinct state and mapped name for each resource in the scope.

    Unmapped resources are excluded because a resource is not processed until its copy is found.
    """
    scoped = filter_by_scope(
        filter_by_managing_system(latest_rows, systems),
        latest_projects,
        scope,
        include_orphans,
    )
    states = scoped.select(
        *RESOURCE_KEY, "managing_system", "is_publicly_readable", "created_at"
    )
    return lookup_join(mappings.distinct(), states.distinct(), RESOURCE_KEY, "inner")


def private_templates_in_scope(
    latest_rows: DataFrame,
    latest_projects: DataFrame,
    scope: Scope,
    include_orphans: bool = False,
) -> DataFrame:
    """Return the distinct templates in the scope that are known to be private, mapped or not."""
    private_templates = latest_rows.where(
        f"kind = '{TAG_TEMPLATE.name}' AND NOT is_publicly_readable"
    )
    scoped = filter_by_scope(private_templates, latest_projects, scope, include_orphans)
    return scoped.select(*RESOURCE_KEY).distinct()


def explode_project_ancestors(projects: DataFrame) -> DataFrame:
    """Return one row per project and ancestor folder or organization, at any depth."""
    return (
        projects.selectExpr(
            "project_id", "inline(ancestry) AS (ancestor_type, ancestor_id)"
        )
        .where("ancestor_type IS NOT NULL AND ancestor_id IS NOT NULL")
        .distinct()
    )
