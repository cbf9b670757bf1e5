"""Discover projects in the service inventory and resources in the source catalog."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    nullif,
    regexp_extract,
    when,
)

from metaferry.functions import names
from metaferry.functions.basics import map_values
from metaferry.model import KINDS, SOURCE_SERVICE, TAG_TEMPLATE, TARGET_SERVICE
from metaferry.operators import quality
from metaferry.operators.resources import get_catalog_rows
from metaferry.operators.skew import lookup_join

_PROJECT_ID = r"projects/([^/]+)\z"
_PROJECT_NUMBER = r"projects/([0-9]{1,18})\z"

# The catalog scan columns that searches match on.
CRITERIA = ["kind", "project_id", "managing_system", "is_publicly_readable"]


def read_service_records(service_records_df: DataFrame) -> DataFrame:
    """Filter to the two catalog services and parse each record's project id and number.

    Records whose paths don't identify a project are rejected.
    """
    catalog_records_df = service_records_df.where(
        col("display_name").isin(SOURCE_SERVICE, TARGET_SERVICE)
    )
    project_id = regexp_extract("parent_full_resource_name", _PROJECT_ID, 1)
    project_number = regexp_extract("project_path", _PROJECT_NUMBER, 1)
    parsed_df = catalog_records_df.withColumns(
        {
            "project_id": nullif(project_id, lit("")),
            "project_number": project_number.try_cast("bigint"),
        }
    )
    reject_conditions = {
        "bad_project_id": isnull("project_id"),
        "bad_project_number": isnull("project_number"),
    }
    return quality.validate_rows(parsed_df, reject_conditions)


def merge_projects(records_df: DataFrame) -> DataFrame:
    """Aggregate accepted service records into one row per project, flagging its enabled APIs."""
    return records_df.groupBy("project_id").agg(
        F.min("project_number").alias("project_number"),
        bool_or(col("display_name") == SOURCE_SERVICE).alias("source_api_enabled"),
        bool_or(col("display_name") == TARGET_SERVICE).alias("target_api_enabled"),
    )


def get_project_ids_to_scan(projects_df: DataFrame) -> DataFrame:
    """Return the distinct ids in a project snapshot, regardless of which catalogs are enabled."""
    return projects_df.select("project_id").distinct()


def build_search_matrix(projects_df: DataFrame, created_at: date) -> DataFrame:
    """Build the six searches per project that together match each of its resources exactly once."""
    search_structs = [
        f"struct('{kind.slug}' AS resource_type, {transferred} AS is_transferred,"
        f" boolean({public}) AS is_public)"
        for kind in KINDS
        for transferred in ("true", "false")
        for public in (("true", "false") if kind.has_visibility else ("NULL",))
    ]
    return get_project_ids_to_scan(projects_df).selectExpr(
        "project_id AS scope",
        f"inline(array({', '.join(search_structs)}))",
        "string(NULL) AS next_page_token",
        f"DATE '{created_at}' AS created_at",
    )


def scan_catalog(source_catalog: DataFrame) -> DataFrame:
    """Return the source catalog's resources as undated snapshot rows, including duplicates.

    Trailing path segments are stripped from names. Rows whose name doesn't match their resource
    type are rejected.
    """
    is_template = col("kind") == TAG_TEMPLATE.name
    return quality.parse_names(get_catalog_rows(source_catalog)).select(
        "kind",
        coalesce(names.build_source_name(), "resource_name").alias("resource_name"),
        *names.SEGMENT_COLUMNS,
        names.managing_system("is_transferred").alias("managing_system"),
        when(is_template, col("is_public")).alias("is_publicly_readable"),
        quality.REJECT_REASON,
    )


def filter_resources_by_project(
    scan_df: DataFrame, projects_df: DataFrame
) -> DataFrame:
    """Return the distinct accepted rows of a catalog scan that belong to the given projects."""
    project_ids_df = get_project_ids_to_scan(projects_df)
    # Spark would push a semi join below the parsing step and parse each name several times.
    return lookup_join(
        quality.filter_accepted(scan_df), project_ids_df, "project_id", "inner"
    ).distinct()


def searchable(source_catalog: DataFrame) -> DataFrame:
    """Scan the catalog and return the accepted rows, which searches can match."""
    return quality.filter_accepted(scan_catalog(source_catalog))


def run_searches(searches_df: DataFrame, resources_df: DataFrame) -> DataFrame:
    """Return the distinct hits among ``searchable`` resources, with each search's ``created_at``.

    A search specifies a ``resource_type``, a project (``scope``), ``is_transferred`` and, for
    templates, ``is_public``. All searches run as a single equi-join with the catalog.
    """
    criteria_df = (
        with_search_criteria(searches_df).select(*CRITERIA, "created_at").distinct()
    )
    return lookup_join(resources_df, criteria_df, CRITERIA, "inner").distinct()


def count_hits(searches_df: DataFrame, source_catalog: DataFrame) -> DataFrame:
    """Add ``hit_count``, the number of distinct catalog rows that each search matches."""
    dedup_columns = (
        "resource_name",
        "search_result_type",
        "transferred",
        "is_publicly_readable",
    )
    resources_df = searchable(source_catalog.dropDuplicates(list(dedup_columns)))
    hit_counts_df = resources_df.groupBy(*CRITERIA).agg(count("*").alias("hit_count"))
    joined_df = lookup_join(with_search_criteria(searches_df), hit_counts_df, CRITERIA)
    return joined_df.selectExpr(
        *searches_df.columns, "coalesce(hit_count, 0) AS hit_count"
    )


def with_search_criteria(searches_df: DataFrame) -> DataFrame:
    """Map each search's parameters to the catalog scan columns used as join keys."""
    is_template = col("resource_type") == TAG_TEMPLATE.slug
    return searches_df.withColumns(
        {
            "kind": map_values(
                "resource_type", {kind.slug: kind.name for kind in KINDS}
            ),
            "project_id": col("scope"),
            "managing_system": names.managing_system("is_transferred"),
            "is_publicly_readable": when(is_template, col("is_public")),
        }
    )
