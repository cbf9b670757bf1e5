"""Deduplicate and aggregate snapshot and catalog rows into one state per resource."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, substring_index, when

from metaferry.functions import names
from metaferry.functions.basics import ColumnOrName, is_true, map_values
from metaferry.model import KINDS, RESOURCE_KEY, SOURCE, TAG_TEMPLATE, TARGET
from metaferry.operators.skew import KEY_HASH, repartition_for_write, hash_prefixed_keys

# Compares a row's project, location and id to those in its name: less (-1), equal (0), greater (1).
_SEGMENT_SORT_KEY = "_against_name"


def aggregate_resource_states(
    resource_rows: DataFrame, per_date: bool = False
) -> DataFrame:
    """Aggregate to one row per resource, or per resource and date if ``per_date`` is set.

    Transfer and publishing are irreversible, so when rows conflict, a resource is considered
    transferred or public if any row marks it as such. ``visibility`` is null if no row sets it.
    """
    group_key = (
        hash_prefixed_keys(*RESOURCE_KEY, "created_at") if per_date else RESOURCE_KEY
    )
    return (
        resource_rows.groupBy(*group_key)
        .agg(
            expr("min(project_id) AS project_id"),
            expr(f"bool_or(managing_system = '{TARGET}') AS is_transferred"),
            expr(f"bool_or(managing_system = '{SOURCE}') AS is_source_managed"),
            expr("bool_or(is_publicly_readable) AS visibility"),
        )
        .selectExpr(
            "*",
            f"if(kind = '{TAG_TEMPLATE.name}', visibility IS TRUE, NULL) AS is_public",
        )
        .drop(KEY_HASH)
    )


def filter_as_of(snapshot_rows: DataFrame, run_date: date) -> DataFrame:
    """Return snapshot rows up to and including ``run_date``, dropping future-dated rows."""
    return snapshot_rows.where(col("created_at") <= run_date)


def get_first_transfer_dates(resource_rows: DataFrame, run_date: date) -> DataFrame:
    """Return the earliest snapshot date on which each ``resource_name`` appears as transferred."""
    transferred = filter_as_of(resource_rows, run_date).where(
        col("managing_system") == TARGET
    )
    return transferred.groupBy("resource_name").agg(
        F.min("created_at").alias("transferred_on")
    )


def get_catalog_rows(source_catalog: DataFrame) -> DataFrame:
    """Return the source catalog's entry groups and tag templates, treating null flags as false.

    Duplicates caused by pagination are kept; see ``get_live_resources``.
    """
    kind_by_type = {kind.search_result_type: kind.name for kind in KINDS}
    return source_catalog.where(col("search_result_type").isin(*kind_by_type)).select(
        map_values("search_result_type", kind_by_type).alias("kind"),
        "resource_name",
        is_true("transferred").alias("is_transferred"),
        is_true("is_publicly_readable").alias("is_public"),
        "bindings",
    )


def get_live_resources(source_catalog: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per source resource, with ``columns`` selected from ``get_catalog_rows``."""
    return get_catalog_rows(source_catalog).select(*RESOURCE_KEY, *columns).distinct()


def deduplicate_snapshots(
    resource_rows: DataFrame, arranged: bool = False
) -> DataFrame:
    """Keep one complete row per resource and date, with the input row count in ``rows_merged``.

    Rows are ranked by migration progress: first by system (transferred, source-managed, other),
    then by visibility (public, private, unknown). The remaining columns break ties.

    If ``arranged`` is set, the output is repartitioned and sorted for a date-partitioned write.
    """
    top_row_expr = f"""min(struct(
        CASE managing_system WHEN '{TARGET}' THEN 0 WHEN '{SOURCE}' THEN 1 ELSE 2 END AS by_system,
        CASE is_publicly_readable WHEN true THEN 0 WHEN false THEN 1 ELSE 2 END AS by_visibility,
        managing_system, {_SEGMENT_SORT_KEY}, project_id, location, resource_id, is_publicly_readable
    )) AS survivor"""
    # Rows from the same project share many values and compress much better when adjacent.
    # Both sorts cluster by project: this one for the shuffles, the next for the output files.
    project_hash, _ = hash_prefixed_keys("project_path")
    deduplicated = (
        _strip_redundant_segments(resource_rows)
        .withColumn("project_path", substring_index("resource_name", "/", 2))
        .groupBy(project_hash, *RESOURCE_KEY, "created_at")
        .agg(expr(top_row_expr), count("*").alias("rows_merged"))
        .select(*RESOURCE_KEY, "created_at", "survivor.*", "rows_merged")
        .drop("by_system", "by_visibility")
    )
    if arranged:
        partitioned = repartition_for_write(deduplicated, "created_at")
        deduplicated = partitioned.sortWithinPartitions("created_at", "resource_name")
    return _restore_segments(deduplicated).select(
        *RESOURCE_KEY,
        "created_at",
        *names.SEGMENT_COLUMNS,
        "managing_system",
        "is_publicly_readable",
        "rows_merged",
    )


def _strip_redundant_segments(resource_rows: DataFrame) -> DataFrame:
    """Null out project, location and id when they match the resource name, as in discovery output.

    Sorting by ``_SEGMENT_SORT_KEY`` and then these columns preserves the row order for each name.
    """
    stored_segments = struct(*names.SEGMENT_COLUMNS)
    parsed_segments = struct(*names.parse_segments("resource_name").values())
    sort_key = (
        when(stored_segments == parsed_segments, 0)
        .when(stored_segments < parsed_segments, -1)
        .otherwise(1)
    )
    is_mismatch = col(_SEGMENT_SORT_KEY) != 0
    return resource_rows.withColumn(_SEGMENT_SORT_KEY, sort_key).withColumns(
        {column: when(is_mismatch, col(column)) for column in names.SEGMENT_COLUMNS}
    )


def _restore_segments(df: DataFrame) -> DataFrame:
    """Restore the segments that ``_strip_redundant_segments`` set to null."""
    parsed_segments = names.parse_segments("resource_name")
    is_mismatch = col(_SEGMENT_SORT_KEY) != 0
    return df.withColumns(
        {
            column: when(is_mismatch, col(column)).otherwise(parsed_segments[column])
            for column in parsed_segments
        }
    ).drop(_SEGMENT_SORT_KEY)
