"""Validate resource names and the mappings between the source and target catalogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from metaferry.functions import names
from metaferry.model import RESOURCE_KEY, SYSTEMS, Scope
from metaferry.operators import quality
from metaferry.operators.mapping import get_mapped_resources
from metaferry.operators.resources import get_live_resources
from metaferry.operators.scope import scope_predicate, filter_by_managing_system
from metaferry.operators.skew import lookup_join
from metaferry.runtime import union_all

_PAIR_COLUMNS = [
    "kind",
    "resource_name AS source_resource_name",
    "target_resource_name",
]


def parse_resource_names(
    source_catalog: DataFrame, target_catalog: DataFrame, log: DataFrame
) -> DataFrame:
    """Parse each distinct name in the catalogs or the log and build its source and target forms."""
    input_dfs = (source_catalog, target_catalog, log.select("payload.resource_name"))
    distinct_names = (
        union_all(df.select("resource_name") for df in input_dfs).dropna().distinct()
    )
    is_valid = col("kind").isNotNull()
    segments = names.parse_segments("resource_name")
    return (
        distinct_names.withColumn("kind", names.parse_kind("resource_name"))
        .withColumns(
            {column: when(is_valid, value) for column, value in segments.items()}
        )
        .select(
            "resource_name",
            is_valid.alias("is_valid"),
            "kind",
            *segments,
            names.build_source_name().alias("source_name"),
            names.build_target_name().alias("target_name"),
        )
    )


def target_name_collisions(
    latest_rows: DataFrame, target_catalog: DataFrame
) -> DataFrame:
    """Find resources whose target name collides with another's or with a native target resource."""
    parsed = quality.filter_accepted(quality.parse_names(latest_rows))
    resources = parsed.select("kind", *names.SEGMENT_COLUMNS).distinct()
    resources = resources.withColumn("wanted_name", names.build_target_name())
    name_counts = resources.groupBy("wanted_name").agg(count("*").alias("claimants"))
    native_targets = target_catalog.where("transfer_status IS NULL").selectExpr(
        "resource_name AS wanted_name", "true AS taken_natively"
    )
    collisions = name_counts.join(native_targets, "wanted_name", "left").where(
        "claimants > 1 OR taken_natively"
    )
    target_copies = target_catalog.where("transfer_status IS NOT NULL").selectExpr(
        "resource_name AS fallback_name", "true AS fallback_exists"
    )
    return (
        lookup_join(resources, collisions, "wanted_name", "inner")
        .withColumn("fallback_name", names.build_fallback_name("wanted_name"))
        .join(target_copies, "fallback_name", "left")
        .select(
            "kind",
            names.build_source_name().alias("resource_name"),
            "wanted_name",
            "claimants",
            "taken_natively",
            "fallback_name",
            "fallback_exists",
        )
        .fillna(False)
    )


def resources_in_scopes(
    latest_rows: DataFrame,
    mappings: DataFrame,
    latest_projects: DataFrame,
    scopes: Sequence[str],
) -> DataFrame:
    """Select the mapped resources in each of the given scopes, in a single pass over the tables."""
    scope_labels = [
        when(scope_predicate(Scope.parse(scope)), scope) for scope in scopes
    ]
    matching_scopes = explode(array_compact(array(*scope_labels))).alias("scope")
    project_scopes = latest_projects.select("project_id", matching_scopes).distinct()
    scoped_rows = lookup_join(
        filter_by_managing_system(latest_rows, SYSTEMS),
        project_scopes,
        "project_id",
        "inner",
    )
    return (
        scoped_rows.select("scope", *RESOURCE_KEY, "managing_system")
        .distinct()
        .join(mappings.distinct(), RESOURCE_KEY)
        .select("scope", *RESOURCE_KEY, "target_resource_name", "managing_system")
    )


def mapping_conflicts(mappings: DataFrame, target_catalog: DataFrame) -> DataFrame:
    """Find mappings that aren't one-to-one or whose target is missing, which can misroute tasks."""
    pairs = mappings.groupBy(*mappings.columns).agg(count("*").alias("copies"))
    pairs_with_counts = pairs
    for name_col, count_col in (
        ("resource_name", "targets_of_source"),
        ("target_resource_name", "sources_of_target"),
    ):
        match_counts = pairs.groupBy("kind", name_col).agg(
            count("copies").alias(count_col)
        )
        pairs_with_counts = lookup_join(
            pairs_with_counts,
            match_counts.where(f"{count_col} > 1"),
            ["kind", name_col],
        )
    existing_targets = target_catalog.selectExpr(
        "resource_name AS target_resource_name", "true AS target_exists"
    )
    return (
        lookup_join(pairs_with_counts, existing_targets, "target_resource_name")
        .fillna(
            {"targets_of_source": 1, "sources_of_target": 1, "target_exists": False}
        )
        .where("targets_of_source > 1 OR sources_of_target > 1 OR NOT target_exists")
        .selectExpr(
            *_PAIR_COLUMNS,
            "targets_of_source",
            "sources_of_target",
            "target_exists",
            "copies",
        )
    )


def reconcile_catalogs(
    source_catalog: DataFrame, target_catalog: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Reconcile resource existence and transfer status between the catalogs using the mappings."""
    live_resources = get_live_resources(source_catalog, "is_transferred")
    target_copies = target_catalog.where("transfer_status IS NOT NULL").selectExpr(
        "resource_name AS target_resource_name",
        "transfer_status = 'TRANSFERRED' AS taken_over",
    )
    verdict = """CASE
        WHEN taken_over IS NULL THEN 'target_missing'
        WHEN is_transferred IS NULL THEN if(taken_over, 'cleaned_up', 'source_missing')
        WHEN is_transferred != taken_over THEN 'state_mismatch'
        ELSE 'consistent'
    END AS verdict"""
    pairs = lookup_join(
        lookup_join(mappings.distinct(), target_copies, "target_resource_name"),
        live_resources,
        RESOURCE_KEY,
    )
    unmapped_sources = live_resources.join(
        get_mapped_resources(mappings), RESOURCE_KEY, "left_anti"
    )
    mapped_targets = mappings.select("target_resource_name").distinct()
    unmapped_targets = target_copies.join(
        mapped_targets, "target_resource_name", "left_anti"
    )
    return (
        pairs.selectExpr(*_PAIR_COLUMNS, verdict)
        .unionByName(
            unmapped_sources.selectExpr(*_PAIR_COLUMNS[:2], "'unmapped' AS verdict"),
            allowMissingColumns=True,
        )
        .unionByName(
            unmapped_targets.selectExpr(
                "target_resource_name", "'unclaimed_target' AS verdict"
            ),
            allowMissingColumns=True,
        )
    )
