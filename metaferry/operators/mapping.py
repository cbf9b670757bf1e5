"""Map source resources to their resource names in the target catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_and, col, explode, expr, lit

from metaferry.functions import names
from metaferry.model import RESOURCE_KEY, TAG_TEMPLATE, Kind
from metaferry.operators.skew import skew_left_join, filter_by_keys, lookup_join


def with_target_names(resource_rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Left join resource rows to their mappings, leaving the target null for unmapped rows."""
    return skew_left_join(resource_rows, mappings, RESOURCE_KEY)


def get_mapped_resources(mappings: DataFrame) -> DataFrame:
    """Return the distinct resources that have a mapping."""
    return mappings.select(*RESOURCE_KEY).distinct()


def with_is_mapped(resources: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add ``is_mapped`` to a DataFrame with one row per resource."""
    mapped = get_mapped_resources(mappings).withColumn("is_mapped", lit(True))
    return resources.join(mapped, RESOURCE_KEY, "left").fillna({"is_mapped": False})


def filter_pending_mappings(latest_rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return unmapped rows, excluding private templates because they are never copied."""
    eligible = latest_rows.where(
        f"kind != '{TAG_TEMPLATE.name}' OR is_publicly_readable"
    )
    return lookup_join(
        eligible, get_mapped_resources(mappings), RESOURCE_KEY, "left_anti"
    )


def filter_candidate_targets(
    target_catalog: DataFrame, resources: DataFrame
) -> DataFrame:
    """Filter the target catalog to the candidate names of a small set of resources.

    Without this prefilter, the outer joins in ``resolve_names`` would shuffle the entire catalog.
    """
    preferred_name = names.build_target_name()
    candidates = explode(
        array(preferred_name, names.build_fallback_name(preferred_name))
    ).alias("resource_name")
    return filter_by_keys(target_catalog, resources.select(candidates))


def resolve_names(resources: DataFrame, target_catalog: DataFrame) -> DataFrame:
    """Set ``resource_name`` and ``target_resource_name`` from a row's kind and segments.

    The target is looked up by its preferred name first, then by its fallback name. Only objects
    with a transfer status count as copies; any other match is a name collision. The target is
    null if neither name matches a copy.
    """
    copies = target_catalog.where("transfer_status IS NOT NULL")
    df = resources.withColumns(
        {
            "resource_name": names.build_source_name(),
            "wanted": names.build_target_name(),
        }
    ).withColumn("fallback", names.build_fallback_name("wanted"))
    for candidate in ("wanted", "fallback"):
        lookup = copies.selectExpr(
            f"resource_name AS {candidate}", f"true AS has_{candidate}"
        )
        df = lookup_join(df, lookup, candidate)
    target_name = expr(
        "CASE WHEN has_wanted THEN wanted WHEN has_fallback THEN fallback END"
    )
    return df.withColumn("target_resource_name", target_name).drop(
        "wanted", "has_wanted", "fallback", "has_fallback"
    )


def merge_pairs(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate mappings, setting ``is_new`` for pairs found only in ``incoming``."""
    pair_key = [*RESOURCE_KEY, "target_resource_name"]
    combined = existing.selectExpr(*pair_key, "false AS is_new").union(
        incoming.selectExpr(*pair_key, "true")
    )
    return combined.groupBy(*pair_key).agg(bool_and("is_new").alias("is_new"))


def to_pairs(mapping_rows: DataFrame, kind: Kind) -> DataFrame:
    """Return the mappings for ``kind`` in the schema of its mapping table."""
    return mapping_rows.where(col("kind") == kind.name).selectExpr(
        "resource_name AS source_resource_name", "target_resource_name"
    )
