"""Fetch, compare and repair access policies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    regexp_replace,
    when,
)

from metaferry.functions import names, policies
from metaferry.model import GLOBAL_LOCATION, RESOURCE_KEY, SOURCE, TARGET
from metaferry.operators.resources import get_live_resources
from metaferry.operators.skew import (
    KEY_HASH,
    lookup_distinct_keys,
    hash_prefixed_keys,
    filter_by_keys,
    lookup_join,
    join_with_counts,
    explode_repeats,
)
from metaferry.runtime import materialize

POLICY_KEY = ["resource_name", "policy_system"]

_TEMPLATE_NAME = r"^projects/([^/]+)/locations/[^/]+/tagTemplates/([^/]+)\z"
_ASPECT_TYPES = r"^(projects/[^/]+/locations/[^/]+)/aspectTypes/"
_ASPECT_TYPE_REPLACEMENT = f"projects/$1/locations/{GLOBAL_LOCATION}/aspectTypes/$2"


def explode_grants(
    df: DataFrame, keep_columns: Sequence[str], bindings: str = "bindings"
) -> DataFrame:
    """Return ``keep_columns`` with one row per ``role_name`` and ``member``, keeping duplicates."""
    return (
        df.selectExpr(*keep_columns, f"inline({bindings}) AS (role_name, members)")
        .selectExpr(*keep_columns, "role_name", "explode(members) AS member")
        .where("role_name IS NOT NULL AND member IS NOT NULL")
    )


def get_live_policies(
    source_catalog: DataFrame, target_catalog: DataFrame
) -> DataFrame:
    """Union the policies of both catalogs in the policy table schema, keeping duplicates."""
    columns = ("resource_name", "'{}' AS policy_system", "bindings")
    source = source_catalog.selectExpr(*(column.format(SOURCE) for column in columns))
    target = target_catalog.selectExpr(*(column.format(TARGET) for column in columns))
    return source.unionByName(target)


def policy_name(system_column: str = "policy_system") -> Column:
    """Build the resource name for the system in ``system_column`` from the kind and segments."""
    return names.get_name_for_system(
        system_column, names.build_source_name(), names.build_target_name()
    )


def fetch_policies(
    requests: DataFrame,
    source_catalog: DataFrame,
    target_catalog: DataFrame,
    legacy_keys: bool = False,
) -> DataFrame:
    """Return the live policy for each distinct request. Missing resources get an empty policy.

    A request has a ``kind``, name segments and a ``policy_system``. With ``legacy_keys``, aspect
    type policies are keyed by tag template names, as in older collections. The policy comparison
    cannot match those keys; see ``repair_keys``.

    The catalogs are filtered to the requested names before any policies are shuffled.
    """
    requested_keys = requests.select(
        policy_name().alias("resource_name"), "policy_system"
    )
    live_policies = filter_by_keys(
        get_live_policies(source_catalog, target_catalog), requested_keys
    )
    fetched = lookup_distinct_keys(requested_keys, live_policies, POLICY_KEY)
    if legacy_keys:
        legacy_name = regexp_replace("resource_name", _ASPECT_TYPES, "$1/tagTemplates/")
        fetched = fetched.withColumn("resource_name", legacy_name)
    return fetched.select(*POLICY_KEY, policies.coalesce_bindings().alias("bindings"))


def compare_policies(
    resource_rows: DataFrame, mappings: DataFrame, stored_policies: DataFrame
) -> DataFrame:
    """Join each resource row to its stored source and target policies.

    A missing policy becomes an empty array. Stored policies have no timestamp, so if a resource
    has multiple versions, every combination is returned.
    """
    source = stored_policies.where(col("policy_system") == SOURCE).selectExpr(
        "resource_name", "bindings AS source_bindings"
    )
    target = stored_policies.where(col("policy_system") == TARGET).selectExpr(
        "resource_name AS policy_name",
        "true AS is_mapped",
        "bindings AS target_bindings",
    )
    # Use the source name as the join key for unmapped rows to avoid null-key skew.
    target_key = {
        "policy_name": coalesce("target_resource_name", "resource_name"),
        "is_mapped": isnotnull("target_resource_name"),
    }
    with_mappings = join_with_counts(
        resource_rows.select(*RESOURCE_KEY), mappings, RESOURCE_KEY
    )
    with_source = materialize(
        join_with_counts(with_mappings, source, ["resource_name"])
    )
    joined = join_with_counts(
        with_source.withColumns(target_key), target, list(target_key)
    )
    return explode_repeats(joined).select(
        col("kind").alias("resource_type"),
        "resource_name",
        "target_resource_name",
        policies.coalesce_bindings("source_bindings").alias("source_bindings"),
        policies.coalesce_bindings("target_bindings").alias("target_bindings"),
    )


def join_live_policies(
    mappings: DataFrame,
    source_catalog: DataFrame,
    target_catalog: DataFrame,
    keep_bindings: bool = True,
) -> DataFrame:
    """Inner join distinct mappings to their live source and target policies.

    Adds ``source_bindings``, ``target_bindings``, the sorted ``source_members`` and
    ``target_members``, and the source catalog's ``is_transferred``. If roles are not needed,
    disable ``keep_bindings`` to extract members before the join and avoid shuffling the bindings.
    """
    suffix = "bindings" if keep_bindings else "members"
    policy = col("bindings") if keep_bindings else policies.extract_members()
    source = get_live_resources(
        source_catalog, "is_transferred", policy.alias(f"source_{suffix}")
    )
    target = target_catalog.select(
        col("resource_name").alias("target_resource_name"),
        policy.alias(f"target_{suffix}"),
    )
    with_target = lookup_join(
        mappings.distinct(), target, "target_resource_name", "inner"
    )
    joined = lookup_join(with_target, source, RESOURCE_KEY, "inner")
    if not keep_bindings:
        return joined
    return joined.withColumns(
        {
            f"{side}_members": policies.extract_members(f"{side}_bindings")
            for side in ("source", "target")
        }
    )


def bindings_only_in(side: str, other_side: str) -> Column:
    """Return one side's bindings from ``join_live_policies``, minus the other side's members."""
    members_expr = f"array_except(binding.members, {other_side}_members) AS members"
    return expr(
        f"transform({side}_bindings, binding -> struct(binding.role, {members_expr}))"
    )


def repair_keys(stored_policies: DataFrame) -> DataFrame:
    """Rekey the policies of transferred templates by aspect type name and deduplicate.

    All distinct versions of a policy are kept because there is no way to identify the latest.
    """
    name = col("resource_name")
    has_legacy_key = (col("policy_system") == TARGET) & name.rlike(_TEMPLATE_NAME)
    new_name = when(
        has_legacy_key, regexp_replace(name, _TEMPLATE_NAME, _ASPECT_TYPE_REPLACEMENT)
    )
    return (
        stored_policies.withColumn("is_misfiled", has_legacy_key)
        .withColumns(
            {
                "resource_name": new_name.otherwise(name),
                "grants": policies.format_policy(),
            }
        )
        .groupBy(*hash_prefixed_keys(*POLICY_KEY), "grants")
        .agg(
            F.min("bindings").alias("bindings"),
            count("*").alias("rows_merged"),
            count_if("is_misfiled").alias("rows_repaired"),
        )
        .drop(KEY_HASH)
    )
