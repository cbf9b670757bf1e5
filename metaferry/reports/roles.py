"""Infer source-to-target role translations and list the lost grants to restore."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

from metaferry.functions.basics import first_match
from metaferry.functions.policies import PUBLIC_MEMBERS
from metaferry.model import RESOURCE_KEY
from metaferry.operators.policies import (
    bindings_only_in,
    explode_grants,
    join_live_policies,
)
from metaferry.operators.skew import lookup_join

_PAIR_KEY = [*RESOURCE_KEY, "target_resource_name"]
_TARGET_KEY = ["kind", "target_resource_name"]


def role_translation(
    mappings: DataFrame, source_catalog: DataFrame, target_catalog: DataFrame
) -> DataFrame:
    """Map each source role to the role its members most often have on the target resource.

    ``support`` counts the grants that match this translation and ``agreement`` is their share of
    all translations observed for the role. Low agreement means the role has no single equivalent.
    """
    policy_pairs = join_live_policies(mappings, source_catalog, target_catalog)
    source_grants = explode_grants(
        policy_pairs, _PAIR_KEY, "source_bindings"
    ).distinct()
    target_grants = explode_grants(
        policy_pairs, _PAIR_KEY, "target_bindings"
    ).distinct()
    matched_grants = lookup_join(
        source_grants.withColumnRenamed("role_name", "source_role"),
        target_grants.withColumnRenamed("role_name", "target_role"),
        [*_PAIR_KEY, "member"],
        "inner",
    )
    return (
        matched_grants.groupBy("kind", "source_role", "target_role")
        .count()
        .groupBy("kind", "source_role")
        .agg(
            expr("min(struct(-count, target_role)).target_role AS target_role"),
            expr("max(count) AS support"),
            expr("max(count) / sum(count) AS agreement"),
        )
    )


def grants_to_restore(
    mappings: DataFrame, source_catalog: DataFrame, target_catalog: DataFrame
) -> DataFrame:
    """List the grants to add to the target catalog so that no member loses direct access.

    Deleted accounts are excluded, as are resources created natively in the target catalog that
    happen to have a mapped name. A grant is safe to add if its ``hold_reason`` is null. Otherwise
    it needs manual review: the mapping isn't one-to-one (``ambiguous_mapping``), the grant would
    make the target public (``public_access``), or the role has no known target equivalent
    (``unknown_role``).
    """
    target_copies = target_catalog.where("transfer_status IS NOT NULL")
    policy_pairs = join_live_policies(mappings, source_catalog, target_copies)
    lost_bindings = policy_pairs.withColumn(
        "bindings", bindings_only_in("source", "target")
    )
    lost_grants = (
        explode_grants(lost_bindings, _TARGET_KEY)
        .where("NOT startswith(member, 'deleted:')")
        .withColumnRenamed("role_name", "source_role")
        .distinct()
    )
    role_lookup = role_translation(mappings, source_catalog, target_catalog)
    hold_reason = first_match(
        {
            "ambiguous_mapping": isnotnull("is_ambiguous"),
            "public_access": col("member").isin(*PUBLIC_MEMBERS),
            "unknown_role": isnull("target_role"),
        }
    )
    translated_grants = lookup_join(lost_grants, role_lookup, ["kind", "source_role"])
    return lookup_join(
        translated_grants, _find_ambiguous_targets(mappings), _TARGET_KEY
    ).select(
        *_TARGET_KEY,
        "member",
        "source_role",
        "target_role",
        hold_reason.alias("hold_reason")
    )


def _find_ambiguous_targets(mappings: DataFrame) -> DataFrame:
    """Return the target names involved in many-to-one or one-to-many mappings."""
    pairs = mappings.distinct()
    shared_targets = pairs.groupBy(*_TARGET_KEY).count().where("count > 1")
    one_to_many_sources = pairs.groupBy(*RESOURCE_KEY).count().where("count > 1")
    one_to_many_pairs = lookup_join(
        pairs, one_to_many_sources, RESOURCE_KEY, "left_semi"
    )
    ambiguous_targets = shared_targets.select(*_TARGET_KEY).union(
        one_to_many_pairs.select(*_TARGET_KEY)
    )
    return ambiguous_targets.distinct().withColumn("is_ambiguous", lit(True))
