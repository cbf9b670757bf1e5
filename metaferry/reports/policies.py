"""Analyse the access policies of both catalogs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, expr, lit, right, sha2

from metaferry.functions import policies as policy
from metaferry.functions.basics import ascii_lower, first_match
from metaferry.model import SOURCE, TARGET
from metaferry.operators.policies import (
    POLICY_KEY,
    bindings_only_in,
    explode_grants,
    get_live_policies,
    join_live_policies,
)
from metaferry.operators.resources import get_catalog_rows, get_live_resources
from metaferry.operators.similarity import find_similar_sets

COMPANY_DOMAIN = "corp.example"


def member_access_summary(policies: DataFrame) -> DataFrame:
    """Summarize grants per member and system across all collected policy versions."""
    return (
        explode_grants(policies, POLICY_KEY)
        .groupBy("policy_system", "member")
        .agg(
            expr("substring_index(member, ':', 1) AS member_type"),
            expr("count(DISTINCT resource_name) AS resource_count"),
            expr("count(DISTINCT role_name) AS role_count"),
            expr("count(DISTINCT resource_name, role_name) AS grant_count"),
            expr(
                "count(DISTINCT resource_name) FILTER (WHERE endswith(role_name, 'Owner'))"
            ).alias("owned_count"),
        )
    )


def policy_member_diff(
    mappings: DataFrame, source_catalog: DataFrame, target_catalog: DataFrame
) -> DataFrame:
    """List members that lose or gain direct access to each resource under the target policy.

    Members are compared, not roles, because the two systems name their roles differently.
    """
    pair_key = ["kind", "source_resource_name", "target_resource_name"]
    lost = bindings_only_in("source", "target")
    gained = bindings_only_in("target", "source")
    changes = explode(create_map(lit("lost"), lost, lit("gained"), gained))
    binding_diffs = (
        join_live_policies(mappings, source_catalog, target_catalog)
        .withColumnRenamed("resource_name", "source_resource_name")
        .select(*pair_key, changes.alias("change_type", "bindings"))
    )
    return (
        explode_grants(binding_diffs, [*pair_key, "change_type"]).groupBy(
            *pair_key, "member", "change_type"
        )
        # collect_set is bounded: a group is one member's roles from a single policy row.
        .agg(expr("array_join(sort_array(collect_set(role_name)), ',') AS role_names"))
    )


def open_access_grants(
    source_catalog: DataFrame,
    target_catalog: DataFrame,
    company_domain: str = COMPANY_DOMAIN,
) -> DataFrame:
    """List live grants to the public, deleted accounts, entire domains and external members."""
    member = col("member")
    domain_suffix = f"@{company_domain}"
    is_internal = ascii_lower(right(member, lit(len(domain_suffix)))) == ascii_lower(
        lit(domain_suffix)
    )
    exposure = first_match(
        {
            "public": member.isin(*policy.PUBLIC_MEMBERS),
            "deleted": member.startswith("deleted:"),
            "domain": member.startswith("domain:"),
            "external": (member.startswith("user:") | member.startswith("group:"))
            & ~is_internal,
        }
    )
    live_policies = get_live_policies(get_catalog_rows(source_catalog), target_catalog)
    grants = explode_grants(live_policies, ["policy_system", "resource_name"])
    return (
        grants.withColumn("exposure", exposure).where("exposure IS NOT NULL").distinct()
    )


def policy_profiles(source_catalog: DataFrame) -> DataFrame:
    """Group live resources with identical grants so that each policy is reviewed only once."""
    return (
        get_live_resources(source_catalog, "is_transferred", "bindings")
        .withColumns(
            {"grants": policy.format_policy(), "members": policy.extract_members()}
        )
        .groupBy("kind", "grants")
        .agg(
            expr("count(*) AS resource_count"),
            expr("count_if(NOT is_transferred) AS pending_count"),
            # One member list per policy string, unless a delimiter in a name makes it ambiguous.
            expr(
                "bigint(size(array_distinct(flatten(collect_set(members))))) AS member_count"
            ),
            expr("min(resource_name) AS example_resource"),
        )
    )


def policy_collection_gaps(
    mappings: DataFrame,
    policies: DataFrame,
    source_catalog: DataFrame,
    target_catalog: DataFrame,
) -> DataFrame:
    """Classify each mapped, live name's stored policy as missing, outdated, ambiguous or current.

    Stored and live policies are unioned and grouped by a hash of the policy string, so only hashes
    are shuffled and no join has to process every stored version of a name.
    """
    stored_policies = policies.withColumn("is_live", lit(False))
    live_policies = get_live_policies(source_catalog, target_catalog).withColumn(
        "is_live", lit(True)
    )
    mapped_names = mappings.selectExpr(
        f"stack(2, resource_name, '{SOURCE}', target_resource_name, '{TARGET}')"
        " AS (resource_name, policy_system)"
    )
    verdict = """CASE
        WHEN stored_rows = 0 THEN 'never_collected'
        WHEN NOT holds_live_version THEN 'outdated'
        WHEN stored_versions > 1 THEN 'ambiguous'
        ELSE 'current'
    END AS verdict"""
    return (
        stored_policies.unionByName(live_policies)
        .groupBy(*POLICY_KEY, sha2(policy.format_policy(), 256))
        .agg(
            expr("count_if(NOT is_live) AS copies"), expr("bool_or(is_live) AS is_live")
        )
        .groupBy(*POLICY_KEY)
        .agg(
            expr("sum(copies) AS stored_rows"),
            expr("count_if(copies > 0) AS stored_versions"),
            expr("bool_or(is_live AND copies > 0) AS holds_live_version"),
            expr("bool_or(is_live) AS in_catalog"),
        )
        .where("in_catalog")
        .join(mapped_names.distinct(), POLICY_KEY)
        .selectExpr(
            "policy_system", "resource_name", "stored_rows", "stored_versions", verdict
        )
    )


def similar_policies(source_catalog: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find all pairs of policies with similar member sets, as candidates for merging.

    Resources with identical members are represented by the lexicographically smallest name.
    """
    member_sets = (
        get_catalog_rows(source_catalog)
        .groupBy(policy.extract_members().alias("members"))
        .agg(F.min("resource_name").alias("name"))
    )
    pairs = find_similar_sets(member_sets, threshold)
    return pairs.withColumnsRenamed({"name_a": "resource_a", "name_b": "resource_b"})
