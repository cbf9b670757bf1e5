"""Queries about access policies and the principals affected by a transfer or clean-up."""

from pyspark.sql import DataFrame, SparkSession

from metaferry.queries.presets import ORGANIZATION, RUN_DATE, open_inputs
from metaferry.reports import impact, policies, roles


def member_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each member's grants across all collected policies.

    One row per system and member, with resource, role and grant counts.
    """
    return policies.member_access_summary(open_inputs(spark, data_dir).policies)


def policy_member_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members that lose or gain direct access under the target catalog's policies.

    One row per name mapping and member present on only one side, with its roles on that side.
    """
    inputs = open_inputs(spark, data_dir)
    return policies.policy_member_diff(
        inputs.mappings, inputs.source_catalog, inputs.target_catalog
    )


def open_access_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List live grants to members other than existing internal accounts.

    One row per grant to the public, an entire domain, an external account or a deleted account.
    """
    inputs = open_inputs(spark, data_dir)
    return policies.open_access_grants(inputs.source_catalog, inputs.target_catalog)


def policy_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group live resources by policy, so that each policy only needs one review.

    One row per kind and distinct policy, with a resource count and an example resource.
    """
    return policies.policy_profiles(open_inputs(spark, data_dir).source_catalog)


def policy_collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the policy comparison is reliable for each mapped name.

    One row per system and name, with the status of its stored policy: never collected, outdated,
    ambiguous or current.
    """
    inputs = open_inputs(spark, data_dir)
    return policies.policy_collection_gaps(
        inputs.mappings, inputs.policies, inputs.source_catalog, inputs.target_catalog
    )


def similar_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies with near-duplicate member sets, as candidates for merging.

    One row per pair of distinct member sets whose Jaccard similarity is at least 0.8.
    """
    return policies.similar_policies(open_inputs(spark, data_dir).source_catalog)


def principals_losing_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the principals that would lose access to a resource they use if it were transferred.

    One row per name mapping and principal, with its successful calls and writes on the resource.
    """
    inputs = open_inputs(spark, data_dir)
    return impact.principals_losing_access(
        inputs.log, inputs.mappings, inputs.source_catalog, inputs.target_catalog
    )


def unused_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct grants that were unused during the logged period and can be revoked.

    One row per resource, role and member, with the member's last call to any resource.
    """
    inputs = open_inputs(spark, data_dir)
    return impact.unused_grants(inputs.source_catalog, inputs.log)


def clean_up_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active callers of the resources that an organization-wide clean-up would delete.

    One row per resource and caller in the last seven days, with the target name to use instead.
    """
    inputs = open_inputs(spark, data_dir)
    return impact.clean_up_risk(
        inputs.latest_rows,
        inputs.mappings,
        inputs.latest_projects,
        inputs.calls,
        ORGANIZATION,
        RUN_DATE,
    )


def project_transfer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impact of transferring each project.

    One row per project with pending resources, counting those that are unmapped, are in use, or
    would lose members.
    """
    inputs = open_inputs(spark, data_dir)
    return impact.project_transfer_impact(
        inputs.latest_rows,
        inputs.mappings,
        inputs.source_catalog,
        inputs.target_catalog,
        inputs.calls,
    )


def broken_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clients that a transfer appears to have broken.

    One row per transferred resource and principal whose failure rate increased after the transfer.
    """
    inputs = open_inputs(spark, data_dir)
    return impact.broken_callers(inputs.resource_rows, inputs.calls, RUN_DATE)


def role_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the source-to-target role mapping from the copied policies.

    One row per kind and source role, with its most frequent target role and the match confidence.
    """
    inputs = open_inputs(spark, data_dir)
    return roles.role_translation(
        inputs.mappings, inputs.source_catalog, inputs.target_catalog
    )


def grants_to_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grants to add to the target catalog so that no member loses direct access.

    One row per target resource, missing member and source role, with the replacement role and,
    if manual review is needed, the reason.
    """
    inputs = open_inputs(spark, data_dir)
    return roles.grants_to_restore(
        inputs.mappings, inputs.source_catalog, inputs.target_catalog
    )
