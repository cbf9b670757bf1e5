"""Select the resources that each scoped step processes.

A plan and the job that executes it share these functions, so the reviewed plan matches what is
run. Every result has a ``kind``, name segments and a ``reject_reason``.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from metaferry.functions import names
from metaferry.model import SOURCE, SYSTEMS, TAG_TEMPLATE, TARGET, Scope
from metaferry.operators.pacing import routing_location
from metaferry.operators.quality import parse_names
from metaferry.operators.scope import (
    mapped_resources_in_scope,
    private_templates_in_scope,
)
from metaferry.runtime import run_in_parallel
from metaferry.sources.inputs import Inputs


def build_policy_requests(
    inputs: Inputs, scope: Scope, systems: Sequence[str] = SYSTEMS
) -> DataFrame:
    """Build policy requests, using each resource's name in its managing system."""
    items = parse_names(
        _get_mapped_in_scope(inputs, scope, systems), names.get_name_for_system()
    )
    items = items.withColumnRenamed("managing_system", "policy_system")
    return items.withColumn("routing_location", routing_location())


def to_publish(inputs: Inputs, scope: Scope) -> DataFrame:
    """Select private templates, which the target catalog copies only once they are public."""
    templates, projects = _read_latest_snapshots(replace(inputs, kinds=[TAG_TEMPLATE]))
    private_templates = private_templates_in_scope(
        templates, projects, scope, inputs.include_orphans
    )
    return parse_names(private_templates)


def to_transfer(inputs: Inputs, scope: Scope) -> DataFrame:
    """Select mapped resources that are still managed by the source catalog."""
    return parse_names(_get_mapped_in_scope(inputs, scope, [SOURCE]))


def to_clean_up(inputs: Inputs, scope: Scope) -> DataFrame:
    """Select transferred resources to delete, identified by their source names."""
    return parse_names(_get_mapped_in_scope(inputs, scope, [TARGET]))


def _get_mapped_in_scope(
    inputs: Inputs, scope: Scope, systems: Sequence[str]
) -> DataFrame:
    resources, projects = _read_latest_snapshots(inputs)
    return mapped_resources_in_scope(
        resources, inputs.mappings, projects, scope, systems, inputs.include_orphans
    )


def _read_latest_snapshots(inputs: Inputs) -> list[DataFrame]:
    """Read the latest resource and project snapshots, looking up their dates in parallel."""
    spark = inputs.workspace.spark
    return run_in_parallel(
        spark, lambda: inputs.latest_rows, lambda: inputs.latest_projects
    )
