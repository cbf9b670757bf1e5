"""Plans for each migration step.

Each plan writes one JSON message per work item to ``messages/<task type>``, overwriting its
previous output, and returns the items. Rows that fail validation go to ``rejects/<plan>``.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from metaferry.functions.basics import map_values
from metaferry.functions.names import SEGMENT_COLUMNS
from metaferry.model import KINDS, SYSTEMS, Kind, Scope
from metaferry.operators import discovery, messages
from metaferry.operators.mapping import filter_pending_mappings
from metaferry.operators.quality import filter_accepted, filter_rejected
from metaferry.operators.skew import repartition_for_write
from metaferry.plans import work_items
from metaferry.runtime import run_in_parallel, materialize
from metaferry.sources.inputs import Inputs
from metaferry.sources.workspace import Workspace


def project_discovery_plan(workspace: Workspace, run_date: date) -> DataFrame:
    """List each project that uses either catalog, merged from its service records."""
    records = discovery.read_service_records(
        Inputs(workspace, run_date).service_records
    )
    items = discovery.merge_projects(filter_accepted(records)).withColumn(
        "created_at", lit(run_date)
    )
    return _write_plan(
        workspace, messages.PROJECTS, materialize(items), checked=records
    )


def resource_discovery_plan(workspace: Workspace, run_date: date) -> DataFrame:
    """List the catalog searches that cover the resources of all known projects."""
    items = discovery.build_search_matrix(
        Inputs(workspace, run_date).latest_projects, run_date
    )
    return _write_plan(workspace, messages.RESOURCES, items)


def name_mapping_plan(workspace: Workspace, run_date: date) -> DataFrame:
    """List the resources with no known target name, partitioning the messages by location."""
    inputs = Inputs(workspace, run_date)
    unmapped = filter_pending_mappings(inputs.latest_rows, inputs.mappings)
    items = materialize(unmapped.select(_resource_type(), *SEGMENT_COLUMNS))
    return _write_plan(workspace, messages.NAMES, items, route_by="location")


def policy_collection_plan(
    workspace: Workspace,
    scope: str,
    run_date: date,
    kinds: Sequence[Kind] = KINDS,
    systems: Sequence[str] = SYSTEMS,
    include_orphans: bool = False,
) -> DataFrame:
    """List the policy requests for a scope, partitioning the messages by quota region."""
    inputs = Inputs(workspace, run_date, kinds, include_orphans=include_orphans)
    candidates = materialize(
        work_items.build_policy_requests(inputs, Scope.parse(scope), systems)
    )
    items = filter_accepted(candidates).select(
        _resource_type(),
        *SEGMENT_COLUMNS,
        "policy_system",
        "routing_location",
        "created_at",
    )
    return _write_plan(
        workspace, messages.POLICIES, items, candidates, route_by="routing_location"
    )


def publish_plan(
    workspace: Workspace, scope: str, run_date: date, include_orphans: bool = False
) -> DataFrame:
    """List the private tag templates in a scope that would be made public."""
    inputs = Inputs(workspace, run_date, include_orphans=include_orphans)
    candidates = materialize(work_items.to_publish(inputs, Scope.parse(scope)))
    items = filter_accepted(candidates).select("resource_name", *SEGMENT_COLUMNS)
    return _write_plan(workspace, messages.PUBLISH, items, candidates)


def transfer_plan(
    workspace: Workspace,
    scope: str,
    run_date: date,
    kinds: Sequence[Kind] = KINDS,
    include_orphans: bool = False,
) -> DataFrame:
    """List the resources in a scope that would be transferred. Transfers are irreversible."""
    inputs = Inputs(workspace, run_date, kinds, include_orphans=include_orphans)
    candidates = materialize(work_items.to_transfer(inputs, Scope.parse(scope)))
    items = filter_accepted(candidates).select(
        _resource_type(), *SEGMENT_COLUMNS, "target_resource_name"
    )
    return _write_plan(workspace, messages.TRANSFER, items, candidates)


def clean_up_plan(
    workspace: Workspace,
    scope: str,
    run_date: date,
    kinds: Sequence[Kind] = KINDS,
    include_orphans: bool = False,
) -> DataFrame:
    """List the resources in a scope that a clean-up would delete from the source catalog."""
    inputs = Inputs(workspace, run_date, kinds, include_orphans=include_orphans)
    candidates = materialize(work_items.to_clean_up(inputs, Scope.parse(scope)))
    items = filter_accepted(candidates).select(
        _resource_type(), *SEGMENT_COLUMNS, "target_resource_name"
    )
    return _write_plan(workspace, messages.CLEAN_UP, items, candidates)


def _write_plan(
    workspace: Workspace,
    task_type: str,
    items: DataFrame,
    checked: DataFrame | None = None,
    route_by: str | None = None,
) -> DataFrame:
    """Write ``items`` as messages, and any rejected rows of ``checked`` to the rejects output."""
    partition_cols = [] if route_by is None else ["route"]
    routed = (
        repartition_for_write(
            items.withColumn("route", _route_folder(route_by)), "route"
        )
        if partition_cols
        else items
    )
    bodies = messages.to_message_bodies(routed, task_type, keep=partition_cols)
    writes = [
        partial(workspace.write_json, f"messages/{task_type}", bodies, partition_cols)
    ]
    if checked is not None:
        writes.append(
            partial(
                workspace.write, f"rejects/{task_type}_plan", filter_rejected(checked)
            )
        )
    run_in_parallel(workspace.spark, *writes)
    return items


def _resource_type() -> Column:
    return map_values("kind", {kind.name: kind.message_type for kind in KINDS}).alias(
        "resource_type"
    )


def _route_folder(location_col: str) -> Column:
    """Return a location's partition value, hashing it if it isn't a safe directory name."""
    return expr(rf"""CASE
            WHEN {location_col} IS NULL THEN '_unrouted'
            WHEN {location_col} RLIKE r'^[A-Za-z0-9][A-Za-z0-9_-]{{0,62}}\z' THEN {location_col}
            ELSE concat('_', sha2({location_col}, 256))
        END""")
