"""Inventory jobs that collect projects, resources, target name mappings and IAM policies."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from metaferry.functions.names import SEGMENT_COLUMNS
from metaferry.jobs.views import refresh_resource_views, register_resource_view
from metaferry.model import KINDS, SYSTEMS, Kind, Scope
from metaferry.operators import discovery, hierarchy, mapping
from metaferry.operators.policies import fetch_policies
from metaferry.operators.quality import filter_accepted, filter_rejected
from metaferry.plans import work_items
from metaferry.runtime import run_in_parallel, materialize, union_all
from metaferry.sources import tables
from metaferry.sources.inputs import Inputs, to_mapping_rows
from metaferry.sources.snapshots import (
    to_resource_rows,
    to_snapshot_rows,
    write_snapshot,
)
from metaferry.sources.workspace import ADOPTED, Workspace


def quarantine(
    workspace: Workspace, name: str, run: object, checked: DataFrame
) -> None:
    """Write a run's rejected rows and their rejection reasons under ``rejects/<name>``."""
    workspace.write(f"rejects/{name}/run={run}", filter_rejected(checked))


def discover_projects(
    workspace: Workspace, run_date: date, append: str | None = None
) -> DataFrame:
    """Write the daily snapshot of the projects that use either catalog, with their ancestry.

    Overwrites existing rows for the run date, unless ``append`` gives a run name to append under.
    """
    inputs = Inputs(workspace, run_date)
    records = discovery.read_service_records(inputs.service_records)
    merged = discovery.merge_projects(filter_accepted(records))
    projects = materialize(
        hierarchy.with_ancestry(merged, hierarchy.placements(inputs.nodes))
    )
    table = tables.PROJECT_SNAPSHOTS
    snapshot, _, _ = run_in_parallel(
        workspace.spark,
        partial(
            write_snapshot,
            workspace,
            table,
            filter_accepted(projects),
            run_date,
            append,
        ),
        partial(quarantine, workspace, "service_records", run_date, records),
        partial(quarantine, workspace, "projects", run_date, projects),
    )
    return snapshot


def discover_resources(
    workspace: Workspace, run_date: date, append: str | None = None
) -> DataFrame:
    """Write the daily entry group and tag template snapshots for all known projects.

    Overwrites existing rows for the run date, unless ``append`` gives a run name to append under.
    """
    inputs = Inputs(workspace, run_date)
    projects = inputs.latest_projects
    scanned = materialize(discovery.scan_catalog(inputs.source_catalog))
    resources = discovery.filter_resources_by_project(scanned, projects)

    def write_resource_snapshot(kind: Kind) -> DataFrame:
        df = to_snapshot_rows(resources, kind)
        snapshot = write_snapshot(
            workspace, tables.SNAPSHOTS[kind], df, run_date, append
        )
        return to_resource_rows(snapshot, kind)

    *snapshots, _ = run_in_parallel(
        workspace.spark,
        *(partial(write_resource_snapshot, kind) for kind in KINDS),
        partial(quarantine, workspace, "resources", run_date, scanned),
    )
    refresh_resource_views(workspace)
    return union_all(snapshots)


def map_resource_names(workspace: Workspace, run_date: date) -> DataFrame:
    """Resolve target names for unmapped resources and merge them into the mapping tables.

    Returns all distinct name pairs in both tables, with ``is_new`` set on those added by this run.
    Resources with no match in the target catalog are written to ``names_not_found`` and retried
    on the next run.
    """
    inputs = Inputs(workspace, run_date)
    existing_mappings = union_all(
        to_mapping_rows(workspace.read_or_empty(tables.MAPPINGS[kind]), kind)
        for kind in KINDS
    )
    unmapped = mapping.filter_pending_mappings(
        inputs.latest_rows, existing_mappings
    ).select("kind", *SEGMENT_COLUMNS)
    resolved = materialize(
        mapping.resolve_names(unmapped.distinct(), inputs.target_catalog)
    )
    unmatched = resolved.where("target_resource_name IS NULL").drop(
        "target_resource_name"
    )
    matched = resolved.where("target_resource_name IS NOT NULL")
    merged = materialize(mapping.merge_pairs(existing_mappings, matched))

    def write_mappings(kind: Kind) -> None:
        table = workspace.versioned(tables.MAPPINGS[kind])
        new_pairs = mapping.to_pairs(merged.where("is_new"), kind)
        if table.has(ADOPTED):
            table.append(new_pairs)
        else:
            table.replace(
                mapping.to_pairs(existing_mappings, kind).union(new_pairs), ADOPTED
            )
        register_resource_view(workspace, kind)

    run_in_parallel(
        workspace.spark,
        *(partial(write_mappings, kind) for kind in KINDS),
        partial(workspace.write, f"names_not_found/run={run_date}", unmatched),
    )
    return merged.withColumnRenamed("resource_name", "source_resource_name")


def collect_policies(
    workspace: Workspace,
    scope: str,
    run_date: date,
    kinds: Sequence[Kind] = KINDS,
    systems: Sequence[str] = SYSTEMS,
    include_orphans: bool = False,
    legacy_keys: bool = False,
) -> DataFrame:
    """Append the current IAM policy of each mapped resource in a scope to the policy table.

    Each policy is fetched from the system that manages the resource, so runs before and after
    the transfer populate the two sides of the comparison. Runs are idempotent, keyed by date,
    scope, kinds and systems: a rerun appends nothing and returns the previously written rows.
    ``legacy_keys`` keys aspect type policies by tag template name, as older runs did.
    """
    parsed_scope = Scope.parse(scope)
    run_id = "-".join(
        [
            str(run_date),
            parsed_scope.slug,
            *sorted({*systems, *(k.slug for k in kinds)}),
        ]
    )
    policy_table = workspace.versioned(tables.IAM_POLICIES)
    if policy_table.has(run_id):
        return policy_table.change(run_id)
    inputs = Inputs(workspace, run_date, kinds, include_orphans=include_orphans)
    requests = materialize(
        work_items.build_policy_requests(inputs, parsed_scope, systems)
    )
    quarantine(workspace, "policies", run_id, requests)
    catalogs = inputs.source_catalog, inputs.target_catalog
    return policy_table.append(
        fetch_policies(filter_accepted(requests), *catalogs, legacy_keys), run_id
    )
