"""Multi-job workflows in which each stage reads the output of earlier stages.

Each completed stage writes a marker file under ``runs/<run>``. A restarted run skips completed
stages and resumes from the first incomplete one.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from metaferry import files
from metaferry.functions.names import get_name_for_system
from metaferry.functions.policies import format_policy
from metaferry.jobs import gather, migrate
from metaferry.model import RESOURCE_KEY, Scope
from metaferry.operators.mapping import with_target_names
from metaferry.operators.policies import policy_name, repair_keys
from metaferry.operators.quality import REJECT_REASON, parse_names
from metaferry.operators.scope import filter_by_scope, projects_in_scope
from metaferry.operators.skew import lookup_join
from metaferry.operators.transitions import get_changed_resources
from metaferry.sources import tables
from metaferry.sources.inputs import Inputs
from metaferry.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def daily_gather_run(
    workspace: Workspace,
    scope: str,
    run_date: date,
    dry_run: bool = False,
    append: str | None = None,
    legacy_keys: bool = False,
    include_orphans: bool = False,
) -> DataFrame:
    """Discover projects and resources, map names, and collect a scope's policies.

    Returns the day's resources with their mapped names and policy text (null if no policy was
    collected). A dry run reads the same tables but writes to a sibling of the output folder.
    ``append`` names an additional run for the day, which appends to that day's snapshot rows.
    ``legacy_keys`` keys aspect type policies by template name, and ``include_orphans`` allows
    the scope to be a project that belongs to no organization.
    """
    parsed_scope = Scope.parse(scope)
    run_name = gather_run_name(parsed_scope, run_date, append)
    if dry_run:
        workspace = workspace.dry_run()
    workspace = workspace.pinned(tables.PROJECT_SNAPSHOTS, *tables.SNAPSHOTS.values())
    append_label = append and run_name
    options = {"legacy_keys": legacy_keys, "include_orphans": include_orphans}
    collect_policies = partial(
        gather.collect_policies, workspace, scope, run_date, **options
    )
    stages = {
        "discover_projects": partial(
            gather.discover_projects, workspace, run_date, append_label
        ),
        "discover_resources": partial(
            gather.discover_resources, workspace, run_date, append_label
        ),
        "map_resource_names": partial(gather.map_resource_names, workspace, run_date),
        "collect_policies": collect_policies,
    }
    _run_stages(workspace, run_name, stages)
    collected_df = (
        tables.IAM_POLICIES.conform(repair_keys(collect_policies()))
        if legacy_keys
        else collect_policies()
    )
    inputs = Inputs(workspace, run_date, include_orphans=include_orphans)
    return _resolve_policy_resources(inputs, parsed_scope, collected_df)


def gather_run_name(scope: Scope, run_date: date, append: str | None) -> str:
    """Return the name of a daily run's folder under ``runs``."""
    return files.validate_name(
        "-".join(filter(None, ["gather", str(run_date), scope.slug, append]))
    )


def migrate_scope_end_to_end(
    workspace: Workspace, scope: str, run_date: date, include_orphans: bool = False
) -> DataFrame:
    """Publish, map, transfer and clean up a scope, taking a new snapshot before each change.

    The three snapshots are dated ``run_date`` and the following two days. Returns the resources
    initially in scope, with flags for whether this run published, transferred and removed each.
    ``include_orphans`` allows the scope to be a project that belongs to no organization, and is
    tracked as a separate run.
    """
    parsed_scope = Scope.parse(scope)
    run_name = f"migration-{run_date}-{parsed_scope.slug}" + (
        "-orphans" if include_orphans else ""
    )
    workspace = workspace.pinned(*tables.SNAPSHOTS.values())
    publish_date, transfer_date, clean_up_date = (
        run_date + timedelta(days=offset) for offset in range(3)
    )
    options = {"run_id": run_name, "include_orphans": include_orphans}
    publish = partial(
        migrate.publish_private_templates, workspace, scope, publish_date, **options
    )
    transfer = partial(
        migrate.transfer_resources, workspace, scope, transfer_date, **options
    )
    clean_up = partial(
        migrate.clean_up_resources, workspace, scope, clean_up_date, **options
    )
    stages = {
        "inventory_before_publish": partial(
            gather.discover_resources, workspace, publish_date
        ),
        "publish": publish,
        "inventory_before_transfer": partial(
            gather.discover_resources, workspace, transfer_date
        ),
        "map_names": partial(gather.map_resource_names, workspace, transfer_date),
        "transfer": transfer,
        "inventory_before_clean_up": partial(
            gather.discover_resources, workspace, clean_up_date
        ),
        "clean_up": clean_up,
    }
    _run_stages(workspace, run_name, stages)

    initial_inputs = Inputs(workspace, publish_date)
    resources_df = filter_by_scope(
        initial_inputs.latest_rows,
        initial_inputs.latest_projects,
        parsed_scope,
        include_orphans,
    )
    result_df = resources_df.select(*RESOURCE_KEY).distinct()
    stages_by_flag = {
        "published": publish,
        "transferred": transfer,
        "removed": clean_up,
    }
    for flag_col, stage in stages_by_flag.items():
        changed_df = get_changed_resources(stage()).withColumn(flag_col, lit(True))
        result_df = result_df.join(changed_df, "resource_name", "left")
    return result_df.select(*RESOURCE_KEY, *stages_by_flag).fillna(False)


def _run_stages(
    workspace: Workspace, run_name: str, stages: Mapping[str, Callable[[], object]]
) -> None:
    for name, stage in stages.items():
        marker_path = workspace.path("runs", run_name, f"{name}.done")
        if files.exists(workspace.spark, marker_path):
            logger.info("%s: stage %s is already finished", run_name, name)
            continue
        logger.info("%s: starting stage %s", run_name, name)
        stage()
        files.touch(workspace.spark, marker_path)


def _resolve_policy_resources(
    inputs: Inputs, scope: Scope, collected_df: DataFrame
) -> DataFrame:
    """Join the collected policies back to the resources they were fetched for."""
    key_cols = [*RESOURCE_KEY, "managing_system"]
    scoped_projects_df = projects_in_scope(
        inputs.latest_projects, scope, inputs.include_orphans
    )
    scoped_projects_df = scoped_projects_df.withColumn("in_scope", lit(True))
    resources_df = lookup_join(
        inputs.latest_rows, scoped_projects_df, "project_id"
    ).select(*key_cols, "in_scope")
    mapped_df = with_target_names(resources_df.distinct(), inputs.mappings.distinct())
    parsed_df = parse_names(mapped_df, get_name_for_system())
    # Fall back to the resource name to avoid skew: null join keys would shuffle to one partition.
    keyed_df = parsed_df.withColumns(
        {
            "fetched": coalesce(policy_name("managing_system"), "resource_name"),
            "has_fetch": expr(
                f"in_scope AND target_resource_name IS NOT NULL AND {REJECT_REASON} IS NULL"
            ),
        }
    )
    policies_df = collected_df.toDF("fetched", "managing_system", "bindings")
    return lookup_join(keyed_df, policies_df, ["fetched", "managing_system"]).select(
        *key_cols,
        "target_resource_name",
        when(col("has_fetch"), format_policy()).alias("grants"),
    )
