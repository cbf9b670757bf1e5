"""Jobs that modify the source catalog: publish, transfer and clean up.

Each job writes its outcomes, outcome counts and rejects before committing the full new catalog
state. A run that fails before the commit leaves the catalog unchanged and is safe to retry.
Later jobs in the same workspace read the new state.

``run_id`` identifies a run. Rerunning a completed run with the same ID returns its stored
outcomes. Without an ID, each invocation against a new catalog state counts as a separate run.
``include_orphans`` allows the scope to be a project that belongs to no organization.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from metaferry import files
from metaferry.functions import names
from metaferry.jobs.gather import quarantine
from metaferry.model import KINDS, RESOURCE_KEY, Kind, Scope
from metaferry.operators import transitions
from metaferry.operators.messages import CLEAN_UP, PUBLISH, TRANSFER
from metaferry.operators.quality import filter_accepted
from metaferry.plans import work_items
from metaferry.runtime import run_in_parallel, materialize
from metaferry.sources.inputs import Inputs
from metaferry.sources.tables import (
    BIGINT,
    BOOLEAN,
    INT,
    SOURCE_CATALOG,
    STRING,
    struct,
)
from metaferry.sources.workspace import Workspace

_OUTCOME_FIELDS = dict(
    task_type=STRING, kind=STRING, resource_name=STRING, outcome=STRING, status=INT
)
OUTCOME_SCHEMAS = {
    PUBLISH: struct(**_OUTCOME_FIELDS, flag_after=BOOLEAN),
    TRANSFER: struct(**_OUTCOME_FIELDS, flag_after=BOOLEAN),
    CLEAN_UP: struct(**_OUTCOME_FIELDS, names_removed=BIGINT),
}


def publish_private_templates(
    workspace: Workspace,
    scope: str,
    run_date: date,
    run_id: str | None = None,
    include_orphans: bool = False,
) -> DataFrame:
    """Make the private tag templates in a scope public so the target catalog copies them."""
    inputs = Inputs(workspace, run_date, include_orphans=include_orphans)
    outcomes_df = _run_catalog_update(
        PUBLISH, work_items.to_publish, inputs, scope, run_id
    )
    return outcomes_df.selectExpr(
        "resource_name", "outcome", "status", "flag_after AS is_public_after"
    )


def transfer_resources(
    workspace: Workspace,
    scope: str,
    run_date: date,
    kinds: Sequence[Kind] = KINDS,
    run_id: str | None = None,
    include_orphans: bool = False,
) -> DataFrame:
    """Transfer the mapped, source-managed resources in a scope to the target catalog."""
    inputs = Inputs(workspace, run_date, kinds, include_orphans=include_orphans)
    outcomes_df = _run_catalog_update(
        TRANSFER, work_items.to_transfer, inputs, scope, run_id
    )
    return outcomes_df.selectExpr(
        *RESOURCE_KEY, "outcome", "status", "flag_after AS transferred_after"
    )


def clean_up_resources(
    workspace: Workspace,
    scope: str,
    run_date: date,
    kinds: Sequence[Kind] = KINDS,
    run_id: str | None = None,
    include_orphans: bool = False,
) -> DataFrame:
    """Delete the transferred resources in a scope, and their contents, from the source catalog.

    The snapshot only identifies candidates. A resource is deleted only if the current catalog
    state also marks it as transferred.
    """
    inputs = Inputs(workspace, run_date, kinds, include_orphans=include_orphans)
    outcomes_df = _run_catalog_update(
        CLEAN_UP, work_items.to_clean_up, inputs, scope, run_id
    )
    return outcomes_df.select(*RESOURCE_KEY, "outcome", "status", "names_removed")


def _run_catalog_update(
    task_type: str,
    select_items: Callable[[Inputs, Scope], DataFrame],
    inputs: Inputs,
    scope: str,
    run_id: str | None,
) -> DataFrame:
    workspace = inputs.workspace
    parsed_scope = Scope.parse(scope)
    catalog_store = workspace.versioned(SOURCE_CATALOG)
    last_version = catalog_store.last_number()
    run_name = files.validate_name(
        run_id or f"{inputs.run_date}-{parsed_scope.slug}-{last_version + 1}"
    )
    label = f"{task_type}-{run_name}"
    outcomes_name = f"outcomes/{task_type}/run={run_name}"
    if catalog_store.has(label):
        return workspace.read_output(outcomes_name, OUTCOME_SCHEMAS[task_type])

    items_df = materialize(select_items(inputs, parsed_scope))
    requests_df = filter_accepted(items_df).select(
        "kind", names.build_source_name().alias("resource_name")
    )
    evaluated_df = _evaluate_requests(task_type, requests_df, inputs.source_catalog)
    outcomes_df, _ = run_in_parallel(
        workspace.spark,
        partial(workspace.write, outcomes_name, evaluated_df),
        partial(quarantine, workspace, task_type, run_name, items_df),
    )
    workspace.write(
        f"outcome_counts/{task_type}/run={run_name}",
        transitions.count_by_outcome(outcomes_df),
    )
    # Only the raw export contains duplicates; state stored by an earlier run is deduplicated.
    catalog_df = (
        inputs.source_catalog if last_version else inputs.source_catalog.distinct()
    )
    catalog_store.replace(_apply_outcomes(task_type, outcomes_df, catalog_df), label)
    return outcomes_df


def _evaluate_requests(
    task_type: str, requests_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return each request's outcome with the resulting flag value or number of names removed."""
    outcomes_df = transitions.compute_outcomes(task_type, requests_df, catalog_df)
    if task_type != CLEAN_UP:
        exists = ~col("outcome").isin(transitions.NOT_FOUND, transitions.ERROR)
        return outcomes_df.withColumn("flag_after", when(exists, True))
    removed_count = when(
        col("outcome") == transitions.PROCESSED, col("name_count")
    ).otherwise(0)
    with_counts_df = outcomes_df.join(
        transitions.count_contents(catalog_df), "resource_name", "left"
    )
    return with_counts_df.withColumn("names_removed", removed_count).drop("name_count")


def _apply_outcomes(
    task_type: str, outcomes_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return the catalog with the processed requests applied."""
    changed_df = transitions.get_changed_resources(outcomes_df)
    if task_type == CLEAN_UP:
        return transitions.cascade_delete(catalog_df, changed_df)
    return transitions.set_flag(
        catalog_df, changed_df, transitions.FLAG_BY_TASK_TYPE[task_type]
    )
