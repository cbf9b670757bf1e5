"""Find and requeue gather tasks whose results are missing from the stored tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from metaferry.model import RESOURCE_KEY
from metaferry.operators import discovery, hierarchy, mapping, messages
from metaferry.operators.policies import POLICY_KEY, policy_name
from metaferry.operators.quality import filter_accepted
from metaferry.operators.skew import filter_by_keys, lookup_join
from metaferry.runtime import run_in_parallel, materialize, union_all
from metaferry.sources.inputs import Inputs
from metaferry.sources.tables import SNAPSHOT_DATE, TASK_MESSAGES
from metaferry.sources.workspace import Workspace, folder_name

# Pass this output subfolder as a consumer's first input folder to use it as the task queue.
RETRY_FOLDER = "retry"


def requeue_lost_tasks(workspace: Workspace) -> DataFrame:
    """Write valid gather tasks with missing results to a new retry queue.

    Returns the requeued tasks with their expected and missing key counts. Tasks with no expected
    output are not considered lost. Invalid tasks are quarantined.
    """
    inputs = Inputs(workspace)
    queued_df = inputs.messages.where(
        col("task_type").isin(*_AUDITS_BY_TASK_TYPE)
    ).distinct()
    validated_df = materialize(
        messages.validate_messages(queued_df, tuple(_AUDITS_BY_TASK_TYPE))
    )
    valid_df = messages.valid_tasks(validated_df)
    audits = [
        partial(audit, valid_df.where(col("task_type") == task_type), inputs)
        for task_type, audit in _AUDITS_BY_TASK_TYPE.items()
    ]
    lost_df = materialize(
        union_all(run_in_parallel(workspace.spark, *audits)).where("missing_count > 0")
    )
    retries_df = lookup_join(
        TASK_MESSAGES.conform(valid_df),
        lost_df.select("task_id"),
        "task_id",
        "left_semi",
    )
    run_in_parallel(
        workspace.spark,
        partial(
            workspace.write, f"{RETRY_FOLDER}/{folder_name(TASK_MESSAGES)}", retries_df
        ),
        partial(
            workspace.write, "rejects/requeue", messages.invalid_tasks(validated_df)
        ),
    )
    return lost_df


def _audit_projects(tasks: DataFrame, inputs: Inputs) -> DataFrame:
    with_ancestry_df = filter_accepted(
        hierarchy.with_ancestry(tasks, hierarchy.placements(inputs.nodes))
    )
    return _audit_single_key_tasks(
        with_ancestry_df, inputs.project_rows, ["project_id", SNAPSHOT_DATE]
    )


def _audit_searches(tasks: DataFrame, inputs: Inputs) -> DataFrame:
    """Count expected and missing hits per distinct search, so duplicate tasks don't fan out."""
    search_key = [*discovery.CRITERIA, SNAPSHOT_DATE]
    hits_df = discovery.run_searches(tasks, discovery.searchable(inputs.source_catalog))
    stored_df = filter_by_keys(inputs.resource_rows, tasks.select(SNAPSHOT_DATE))
    counts_df = (
        _with_is_stored(hits_df, stored_df, [*RESOURCE_KEY, SNAPSHOT_DATE])
        .groupBy(*search_key)
        .agg(
            expr("count(*) AS expected_count"),
            expr("count_if(is_stored IS NULL) AS missing_count"),
        )
    )
    task_counts_df = lookup_join(
        discovery.with_search_criteria(tasks), counts_df, search_key, "inner"
    )
    return task_counts_df.select(
        "task_id", "task_type", "expected_count", "missing_count"
    )


def _audit_names(tasks: DataFrame, inputs: Inputs) -> DataFrame:
    lookups_df = mapping.resolve_names(messages.with_kind(tasks), inputs.target_catalog)
    matched_df = lookups_df.where("target_resource_name IS NOT NULL")
    return _audit_single_key_tasks(matched_df, inputs.mappings, RESOURCE_KEY)


def _audit_policies(tasks: DataFrame, inputs: Inputs) -> DataFrame:
    requests_df = messages.with_kind(tasks).withColumn("resource_name", policy_name())
    return _audit_single_key_tasks(requests_df, inputs.policies, POLICY_KEY)


def _audit_single_key_tasks(
    tasks: DataFrame, stored_df: DataFrame, join_key: list[str]
) -> DataFrame:
    return _with_is_stored(tasks, stored_df, join_key).selectExpr(
        "task_id",
        "task_type",
        "1L AS expected_count",
        "bigint(is_stored IS NULL) AS missing_count",
    )


def _with_is_stored(
    df: DataFrame, stored_df: DataFrame, join_key: list[str]
) -> DataFrame:
    return lookup_join(
        df,
        stored_df.select(*join_key).distinct().withColumn("is_stored", lit(True)),
        join_key,
    )


_AUDITS_BY_TASK_TYPE = {
    messages.PROJECTS: _audit_projects,
    messages.RESOURCES: _audit_searches,
    messages.NAMES: _audit_names,
    messages.POLICIES: _audit_policies,
}
