"""One consumer per task type. Each processes a whole micro-batch of tasks using joins.

A batch is usually much smaller than the catalogs, so they are filtered to the batch's keys
before any shuffle. Hierarchy resolution and catalog name parsing run once per export of the
underlying table. Batches leave no temporary files behind.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by

from metaferry.functions.names import SEGMENT_COLUMNS, build_source_name
from metaferry.jobs.views import refresh_resource_views
from metaferry.model import KINDS, RESOURCE_KEY, Kind
from metaferry.operators import discovery, hierarchy, mapping, messages, transitions
from metaferry.operators.policies import POLICY_KEY, fetch_policies, policy_name
from metaferry.operators.quality import REJECT_REASON, filter_accepted, filter_rejected
from metaferry.operators.skew import filter_by_keys, lookup_join
from metaferry.runtime import cached, run_in_parallel, union_all
from metaferry.sources import snapshots, tables
from metaferry.sources.inputs import Inputs
from metaferry.sources.tables import BIGINT, SNAPSHOT_DATE, STRING, struct
from metaferry.sources.versioned import VersionedTable
from metaferry.sources.workspace import Workspace
from metaferry.streaming.journal import BATCH_ID, Journal
from metaferry.streaming.runner import AVAILABLE_NOW, Schedule
from metaferry.streaming.task_queue import TaskBatch, TaskQueue

_NAME_REQUEST_COLUMNS = ["resource_type", *SEGMENT_COLUMNS]
_NAME_OUTCOME_SCHEMA = struct(
    **dict.fromkeys([*_NAME_REQUEST_COLUMNS, "target_resource_name"], STRING),
    **dict.fromkeys(["task_count", BATCH_ID], BIGINT),
)
_STATE_OUTCOME_SCHEMA = struct(
    kind=STRING, resource_name=STRING, outcome=STRING, task_count=BIGINT
)


def consume_project_tasks(
    workspace: Workspace, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Upsert a project snapshot row, including its ancestry, for each project task.

    For each project and date, the most recently enqueued task is used regardless of arrival order.
    A date partition is rewritten only if a batch changes one of its rows.
    """
    table = tables.PROJECT_SNAPSHOTS
    key = ["project_id", SNAPSHOT_DATE]
    value_columns = [column for column in table.schema.names if column not in key]
    latest_expr = f"max_by(struct({', '.join(value_columns)}), struct(enqueued_at, task_id)) AS winner"

    def upsert_projects(batch: TaskBatch) -> None:
        placements = workspace.prepared(
            "placements", tables.HIERARCHY_NODES, hierarchy.placements
        )
        batch_placements = filter_by_keys(placements, batch.tasks.select("project_id"))
        enriched = hierarchy.with_ancestry(batch.tasks, batch_placements)
        journal = Journal(
            workspace, "journals/placed", enriched.schema, ["task_id"], SNAPSHOT_DATE
        )
        new_tasks = journal.store(enriched, batch.id)
        candidates = filter_by_keys(
            filter_accepted(journal.on_days_of(new_tasks)), new_tasks.select(*key)
        )
        latest = candidates.groupBy(*key).agg(expr(latest_expr))
        run_in_parallel(
            workspace.spark,
            partial(
                snapshots.upsert_rows,
                workspace,
                table,
                latest.select(*key, "winner.*"),
                key,
            ),
            partial(
                batch.dead_letter, filter_rejected(new_tasks), "handling", REJECT_REASON
            ),
        )

    TaskQueue(workspace, messages.PROJECTS, schedule).consume(upsert_projects)
    return snapshots.read_output_snapshots(workspace, table).select(
        *key, *value_columns
    )


def consume_resource_tasks(
    workspace: Workspace, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Run each search task on the source catalog and merge the results into its date's snapshot."""

    def store_search_results(batch: TaskBatch) -> None:
        resources = workspace.prepared(
            "searchable", tables.SOURCE_CATALOG, discovery.searchable
        )

        def merge_results(results: DataFrame, kind: Kind) -> None:
            snapshot_rows = snapshots.to_snapshot_rows(results, kind)
            snapshots.append_missing_rows(
                workspace, tables.SNAPSHOTS[kind], snapshot_rows
            )

        with cached(discovery.run_searches(batch.tasks, resources)) as results:
            run_in_parallel(
                workspace.spark,
                *(partial(merge_results, results, kind) for kind in KINDS),
            )
        refresh_resource_views(workspace)

    TaskQueue(workspace, messages.RESOURCES, schedule).consume(store_search_results)
    snapshot_dfs = [
        snapshots.read_output_snapshots(workspace, tables.SNAPSHOTS[kind])
        for kind in KINDS
    ]
    return union_all(map(snapshots.to_resource_rows, snapshot_dfs, KINDS))


def consume_name_tasks(
    workspace: Workspace, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Resolve each name lookup task and upsert the matches into the mapping tables.

    Returns each requested resource with its latest lookup result and task count.
    """

    def store_resolved_names(batch: TaskBatch) -> None:
        tasks = messages.with_kind(batch.tasks)
        requests = tasks.groupBy("kind", *_NAME_REQUEST_COLUMNS).agg(
            count("*").alias("task_count")
        )
        candidates = mapping.filter_candidate_targets(
            Inputs(workspace).target_catalog, tasks
        )
        results = batch.record(mapping.resolve_names(requests, candidates))
        matches = (
            results.where("target_resource_name IS NOT NULL")
            .groupBy(*RESOURCE_KEY)
            .agg(F.min("target_resource_name").alias("target_resource_name"))
        )

        def upsert_mappings(kind: Kind) -> None:
            mapping_table = workspace.versioned(tables.MAPPINGS[kind])
            mapping_table.upsert(mapping.to_pairs(matches, kind), batch.label)

        run_in_parallel(
            workspace.spark, *(partial(upsert_mappings, kind) for kind in KINDS)
        )
        refresh_resource_views(workspace)

    queue = TaskQueue(workspace, messages.NAMES, schedule)
    queue.consume(store_resolved_names)
    return (
        queue.outcomes(_NAME_OUTCOME_SCHEMA)
        .groupBy(*_NAME_REQUEST_COLUMNS)
        .agg(
            max_by("target_resource_name", BATCH_ID).alias("target_resource_name"),
            F.sum("task_count").alias("task_count"),
        )
        .selectExpr(
            *_NAME_REQUEST_COLUMNS,
            "target_resource_name",
            f"nvl2(target_resource_name, '{transitions.PROCESSED}', '{transitions.NOT_FOUND}')"
            " AS outcome",
            "task_count",
        )
    )


def consume_policy_tasks(
    workspace: Workspace, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Fetch and upsert each requested policy, keeping one row per resource and system.

    Returns the stored policies that were requested, each with its latest request date.
    """
    policy_table = workspace.versioned(tables.IAM_POLICIES)

    def upsert_policies(batch: TaskBatch) -> None:
        inputs = Inputs(workspace)
        requests = messages.with_kind(batch.tasks)
        policies = fetch_policies(
            requests, inputs.source_catalog, inputs.target_catalog
        )
        policy_table.upsert(policies, batch.label)

    queue = TaskQueue(workspace, messages.POLICIES, schedule)
    queue.consume(upsert_policies)
    latest_requests = (
        messages.with_kind(queue.tasks())
        .groupBy(policy_name().alias("resource_name"), "policy_system")
        .agg(F.max("created_at").alias("last_requested"))
    )
    return policy_table.read().join(latest_requests, POLICY_KEY)


def consume_publish_tasks(
    workspace: Workspace, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Make each requested template public and return its task counts by outcome."""
    outcomes = _consume_state_tasks(workspace, messages.PUBLISH, schedule)
    counts = _count_outcomes("processed", "already_public", "not_found")
    return outcomes.groupBy("resource_name").agg(*counts)


def consume_transfer_tasks(
    workspace: Workspace, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Transfer each requested resource and return its task counts by outcome."""
    outcomes = _consume_state_tasks(workspace, messages.TRANSFER, schedule)
    counts = _count_outcomes(
        "processed", "already_transferred", "not_found", transitions.ERROR
    )
    by_resource = outcomes.groupBy(*RESOURCE_KEY).agg(*counts)
    return by_resource.withColumnRenamed(transitions.ERROR, "failed")


def consume_clean_up_tasks(
    workspace: Workspace, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Delete each requested resource if transferred, and return its task counts by outcome."""
    outcomes = _consume_state_tasks(workspace, messages.CLEAN_UP, schedule)
    counts = _count_outcomes("processed", "not_transferred", "not_found")
    return outcomes.groupBy(*RESOURCE_KEY).agg(*counts)


def _consume_state_tasks(
    workspace: Workspace, task_type: str, schedule: Schedule
) -> DataFrame:
    """Apply tasks to the workspace's copy of the catalog, and return all outcomes so far."""
    catalog = workspace.adopt(tables.SOURCE_CATALOG)

    def apply_transitions(batch: TaskBatch) -> None:
        # Reuse the outcomes of a committed batch: recomputing them would see its own changes.
        if not catalog.has(batch.label):
            requests = transitions.to_requests(batch.tasks)
            state = filter_by_keys(catalog.read(), requests.select("resource_name"))
            batch.record(
                transitions.aggregate_request_outcomes(task_type, requests, state)
            )
        outcomes = batch.recorded(_STATE_OUTCOME_SCHEMA)
        steps = [partial(_commit_changes, catalog, batch, outcomes)]
        if task_type == messages.TRANSFER:
            steps.append(partial(_dead_letter_errors, batch, outcomes))
        run_in_parallel(workspace.spark, *steps)

    queue = TaskQueue(workspace, task_type, schedule)
    queue.consume(apply_transitions)
    return queue.outcomes(_STATE_OUTCOME_SCHEMA)


def _commit_changes(
    catalog: VersionedTable, batch: TaskBatch, outcomes: DataFrame
) -> None:
    changed_keys = transitions.get_changed_resources(outcomes)
    if batch.task_type == messages.CLEAN_UP:
        catalog.delete(changed_keys, batch.label)
    else:
        rows_to_update = catalog.read().join(changed_keys, "resource_name", "left_semi")
        flag_column = transitions.FLAG_BY_TASK_TYPE[batch.task_type]
        catalog.upsert(rows_to_update.withColumn(flag_column, lit(True)), batch.label)


def _dead_letter_errors(batch: TaskBatch, outcomes: DataFrame) -> None:
    errors = outcomes.where(col("outcome") == transitions.ERROR).select(*RESOURCE_KEY)
    tasks = messages.with_kind(batch.tasks).withColumns(
        {"resource_name": build_source_name(), "outcome": lit(transitions.ERROR)}
    )
    batch.dead_letter(
        lookup_join(tasks, errors, RESOURCE_KEY, "left_semi"), "handling", "outcome"
    )


def _count_outcomes(*outcomes: str) -> list[Column]:
    return [
        expr(f"sum(if(outcome = '{name}', task_count, 0)) AS {name}")
        for name in outcomes
    ]
