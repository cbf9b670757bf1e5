"""Batch jobs that process the full backlog of queued task messages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from metaferry.operators import messages, transitions
from metaferry.runtime import run_in_parallel, materialize
from metaferry.sources.tables import SOURCE_CATALOG, TASK_MESSAGES
from metaferry.sources.workspace import Workspace


def validate_task_messages(workspace: Workspace) -> DataFrame:
    """Deduplicate and validate queued tasks, returning each task's verdict and delivery count.

    Valid tasks are written as typed rows under ``tasks/<task type>``. Invalid tasks are
    quarantined with their raw body.
    """
    raw_messages = workspace.read(TASK_MESSAGES)
    tasks = raw_messages.groupBy(*raw_messages.columns).agg(
        count("*").alias("deliveries")
    )
    validation_results = materialize(messages.validate_messages(tasks))
    valid_tasks = messages.valid_tasks(validation_results)

    def write_tasks(task_type: str) -> None:
        columns = [field.column for field in messages.BODY_SCHEMAS[task_type]]
        df = valid_tasks.where(col("task_type") == task_type)
        workspace.write(
            f"tasks/{task_type}", df.selectExpr("task_id", "enqueued_at", *columns)
        )

    run_in_parallel(
        workspace.spark,
        partial(
            workspace.write,
            "rejects/task_messages",
            messages.invalid_tasks(validation_results),
        ),
        *(partial(write_tasks, task_type) for task_type in messages.BODY_SCHEMAS),
    )
    return validation_results.select("task_id", "task_type", "deliveries", "verdict")


def replay_state_tasks(workspace: Workspace) -> DataFrame:
    """Apply all queued publish, transfer and clean-up tasks in enqueue order.

    The outcomes, outcome counts and final state of every live resource are written under
    ``replay``. Each run starts from the same catalog state, so the job is idempotent.
    """
    catalog = workspace.read(SOURCE_CATALOG)
    raw_messages = workspace.read(TASK_MESSAGES).where(
        col("task_type").isin(*transitions.STATE_TASK_TYPES)
    )
    validation_results = materialize(
        messages.validate_messages(
            raw_messages.distinct(), transitions.STATE_TASK_TYPES
        )
    )
    tasks = transitions.to_requests(messages.valid_tasks(validation_results))
    outcomes = workspace.write(
        "replay/outcomes", transitions.replay_tasks(tasks, catalog)
    )
    run_in_parallel(
        workspace.spark,
        partial(
            workspace.write,
            "replay/final_state",
            transitions.compute_final_state(catalog, outcomes),
        ),
        partial(
            workspace.write,
            "replay/outcome_counts",
            transitions.count_by_outcome(outcomes),
        ),
        partial(
            workspace.write,
            "rejects/replay",
            messages.invalid_tasks(validation_results),
        ),
    )
    return outcomes.select("task_id", "task_type", "resource_name", "outcome", "status")
