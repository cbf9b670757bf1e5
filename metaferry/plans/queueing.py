"""Add a saved plan's messages to the task queue for consumers to process."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_dt_interval

from metaferry import files
from metaferry.errors import MissingTablesError
from metaferry.operators.messages import BODY_SCHEMAS
from metaferry.operators.ranking import with_group_row_number
from metaferry.operators.skew import lookup_join
from metaferry.sources.tables import TASK_MESSAGES
from metaferry.sources.workspace import Workspace

# Start of the task ID range reserved for plans. Other producers must use lower IDs.
FIRST_PLANNED_ID = 2**62


def enqueue_plan(
    workspace: Workspace, task_type: str, rate: int, start: datetime | None = None
) -> DataFrame:
    """Append a plan's distinct messages to the output directory's queue and return them as tasks.

    Tasks in the input directories stay queued. New tasks get IDs from a reserved range, so later
    deliveries can't collide with them, and are stored with their ``route``. Each route's tasks are
    timestamped at ``rate`` per second from ``start``, which defaults to now. Enqueuing a plan twice
    is safe because the consumers are idempotent.
    """
    if task_type not in BODY_SCHEMAS:
        raise ValueError(
            f"task type must be one of {', '.join(BODY_SCHEMAS)}, not {task_type!r}"
        )
    if rate < 1:
        raise ValueError(f"rate must be positive, not {rate}")
    plan_messages = _read_plan(workspace, task_type).distinct()
    (last_id,) = workspace.read_or_empty(TASK_MESSAGES).agg(F.max("task_id")).first()
    numbered = with_group_row_number(
        plan_messages, ["task_type"], ["route", "body"], "position"
    )
    route_offsets = numbered.groupBy("route").agg(
        F.min("position").alias("route_start")
    )
    delay = make_dt_interval(secs=expr(f"(position - route_start) div {rate}"))
    tasks = lookup_join(numbered, route_offsets, "route").select(
        (col("position") + max(FIRST_PLANNED_ID, (last_id or 0) + 1)).alias("task_id"),
        "task_type",
        "route",
        (lit(start or datetime.now(timezone.utc)) + delay).alias("enqueued_at"),
        "body",
    )
    workspace.append(workspace.continued(TASK_MESSAGES), tasks)
    return tasks


def _read_plan(workspace: Workspace, task_type: str) -> DataFrame:
    """Read each line of a plan as a ``body``, with its ``route`` partition value or '' if none."""
    plan_dir = workspace.path("messages", task_type)
    if not files.exists(workspace.spark, plan_dir):
        raise MissingTablesError([f"messages/{task_type}"])
    return workspace.spark.read.text(plan_dir, recursiveFileLookup=True).selectExpr(
        f"'{task_type}' AS task_type",
        "regexp_extract(_metadata.file_path, '/route=([^/]+)/[^/]+$', 1) AS route",
        "value AS body",
    )
