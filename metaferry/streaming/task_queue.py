"""Deduplicate task messages delivered at least once, so that each valid task is processed once."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from metaferry.functions.basics import utc_day
from metaferry.operators import messages
from metaferry.runtime import run_in_parallel
from metaferry.sources.tables import TASK_MESSAGES
from metaferry.sources.workspace import Workspace
from metaferry.streaming.journal import BATCH_ID, Journal
from metaferry.streaming.runner import Schedule, for_each_batch


@dataclass(frozen=True)
class TaskBatch:
    """The valid, previously unseen tasks in one micro-batch."""

    workspace: Workspace
    task_type: str
    id: int
    tasks: DataFrame

    @property
    def label(self) -> str:
        """The commit label for this batch, used on replay to detect changes already applied."""
        return f"{self.task_type}-batch-{self.id}"

    def record(self, outcomes: DataFrame) -> DataFrame:
        """Write the task outcomes and read them back."""
        return self.workspace.write(self._outcomes_name, outcomes)

    def recorded(self, schema: StructType) -> DataFrame:
        """Read the outcomes recorded for this batch, possibly by an earlier attempt."""
        return self.workspace.read_output(self._outcomes_name, schema)

    def dead_letter(self, tasks: DataFrame, stage: str, reason_column: str) -> None:
        """Write unprocessable tasks, with their raw message bodies, to the dead-letter table."""
        partition_path = f"dead_letters/task_type={self.task_type}/stage={stage}/{BATCH_ID}={self.id}"
        dead_letters = tasks.selectExpr(
            "task_id", "enqueued_at", "body", f"{reason_column} AS reason"
        )
        self.workspace.write(partition_path, dead_letters)

    @property
    def _outcomes_name(self) -> str:
        return f"task_outcomes/{self.task_type}/{BATCH_ID}={self.id}"


class TaskQueue:
    """A stream of tasks of one type, deduplicated against a journal of delivered tasks."""

    def __init__(self, workspace: Workspace, task_type: str, schedule: Schedule):
        self.workspace = workspace
        self.task_type = task_type
        self.schedule = schedule
        raw_messages = schedule.open(workspace, TASK_MESSAGES).where(
            col("task_type") == task_type
        )
        validated = messages.validate_messages(raw_messages, [task_type])
        self._stream = validated.withColumn("enqueue_date", utc_day("enqueued_at"))
        self._journal = Journal(
            workspace,
            f"journals/{task_type}",
            self._stream.schema,
            ["task_id"],
            "enqueue_date",
        )

    def consume(self, handler: Callable[[TaskBatch], None]) -> None:
        """Dead-letter new invalid tasks and pass new valid ones to ``handler``.

        After a restart, the last batch may be replayed with the same tasks and label.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_tasks = self._journal.add(batch_df, batch_id)
            batch = TaskBatch(
                self.workspace,
                self.task_type,
                batch_id,
                messages.valid_tasks(new_tasks),
            )
            invalid_tasks = messages.invalid_tasks(new_tasks)
            write_dead_letters = partial(
                batch.dead_letter, invalid_tasks, "validation", "verdict"
            )
            run_in_parallel(
                self.workspace.spark, partial(handler, batch), write_dead_letters
            )

        job_name = f"{self.task_type}_tasks"
        for_each_batch(
            self.workspace, job_name, self._stream, process_batch, self.schedule
        )

    def tasks(self) -> DataFrame:
        """Return all valid tasks consumed so far, without duplicates."""
        return messages.valid_tasks(self._journal.read())

    def outcomes(self, schema: StructType) -> DataFrame:
        """Return all outcomes recorded so far."""
        return self.workspace.read_output(f"task_outcomes/{self.task_type}", schema)
