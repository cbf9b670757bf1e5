"""Start streaming queries with a checkpoint and trigger, and await their termination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from metaferry.sources.tables import Table
from metaferry.sources.workspace import Workspace


@dataclass(frozen=True)
class Schedule:
    """The trigger interval and maximum files per micro-batch for a streaming query.

    Without an ``interval``, the job processes all available data and returns, which suits an
    external scheduler. With one, such as ``"5 minutes"``, it runs until it is stopped.
    """

    interval: str | None = None
    max_files_per_batch: int = 5000

    def open(self, workspace: Workspace, table: Table) -> DataFrame:
        """Read the table as a stream, with at most ``max_files_per_batch`` files per batch."""
        return workspace.read_stream(table, self.max_files_per_batch)

    def run(self, writer: DataStreamWriter, checkpoint_dir: str) -> None:
        """Start the query from its checkpoint and block until it terminates."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
        writer.start().awaitTermination()


AVAILABLE_NOW = Schedule()


def get_checkpoint_path(workspace: Workspace, job_name: str) -> str:
    """Return a job's checkpoint path, colocated with its output since neither is valid alone."""
    return workspace.path("checkpoints", job_name)


def for_each_batch(
    workspace: Workspace,
    job_name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    schedule: Schedule,
) -> None:
    """Pass each micro-batch to ``handler``. The last batch may be replayed after a restart."""
    writer = stream.writeStream.outputMode("update").foreachBatch(handler)
    schedule.run(writer, get_checkpoint_path(workspace, job_name))


def upsert_aggregate(
    workspace: Workspace, table: Table, aggregate: DataFrame, schedule: Schedule
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregation into a table; return that table."""
    output_table = workspace.versioned(table)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        # No commit label: Spark saves a batch's state only if the batch is computed, so a replay
        # must be written again. The rows are running totals, so the upsert is idempotent.
        output_table.upsert(updates)

    for_each_batch(workspace, table.name, aggregate, upsert_batch, schedule)
    return output_table.read()
