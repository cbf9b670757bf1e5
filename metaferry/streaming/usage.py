"""Daily source catalog usage per project, updated incrementally from the exported log only."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from metaferry import files
from metaferry.functions.audit import DEFAULT_FILTER, AuditFilter
from metaferry.operators import access
from metaferry.operators.skew import repartition_for_write
from metaferry.runtime import run_in_parallel
from metaferry.sources.inputs import Inputs
from metaferry.sources.tables import BIGINT, DATE, EXPORTED_LOG, STRING, Table, struct
from metaferry.sources.workspace import Workspace, folder_name
from metaferry.streaming.audit import export_audit_log
from metaferry.streaming.runner import AVAILABLE_NOW, Schedule

_COUNTS = {
    "call_count": "sum(calls)",
    "write_count": "sum(writes)",
    "failed_count": "sum(failures)",
    "principal_count": "count(DISTINCT principal)",
    "resource_count": "count(DISTINCT root)",
}

DAILY_USAGE = Table(
    "daily_usage",
    struct(
        log_date=DATE,
        project_id=STRING,
        resource_type=STRING,
        **dict.fromkeys(_COUNTS, BIGINT)
    ),
)


def aggregate_daily_usage(entries: DataFrame) -> DataFrame:
    """Deduplicate filtered log entries and aggregate usage by date, project and resource type."""
    group_columns = ["log_date", "project_id", "resource_type"]
    return (
        access.deduplicate_entries(access.flatten(entries))
        .groupBy(*group_columns, "principal", "root")
        .agg(
            count("*").alias("calls"),
            count_if("is_write").alias("writes"),
            count_if("is_failure").alias("failures"),
        )
        .groupBy(*group_columns)
        .agg(*(expr(expression).alias(name) for name, expression in _COUNTS.items()))
    )


def daily_usage_from_export(
    workspace: Workspace,
    checkpoint_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    audit_filter: AuditFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Export new log entries and recompute the daily usage report for the affected dates.

    The report streams from the export with its own checkpoint, so no data is lost if the job
    stops between the two. Each affected date is recomputed in full, so replays are idempotent
    and late entries update the correct partition.
    """
    checkpoint_root = checkpoint_dir or workspace.path("checkpoints")

    def run_export(export_schedule: Schedule) -> None:
        export_audit_log(
            workspace,
            files.join(checkpoint_root, EXPORTED_LOG.name),
            export_schedule,
            audit_filter,
        )

    def recompute_partitions(batch: DataFrame, batch_id: int) -> None:
        # Safe to collect: there is one value per date, regardless of the row count.
        days = [day for (day,) in batch.distinct().collect()]
        entries = Inputs(workspace).exported_log.where(col("log_date").isin(days))
        report = repartition_for_write(aggregate_daily_usage(entries), "log_date")
        workspace.write_partitions(folder_name(DAILY_USAGE), report, ["log_date"])

    def run_report() -> None:
        reader = workspace.spark.readStream.schema(EXPORTED_LOG.schema)
        log_dates = reader.parquet(workspace.path(EXPORTED_LOG.name)).select("log_date")
        writer = log_dates.writeStream.foreachBatch(recompute_partitions)
        schedule.run(writer, files.join(checkpoint_root, DAILY_USAGE.name))

    run_export(Schedule(max_files_per_batch=schedule.max_files_per_batch))
    if schedule.interval:
        run_in_parallel(workspace.spark, partial(run_export, schedule), run_report)
    else:
        run_report()
    return workspace.read_output(folder_name(DAILY_USAGE), DAILY_USAGE.schema)
