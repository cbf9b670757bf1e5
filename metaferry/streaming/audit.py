"""Streaming jobs over the audit log. None uses a watermark, so late entries are never dropped."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name

from metaferry.functions.audit import DEFAULT_FILTER, AuditFilter
from metaferry.functions.basics import HOUR, utc_day, utc_floor
from metaferry.operators import access
from metaferry.operators.resources import get_first_transfer_dates
from metaferry.operators.skew import lookup_join
from metaferry.runtime import materialize
from metaferry.sources.inputs import Inputs
from metaferry.sources.tables import (
    AUDIT_LOG,
    BIGINT,
    CALL_FILES,
    CALLS,
    DATE,
    EXPORTED_LOG,
    STRING,
    TIMESTAMP,
    Table,
    struct,
)
from metaferry.sources.workspace import Workspace, folder_name
from metaferry.streaming.journal import BATCH_ID, Journal
from metaferry.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    get_checkpoint_path,
    for_each_batch,
    upsert_aggregate,
)

INTERACTIONS = Table(
    "resource_interactions",
    struct(log_date=DATE, **dict.fromkeys(access.INTERACTION_COLUMNS, STRING)),
)

PRINCIPAL_SUMMARY = Table(
    "principal_summary",
    struct(principal=STRING, **dict.fromkeys(access.SUMMARY_COUNTS, BIGINT)),
    key=("principal",),
)

_HOURLY_COUNTS = ("call_count", "write_count", "failed_count")
HOURLY_CALLS = Table(
    "hourly_calls",
    struct(
        hour_start=TIMESTAMP,
        resource_type=STRING,
        **dict.fromkeys(_HOURLY_COUNTS, BIGINT),
    ),
    key=("hour_start", "resource_type"),
)


def export_audit_log(
    workspace: Workspace,
    checkpoint_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    audit_filter: AuditFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Export the source catalog's tracked entries, with all fields, to a date-partitioned table."""
    tracked = access.filter_tracked_entries(
        schedule.open(workspace, AUDIT_LOG), audit_filter
    )
    with_log_date = tracked.withColumn("log_date", utc_day("event_time"))
    return _append_by_day(
        workspace, EXPORTED_LOG, with_log_date, schedule, checkpoint_dir
    )


def store_calls(workspace: Workspace, schedule: Schedule = AVAILABLE_NOW) -> DataFrame:
    """Maintain a flattened, deduplicated table of source catalog calls, partitioned by date.

    Deduplication shuffles the whole log and dominates the cost of most usage reports. Once this
    table exists, the reports read it instead, plus any log files that have arrived since.
    """
    raw_calls = CALLS.conform(
        access.flatten_tracked_entries(schedule.open(workspace, AUDIT_LOG))
    )
    journal = Journal(
        workspace, folder_name(CALLS), CALLS.schema, access.ENTRY_KEY, "log_date"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        journal.add(batch.drop("log_file"), batch_id)
        processed_files = batch.select("log_file").distinct()
        workspace.write(
            f"{folder_name(CALL_FILES)}/{BATCH_ID}={batch_id}", processed_files
        )

    stream = raw_calls.withColumn("log_file", input_file_name())
    for_each_batch(workspace, CALLS.name, stream, write_batch, schedule)
    return journal.read()


def refresh_interactions(
    workspace: Workspace,
    schedule: Schedule = AVAILABLE_NOW,
    audit_filter: AuditFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Append the permission checks from new log files to the interactions table."""
    tracked = access.filter_tracked_entries(
        schedule.open(workspace, AUDIT_LOG), audit_filter
    )
    return _append_by_day(
        workspace,
        INTERACTIONS,
        access.extract_interactions(tracked, "log_date"),
        schedule,
    )


def read_interactions(workspace: Workspace) -> DataFrame:
    """Read the interactions table as of the last refresh."""
    return workspace.read_output(INTERACTIONS.name, INTERACTIONS.schema)


def stream_access_summary(
    workspace: Workspace,
    schedule: Schedule = AVAILABLE_NOW,
    audit_filter: AuditFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Incrementally update the table of interaction counts per principal."""
    tracked = access.filter_tracked_entries(
        schedule.open(workspace, AUDIT_LOG), audit_filter
    )
    summary = access.access_summary(access.extract_interactions(tracked))
    return upsert_aggregate(workspace, PRINCIPAL_SUMMARY, summary, schedule)


def stream_hourly_calls(
    workspace: Workspace,
    schedule: Schedule = AVAILABLE_NOW,
    audit_filter: AuditFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Maintain call counts per hour and resource type, updating past hours for late data."""
    columns = (*access.ENTRY_KEY, "log_date", "resource_type", "is_write", "is_failure")
    audit_log = schedule.open(workspace, AUDIT_LOG)
    raw_calls = access.flatten_tracked_entries(audit_log, audit_filter).select(*columns)
    journal = Journal(
        workspace, "journals/hourly", raw_calls.schema, access.ENTRY_KEY, "log_date"
    )
    hourly_table = workspace.versioned(HOURLY_CALLS)

    def update_hourly_counts(batch: DataFrame, batch_id: int) -> None:
        new_calls = journal.add(batch, batch_id).select(
            utc_floor("event_time", HOUR).alias("hour_start"),
            "resource_type",
            expr("1L AS call_count"),
            expr("bigint(is_write) AS write_count"),
            expr("bigint(is_failure) AS failed_count"),
        )
        by_hour = hourly_table.read().unionByName(new_calls).groupBy(*HOURLY_CALLS.key)
        # The table has at most five rows per hour, so rewriting it is cheaper than merging.
        totals = by_hour.agg(
            *(F.sum(column).alias(column) for column in _HOURLY_COUNTS)
        )
        hourly_table.replace(totals, f"batch-{batch_id}")

    for_each_batch(
        workspace, HOURLY_CALLS.name, raw_calls, update_hourly_counts, schedule
    )
    return hourly_table.read()


def stream_transferred_write_alerts(
    workspace: Workspace,
    run_date: date,
    schedule: Schedule = AVAILABLE_NOW,
    audit_filter: AuditFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Store one alert for each source catalog write to an already transferred resource.

    Transferred resources are read-only in the source catalog, so such a write means the caller
    has not migrated to the target API. Writes on the transfer date are excluded because
    snapshots don't record the time of the transfer.
    """
    transfers = materialize(
        get_first_transfer_dates(Inputs(workspace).resource_rows, run_date)
    )
    detail_columns = ("principal", "method_name", "status_code", "log_date")
    writes = (
        access.flatten_tracked_entries(
            schedule.open(workspace, AUDIT_LOG), audit_filter
        )
        .where("is_write")
        .selectExpr(*access.ENTRY_KEY, "root AS resource_name", *detail_columns)
    )

    def to_alerts(df: DataFrame) -> DataFrame:
        alerts = lookup_join(df, transfers, "resource_name", "inner").where(
            "log_date > transferred_on"
        )
        return alerts.select(
            "insert_id",
            "event_time",
            "resource_name",
            "transferred_on",
            *detail_columns,
        )

    job_name = "transferred_write_alerts"
    journal = Journal(
        workspace, job_name, to_alerts(writes).schema, access.ENTRY_KEY, "log_date"
    )

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        journal.add(to_alerts(batch), batch_id)

    for_each_batch(workspace, job_name, writes, write_alerts, schedule)
    return journal.read().drop("log_date")


def _append_by_day(
    workspace: Workspace,
    table: Table,
    stream: DataFrame,
    schedule: Schedule,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Append to a date-partitioned file sink, whose commit log guarantees exactly-once writes."""
    writer = stream.writeStream.format("parquet").partitionBy("log_date")
    writer = writer.option("path", workspace.path(table.name))
    schedule.run(writer, checkpoint_dir or get_checkpoint_path(workspace, table.name))
    return workspace.read_output(table.name, table.schema)
