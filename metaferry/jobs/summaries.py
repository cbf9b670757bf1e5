"""Aggregate long histories into small summary tables for downstream queries."""

from datetime import date

from pyspark.sql import DataFrame

from metaferry.functions.audit import DEFAULT_FILTER, AuditFilter
from metaferry.reports import estimates
from metaferry.reports.history import build_state_periods
from metaferry.sources.inputs import Inputs
from metaferry.sources.tables import BINARY, DATE, Table, struct
from metaferry.sources.workspace import Workspace

DAILY_SKETCHES = Table(
    "daily_activity_sketches",
    struct(log_date=DATE, principals=BINARY, resources=BINARY),
    key=("log_date",),
)


def resource_state_history(workspace: Workspace, run_date: date) -> DataFrame:
    """Write the validity period of each resource state, for point-in-time lookups."""
    periods_df = build_state_periods(Inputs(workspace).resource_rows, run_date)
    return workspace.write("resource_state_history", periods_df)


def approx_rolling_activity(
    workspace: Workspace,
    window_days: int = 7,
    since: date | None = None,
    audit_filter: AuditFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Store daily activity sketches and use them to estimate activity over trailing windows.

    New sketches are merged into the stored ones, so history outlives log retention. An
    incremental run only needs to read the log ``since`` the last day that may have changed.
    """
    store = workspace.versioned(DAILY_SKETCHES)
    new_df = estimates.daily_activity_sketches(
        Inputs(workspace, since=since).log, audit_filter
    )
    merged_df = store.replace(
        estimates.merge_daily_sketches(store.read().union(new_df))
    )
    return estimates.rolling_activity(merged_df, window_days)
