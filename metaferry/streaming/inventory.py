"""Incrementally aggregate snapshot rows into the current state of every resource."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metaferry.model import KINDS, RESOURCE_KEY, TAG_TEMPLATE, TARGET
from metaferry.operators.resources import filter_as_of
from metaferry.runtime import union_all
from metaferry.sources.snapshots import to_resource_rows
from metaferry.sources.tables import BOOLEAN, DATE, SNAPSHOTS, STRING, Table, struct
from metaferry.sources.workspace import Workspace
from metaferry.streaming.runner import AVAILABLE_NOW, Schedule, upsert_aggregate

RESOURCE_INVENTORY = Table(
    "resource_inventory",
    struct(
        kind=STRING,
        resource_name=STRING,
        first_seen=DATE,
        last_seen=DATE,
        first_transferred=DATE,
        is_transferred=BOOLEAN,
        is_public=BOOLEAN,
    ),
    key=tuple(RESOURCE_KEY),
)


def aggregate_inventory(resource_rows: DataFrame) -> DataFrame:
    """Return each resource's first-seen, last-seen and first-transfer dates and latest state.

    Only min and max dates are aggregated, so duplicates and arrival order don't affect the result.
    A flag is true if the latest date on which it was set is the resource's last-seen date.
    """
    transferred_filter = f"FILTER (WHERE managing_system = '{TARGET}')"
    return (
        resource_rows.groupBy(*RESOURCE_KEY)
        .agg(
            expr("min(created_at) AS first_seen"),
            expr("max(created_at) AS last_seen"),
            expr(f"min(created_at) {transferred_filter} AS first_transferred"),
            expr(f"max(created_at) {transferred_filter} AS last_transferred"),
            expr("max(created_at) FILTER (WHERE is_publicly_readable) AS last_public"),
        )
        .selectExpr(
            *RESOURCE_KEY,
            "first_seen",
            "last_seen",
            "first_transferred",
            "last_transferred <=> last_seen AS is_transferred",
            f"if(kind = '{TAG_TEMPLATE.name}', last_public <=> last_seen, NULL) AS is_public",
        )
    )


def stream_resource_inventory(
    workspace: Workspace, run_date: date, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a table with one current row per resource as snapshot files arrive."""
    resource_rows = union_all(
        to_resource_rows(schedule.open(workspace, SNAPSHOTS[kind]), kind)
        for kind in KINDS
    )
    inventory = aggregate_inventory(filter_as_of(resource_rows, run_date))
    return upsert_aggregate(workspace, RESOURCE_INVENTORY, inventory, schedule)
