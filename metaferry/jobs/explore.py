"""Run ad hoc Spark SQL queries against a workspace."""

from contextlib import suppress

from pyspark.sql import DataFrame

from metaferry.errors import MissingTablesError
from metaferry.jobs.summaries import DAILY_SKETCHES
from metaferry.jobs.views import (
    register_analytics_views,
    build_resource_view,
    resource_view_name,
)
from metaferry.model import KINDS
from metaferry.sources import tables
from metaferry.sources.inputs import Inputs
from metaferry.sources.workspace import Workspace
from metaferry.streaming.audit import HOURLY_CALLS, PRINCIPAL_SUMMARY
from metaferry.streaming.inventory import RESOURCE_INVENTORY
from metaferry.streaming.usage import DAILY_USAGE

_SUMMARY_TABLES = (
    HOURLY_CALLS,
    PRINCIPAL_SUMMARY,
    RESOURCE_INVENTORY,
    DAILY_SKETCHES,
    DAILY_USAGE,
)


def register_all(workspace: Workspace) -> None:
    """Register the workspace's existing tables and views as temp views in the current session."""
    existing_tables = [
        table for table in (*tables.ALL, *_SUMMARY_TABLES) if workspace.exists(table)
    ]
    for table in existing_tables:
        workspace.read(table).createOrReplaceTempView(table.name)
    for kind in KINDS:
        if (
            tables.SNAPSHOTS[kind] in existing_tables
            and tables.MAPPINGS[kind] in existing_tables
        ):
            build_resource_view(workspace, kind).createOrReplaceTempView(
                resource_view_name(kind)
            )
    with suppress(MissingTablesError):
        Inputs(workspace).exported_log.createOrReplaceTempView(tables.EXPORTED_LOG.name)
    register_analytics_views(workspace)


def sql(workspace: Workspace, query: str) -> DataFrame:
    """Run a Spark SQL query over the workspace's tables and views."""
    register_all(workspace)
    return workspace.spark.sql(query)
