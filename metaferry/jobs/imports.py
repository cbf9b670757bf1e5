"""Import tables from the input folders into the output folder, where later jobs update them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from metaferry.jobs.views import refresh_resource_views
from metaferry.operators.skew import repartition_for_write, lookup_join
from metaferry.runtime import run_in_parallel, union_all
from metaferry.sources import tables
from metaferry.sources.snapshots import read_output_snapshots
from metaferry.sources.tables import SNAPSHOT_DATE, Table
from metaferry.sources.workspace import ADOPTED, Workspace


def import_stored_tables(workspace: Workspace) -> DataFrame:
    """Copy the existing snapshots, mappings and policies into the output folder.

    Jobs can read these directly from the input folders. Importing removes that dependency and
    partitions the snapshots by date, so the latest can be found without a scan. Existing dates
    are preserved and the import is idempotent. Returns the row count of each table.
    """
    input_workspace = _get_input_workspace(workspace)
    merge_strategies = {
        **dict.fromkeys(
            [tables.PROJECT_SNAPSHOTS, *tables.SNAPSHOTS.values()],
            _import_missing_dates,
        ),
        **dict.fromkeys(tables.MAPPINGS.values(), _merge_distinct_rows),
        tables.IAM_POLICIES: _append_once,
    }

    def import_table(table: Table) -> DataFrame:
        stored_df = merge_strategies[table](
            workspace, table, input_workspace.read_or_empty(table)
        )
        return stored_df.selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )

    import_tasks = [partial(import_table, table) for table in merge_strategies]
    row_count_dfs = run_in_parallel(workspace.spark, *import_tasks)
    refresh_resource_views(workspace)
    return union_all(row_count_dfs)


def reload_catalog(workspace: Workspace) -> DataFrame:
    """Overwrite the source catalog state in the output folder with the input export.

    Once a job has modified the catalog, later jobs read the state it stored. Reload when a new
    export includes those modifications, so that jobs also pick up any external changes.
    """
    export_df = _get_input_workspace(workspace).read(tables.SOURCE_CATALOG)
    return workspace.versioned(tables.SOURCE_CATALOG).replace(export_df.distinct())


def _get_input_workspace(workspace: Workspace) -> Workspace:
    return Workspace(workspace.spark, workspace.input_dirs)


def _import_missing_dates(
    workspace: Workspace, table: Table, rows: DataFrame
) -> DataFrame:
    """Import missing or incomplete date partitions, preserving rows appended by consumers."""
    output_name = workspace.continued(table)
    new_df = table.conform(rows).where(
        ~col(SNAPSHOT_DATE).isin(workspace.claimed_dates(table))
    )
    stored_df = workspace.read_days(output_name, table.schema, SNAPSHOT_DATE, new_df)
    merged_df = new_df.union(
        lookup_join(stored_df, new_df, new_df.columns, "left_anti")
    )
    workspace.write_partitions(
        output_name, repartition_for_write(merged_df, SNAPSHOT_DATE), [SNAPSHOT_DATE]
    )
    # Safe to collect: one value per calendar day, regardless of the row count.
    for (snapshot_date,) in new_df.select(SNAPSHOT_DATE).distinct().collect():
        workspace.claim_date(table, snapshot_date)
    return read_output_snapshots(workspace, table)


def _merge_distinct_rows(
    workspace: Workspace, table: Table, rows: DataFrame
) -> DataFrame:
    store = workspace.versioned(table)
    label = None if store.has(ADOPTED) else ADOPTED
    return store.replace(store.read().union(rows).distinct(), label)


def _append_once(workspace: Workspace, table: Table, rows: DataFrame) -> DataFrame:
    store = workspace.versioned(table)
    if not rows.isEmpty():
        store.append(rows, ADOPTED)
    return store.read()
