"""Read and write date-partitioned snapshot tables."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from metaferry import files
from metaferry.errors import MissingSnapshotError
from metaferry.model import Kind
from metaferry.operators.skew import repartition_for_write, filter_by_keys, lookup_join
from metaferry.runtime import cached, empty_frame, union_all
from metaferry.sources.formats import read_files
from metaferry.sources.tables import SNAPSHOT_DATE, Table
from metaferry.sources.workspace import Workspace, folder_name

# Earlier dates are placeholders, not snapshots.
MIN_SNAPSHOT_DATE = date(1990, 1, 2)


def read_latest(workspace: Workspace, table: Table, run_date: date) -> DataFrame:
    """Read the latest non-empty snapshot on or before ``run_date``, for use as job input."""
    df = _read_latest_between(workspace, table, date.min, run_date)
    if df is None:
        raise MissingSnapshotError(table.name, run_date)
    return df


def read_newest(workspace: Workspace, table: Table) -> DataFrame:
    """Read the latest snapshot as views show it, including future dates. Empty if none exists."""
    df = _read_latest_between(workspace, table, MIN_SNAPSHOT_DATE, date.max)
    return empty_frame(workspace.spark, table.schema) if df is None else df


def write_snapshot(
    workspace: Workspace,
    table: Table,
    rows: DataFrame,
    created_at: date,
    append: str | None = None,
) -> DataFrame:
    """Write and return the snapshot for ``created_at``, creating the table if needed.

    Overwrites that date's partition even if ``rows`` is empty; other partitions are unchanged.
    Pass a run name as ``append`` to also keep the rows the partition held before that run.
    Restarting the run does not create duplicates.
    """
    partition = f"{SNAPSHOT_DATE}={created_at}"
    rows = table.conform(rows.withColumn(SNAPSHOT_DATE, _date_literal(created_at)))
    if append:
        existing_df = workspace.read_or_empty(table).where(
            _snapshot_date_between(created_at, created_at)
        )
        backup_name = (
            f"runs/{files.validate_name(append)}/before/{table.name}-{created_at}"
        )
        rows = rows.union(workspace.write_once(backup_name, existing_df))
    name = workspace.continued(table)
    old_files = files.list_dir(workspace.spark, workspace.path(name, partition))
    workspace.write_partitions(name, rows, [SNAPSHOT_DATE])
    # With an empty DataFrame, dynamic overwrite neither creates nor replaces the partition.
    if files.list_dir(workspace.spark, workspace.path(name, partition)) == old_files:
        workspace.write(f"{name}/{partition}", rows.drop(SNAPSHOT_DATE).limit(0))
    workspace.claim_date(table, created_at)
    return workspace.read_partitions(name, table.schema, partition)


def read_output_snapshots(workspace: Workspace, table: Table) -> DataFrame:
    """Read all of a table's snapshots from the output directory. Empty if none exist."""
    return workspace.read_output(folder_name(table), table.schema)


def append_missing_rows(workspace: Workspace, table: Table, rows: DataFrame) -> None:
    """Idempotently append any ``rows`` not yet stored. They must be distinct and dated."""
    name = workspace.continued(table)
    rows = table.conform(rows)
    existing_df = filter_by_keys(
        workspace.read_days(name, table.schema, SNAPSHOT_DATE, rows), rows
    )
    missing_df = lookup_join(rows, existing_df, table.schema.names, "left_anti")
    workspace.append(
        name, repartition_for_write(missing_df, SNAPSHOT_DATE), [SNAPSHOT_DATE]
    )


def upsert_rows(
    workspace: Workspace, table: Table, rows: DataFrame, key: Sequence[str]
) -> None:
    """Idempotently upsert dated ``rows`` by ``key``.

    A partition is rewritten only if an existing row changes. Otherwise new rows are appended.
    """
    name = workspace.continued(table)
    with cached(table.conform(rows)) as rows:
        existing_df = workspace.read_days(name, table.schema, SNAPSHOT_DATE, rows)
        stale_df = lookup_join(
            filter_by_keys(existing_df, rows.select(*key)),
            rows,
            rows.columns,
            "left_anti",
        )
        affected_partitions_df = workspace.read_days(
            name, table.schema, SNAPSHOT_DATE, stale_df
        )
        if affected_partitions_df.inputFiles():
            unmatched_df = lookup_join(
                affected_partitions_df, rows.select(*key), key, "left_anti"
            )
            merged_df = filter_by_keys(rows, stale_df.select(SNAPSHOT_DATE)).union(
                unmatched_df
            )
            workspace.write_partitions(
                name, repartition_for_write(merged_df, SNAPSHOT_DATE), [SNAPSHOT_DATE]
            )
        append_missing_rows(workspace, table, rows)


def to_resource_rows(
    snapshot: DataFrame, kind: Kind, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert a kind's snapshot to the resource schema shared by both kinds."""
    visibility = (
        "is_publicly_readable" if kind.has_visibility else "CAST(NULL AS BOOLEAN)"
    )
    return snapshot.selectExpr(
        f"'{kind.name}' AS kind",
        "resource_name",
        "project_id",
        "location",
        f"{kind.id_column} AS resource_id",
        "managing_system",
        f"{visibility} AS is_publicly_readable",
        SNAPSHOT_DATE,
        *keep,
    )


def to_snapshot_rows(resources_df: DataFrame, kind: Kind) -> DataFrame:
    """Filter to one kind and restore its snapshot columns, preserving any extra columns."""
    df = resources_df.where(col("kind") == kind.name).drop("kind")
    df = df.withColumnRenamed("resource_id", kind.id_column)
    return df if kind.has_visibility else df.drop("is_publicly_readable")


def _read_latest_between(
    workspace: Workspace, table: Table, start: date, end: date
) -> DataFrame | None:
    """Read the latest snapshot in a date range, unioned across all layers that contain it."""
    dfs_by_date = defaultdict(list)
    for path, predicate in workspace.layers(table):
        if latest := _read_latest_from_path(
            workspace, table, path, predicate, start, end
        ):
            start, df = latest
            dfs_by_date[start].append(df)
    return union_all(dfs_by_date[start]) if dfs_by_date else None


def _read_latest_from_path(
    workspace: Workspace,
    table: Table,
    path: str,
    predicate: str,
    start: date,
    end: date,
) -> tuple[date, DataFrame] | None:
    """Return one layer's latest date in range and its rows, without scanning older partitions."""
    partition_dirs = files.glob_paths(
        workspace.spark, files.join(path, f"{SNAPSHOT_DATE}=????-??-??")
    )
    partitions = {date.fromisoformat(d.rsplit("=", 1)[1]): d for d in partition_dirs}
    if not partitions:
        df = read_files(workspace.spark, path, table.schema).where(predicate)
        (day,) = (
            df.where(_snapshot_date_between(start, end))
            .agg(F.max(SNAPSHOT_DATE))
            .first()
        )
        return day and (day, df.where(col(SNAPSHOT_DATE) == _date_literal(day)))
    for day, partition_dir in reversed(partitions.items()):
        if start <= day <= end:
            df = read_files(workspace.spark, path, table.schema, partition_dir).where(
                predicate
            )
            if (table in workspace.pinned_tables and day == end) or not df.isEmpty():
                return day, df
    return None


def _snapshot_date_between(start: date, end: date) -> Column:
    return col(SNAPSHOT_DATE).between(_date_literal(start), _date_literal(end))


def _date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")
