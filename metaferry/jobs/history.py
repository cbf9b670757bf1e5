"""Add a daily gather run to the stored history and report row counts for reconciliation."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from metaferry.jobs.views import register_resource_view, resource_view_name
from metaferry.jobs.workflows import daily_gather_run, gather_run_name
from metaferry.model import KINDS, Kind, Scope
from metaferry.runtime import run_in_parallel, union_all
from metaferry.sources import tables
from metaferry.sources.tables import SNAPSHOT_DATE, Table
from metaferry.sources.workspace import Workspace

_STORED_TABLES = (
    tables.PROJECT_SNAPSHOTS,
    *tables.SNAPSHOTS.values(),
    *tables.MAPPINGS.values(),
    tables.IAM_POLICIES,
)


def extend_stored_history(
    workspace: Workspace,
    scope: str,
    run_date: date,
    append: str | None = None,
    legacy_keys: bool = False,
    include_orphans: bool = False,
) -> DataFrame:
    """Run the daily gather workflow on the stored tables and register both shared resource views.

    Returns row counts before and after the run per table or view and snapshot date, plus the
    number of rows still unmapped in each view. Restarts and reruns report the same counts.
    See ``daily_gather_run`` for the options.
    """
    run_id = gather_run_name(Scope.parse(scope), run_date, append)
    counts_before = workspace.write_once(
        f"runs/{run_id}/row_counts", _count_stored_rows(workspace)
    )
    options = {
        "append": append,
        "legacy_keys": legacy_keys,
        "include_orphans": include_orphans,
    }
    daily_gather_run(workspace, scope, run_date, **options)
    counts_after = _count_stored_rows(workspace)
    return (
        counts_before.withColumn("is_after", lit(False))
        .union(counts_after.withColumn("is_after", lit(True)))
        .groupBy("object_name", SNAPSHOT_DATE)
        .agg(
            expr("sum(if(is_after, 0, row_count)) AS rows_before"),
            expr("sum(if(is_after, row_count, 0)) AS rows_after"),
            expr("sum(unmapped * int(is_after)) AS unmapped_after"),
        )
    )


def _count_stored_rows(workspace: Workspace) -> DataFrame:
    def count_table_rows(table: Table) -> DataFrame:
        return _count_rows_by_date(
            table.name, workspace.read_or_empty(table), "bigint(NULL)"
        )

    def count_view_rows(kind: Kind) -> DataFrame:
        view = register_resource_view(workspace, kind)
        unmapped_sql = "count_if(target_resource_name IS NULL)"
        return _count_rows_by_date(
            f"{resource_view_name(kind)}_view", view, unmapped_sql
        )

    count_tasks = [partial(count_table_rows, table) for table in _STORED_TABLES]
    count_tasks += [partial(count_view_rows, kind) for kind in KINDS]
    return union_all(run_in_parallel(workspace.spark, *count_tasks))


def _count_rows_by_date(name: str, df: DataFrame, unmapped_sql: str) -> DataFrame:
    date_sql = SNAPSHOT_DATE if SNAPSHOT_DATE in df.columns else "date(NULL)"
    return df.groupBy(
        lit(name).alias("object_name"), expr(date_sql).alias(SNAPSHOT_DATE)
    ).agg(count("*").alias("row_count"), expr(unmapped_sql).alias("unmapped"))
