"""Load workspace tables as the input DataFrames that operators and reports expect."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from metaferry import files
from metaferry.errors import MissingTablesError
from metaferry.functions.audit import DEFAULT_FILTER, AuditFilter
from metaferry.functions.basics import utc_midnight
from metaferry.model import KINDS, Kind
from metaferry.operators import access
from metaferry.operators.skew import filter_by_keys, lookup_join
from metaferry.runtime import run_in_parallel, union_all
from metaferry.sources import snapshots, tables
from metaferry.sources.formats import read_files
from metaferry.sources.workspace import Workspace


def today() -> date:
    """Return the current UTC date, which is the default run date."""
    return datetime.now(timezone.utc).date()


def to_mapping_rows(mapping_df: DataFrame, kind: Kind) -> DataFrame:
    """Give a kind's name mappings the resource join keys, ``kind`` and ``resource_name``."""
    return mapping_df.selectExpr(
        f"'{kind.name}' AS kind",
        "source_resource_name AS resource_name",
        "target_resource_name",
    )


@dataclass(frozen=True)
class Inputs:
    """Lazily loaded input tables as of a run date.

    Each kind has its own snapshot and mapping table. These are unioned with a ``kind`` column
    so that a single join or aggregation covers all kinds.

    ``since`` sets the start date of the log and snapshot histories, letting scans skip older data.
    It does not apply to the latest snapshots. ``audit_filter`` selects the entries that count as
    calls. ``from_export`` reads the log from its filtered export. ``include_orphans`` includes
    projects named explicitly in a scope even if they belong to no organization.
    """

    workspace: Workspace
    run_date: date = field(default_factory=today)
    kinds: Sequence[Kind] = KINDS
    since: date | None = None
    audit_filter: AuditFilter = DEFAULT_FILTER
    from_export: bool = False
    include_orphans: bool = False

    def __post_init__(self):
        if not self.kinds or len(set(self.kinds)) < len(self.kinds):
            raise ValueError("kinds must name at least one kind, and none twice")

    @cached_property
    def service_records(self) -> DataFrame:
        """The inventory export: one row per project and enabled service."""
        return self.workspace.read(tables.SERVICE_RECORDS)

    @cached_property
    def nodes(self) -> DataFrame:
        """The organizations, folders and projects, each with its parent."""
        return self.workspace.read(tables.HIERARCHY_NODES)

    @cached_property
    def source_catalog(self) -> DataFrame:
        """The current state of the source catalog."""
        return self.workspace.read(tables.SOURCE_CATALOG)

    @cached_property
    def target_catalog(self) -> DataFrame:
        """The current state of the target catalog."""
        return self.workspace.read(tables.TARGET_CATALOG)

    @cached_property
    def policies(self) -> DataFrame:
        """The IAM policies collected so far."""
        return self.workspace.read(tables.IAM_POLICIES)

    @cached_property
    def log(self) -> DataFrame:
        """The raw audit log, or its export if ``from_export`` is set."""
        if self.from_export:
            return self.exported_log.drop("log_date")
        return self._since_midnight(self.workspace.read(tables.AUDIT_LOG))

    @cached_property
    def exported_log(self) -> DataFrame:
        """The output of ``export_audit_log``. Filter on ``log_date`` for partition pruning."""
        spark = self.workspace.spark
        table = tables.EXPORTED_LOG
        for directory in (self.workspace.output_dir, *self.workspace.input_dirs):
            if files.exists(spark, path := files.join(directory, table.name)):
                return self._recent(
                    spark.read.schema(table.schema).parquet(path), "log_date"
                )
        raise MissingTablesError([table.name])

    @cached_property
    def calls(self) -> DataFrame:
        """Deduplicated API calls to the source catalog.

        Combines the calls persisted by ``store_calls`` with those in log files it hasn't
        processed yet, so the result is complete even if the persisted table is stale.
        """
        is_stored = self.audit_filter == DEFAULT_FILTER and self.workspace.exists(
            tables.CALL_FILES
        )
        if self.from_export or not is_stored:
            return access.calls(self.log, self.audit_filter)
        # Safe to collect: one value per log file, the same size as Spark's own file listing.
        processed_files = {
            name for (name,) in self.workspace.read(tables.CALL_FILES).collect()
        }
        log_files = set(self.workspace.read(tables.AUDIT_LOG).inputFiles())
        if not processed_files & log_files:
            return access.calls(self.log)
        stored_df = self._recent(self.workspace.read(tables.CALLS), "log_date")
        if log_files <= processed_files:
            return stored_df
        ((path, _),) = self.workspace.layers(tables.AUDIT_LOG)
        new_files = map(unquote, sorted(log_files - processed_files))
        log_df = read_files(
            self.workspace.spark, path, tables.AUDIT_LOG.schema, *new_files
        )
        new_df = access.calls(self._since_midnight(log_df))
        duplicates_df = filter_by_keys(
            stored_df.select(*access.ENTRY_KEY), new_df.select(*access.ENTRY_KEY)
        )
        return stored_df.union(
            lookup_join(new_df, duplicates_df, access.ENTRY_KEY, "left_anti")
        )

    @cached_property
    def messages(self) -> DataFrame:
        """All task queue messages, including redeliveries."""
        return self.workspace.read(tables.TASK_MESSAGES)

    @cached_property
    def project_rows(self) -> DataFrame:
        """The project snapshot history."""
        return self._recent(self.workspace.read(tables.PROJECT_SNAPSHOTS))

    @cached_property
    def latest_projects(self) -> DataFrame:
        """The latest project snapshot on or before the run date."""
        return snapshots.read_latest(
            self.workspace, tables.PROJECT_SNAPSHOTS, self.run_date
        )

    @cached_property
    def resource_rows(self) -> DataFrame:
        """The resource snapshot history."""
        return self._recent(self._stack(self.workspace.read))

    @cached_property
    def latest_rows(self) -> DataFrame:
        """The latest snapshot of each kind on or before the run date."""
        return self._stack(
            partial(snapshots.read_latest, self.workspace, run_date=self.run_date)
        )

    @cached_property
    def newest_rows(self) -> DataFrame:
        """The latest snapshot of each kind, even if it is dated after the run date."""
        return self._stack(partial(snapshots.read_newest, self.workspace))

    @cached_property
    def mappings(self) -> DataFrame:
        """The name mappings as ``kind``, ``resource_name`` and ``target_resource_name``."""
        return union_all(
            to_mapping_rows(self.workspace.read(tables.MAPPINGS[kind]), kind)
            for kind in self.kinds
        )

    def _since_midnight(self, df: DataFrame) -> DataFrame:
        return (
            df.where(col("event_time") >= utc_midnight(self.since))
            if self.since
            else df
        )

    def _recent(self, df: DataFrame, date_col: str = tables.SNAPSHOT_DATE) -> DataFrame:
        return df.where(col(date_col) >= self.since) if self.since else df

    def _stack(self, read_table: Callable[[tables.Table], DataFrame]) -> DataFrame:
        readers = [partial(read_table, tables.SNAPSHOTS[kind]) for kind in self.kinds]
        snapshot_dfs = run_in_parallel(self.workspace.spark, *readers)
        return union_all(map(snapshots.to_resource_rows, snapshot_dfs, self.kinds))
