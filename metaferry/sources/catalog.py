"""Publish views to the Spark catalog so that any session sharing it can query them."""

import hashlib
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from metaferry import files
from metaferry.sources.formats import FORMAT_OPTIONS, read_files
from metaferry.sources.tables import Table
from metaferry.sources.versioned import DELETE, UPSERT, VersionedTable
from metaferry.sources.workspace import Workspace

# Replacing a view is not atomic, so other threads must not look it up mid-replacement.
_VIEW_DEFINITION_LOCK = threading.Lock()


def publish_view(
    workspace: Workspace,
    name: str,
    build_query: Callable[[Callable[[Table], str]], str],
) -> DataFrame:
    """Create or replace a view in the current database and return it.

    ``build_query`` receives a function that returns a SQL subquery for any workspace table. The
    underlying files are registered as external tables. Sessions cache file listings, so a table
    gets a new name when its files change, which avoids a refresh in every session. A dry run
    creates ``dry_run_<name>`` and leaves the real view unchanged.
    """
    spark = workspace.spark
    marker_path = workspace.path("views", name)
    if workspace.is_dry_run:
        name = f"dry_run_{name}"
    external_tables = _ExternalTables(workspace, f"metaferry_part_of_{name}_")
    view_sql = build_query(external_tables.select)
    with _VIEW_DEFINITION_LOCK:
        table_rows = spark.sql(
            f"SHOW TABLES LIKE '{external_tables.prefix}*'"
        ).collect()
        existing_tables = {row.tableName for row in table_rows}
        for table_name in external_tables.definitions.keys() - existing_tables:
            spark.catalog.createTable(
                table_name, **external_tables.definitions[table_name]
            )
        spark.catalog.dropTempView(name)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {view_sql}")
        for stale_table in existing_tables - external_tables.definitions.keys():
            # Dropping an external table does not delete its files.
            spark.sql(f"DROP TABLE {stale_table}")
        files.touch(spark, marker_path)
        return spark.table(name)


def is_published(workspace: Workspace, name: str) -> bool:
    """Return whether this view has ever been published for the workspace's output directory."""
    return files.exists(workspace.spark, workspace.path("views", name))


class _ExternalTables:
    """Collects the definitions of the external tables that a view depends on."""

    def __init__(self, workspace: Workspace, prefix: str):
        self.workspace = workspace
        self.prefix = prefix
        self.definitions: dict[str, dict] = {}

    def select(self, table: Table) -> str:
        """Return a SQL subquery equivalent to ``Workspace.read``."""
        selects = []
        for source, predicate in self.workspace.layers(table):
            is_versioned = isinstance(source, VersionedTable)
            relation = (
                self._versions(source) if is_versioned else self._plain(table, source)
            )
            selects.append(
                f"SELECT {', '.join(table.schema.names)} FROM {relation} WHERE {predicate}"
            )
        return f"({' UNION ALL '.join(selects)})"

    def _plain(self, table: Table, path: str) -> str:
        input_files = sorted(
            read_files(self.workspace.spark, path, table.schema).inputFiles()
        )
        return self._part(table, path, path.rsplit(".", 1)[1], *input_files)

    def _versions(self, source: VersionedTable) -> str:
        join_condition = " AND ".join(
            f"old.{column} <=> new.{column}" for column in source.table.key
        )
        query = None
        for version in source.live_versions():
            table_name = self._part(source.table, source.folder_of(version), "parquet")
            if query and version.mode in (UPSERT, DELETE):
                query = f"(SELECT * FROM {query} old ANTI JOIN {table_name} new ON {join_condition})"
            added_sql = f"SELECT * FROM {table_name} WHERE {version.mode != DELETE}"
            query = f"({query} UNION ALL {added_sql})" if query else f"({added_sql})"
        return query

    def _part(
        self, table: Table, path: str, file_format: str, *input_files: str
    ) -> str:
        path = files.qualify_path(self.workspace.spark, path)
        name = (
            self.prefix
            + hashlib.sha256("\n".join([path, *input_files]).encode()).hexdigest()[:16]
        )
        options = {"path": path, "source": file_format, "schema": table.schema}
        self.definitions[name] = options | FORMAT_OPTIONS[file_format]
        return name
