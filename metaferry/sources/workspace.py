"""Resolve a job's input tables and write its outputs."""

import copy
import logging
import secrets
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from metaferry import files
from metaferry.errors import MissingTablesError
from metaferry.runtime import empty_frame, new_scratch_path, union_all
from metaferry.sources.formats import FORMAT_OPTIONS, read_files, stream_files
from metaferry.sources.tables import SNAPSHOT_DATE, Table
from metaferry.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

# Label of the commit that initializes a versioned table from the input data.
ADOPTED = "adopted"

# Marker file indicating that an unversioned table extends its lower-priority layers.
_CONTINUATION_MARKER = "_CONTINUES"

# Directory with one marker file per snapshot date that overrides lower-priority layers.
_COMPLETE_DATES = "_whole_dates"

# Marker file indicating that an output was fully written.
_WRITTEN_MARKER = "_WRITTEN"

TableSource = str | VersionedTable


def folder_name(table: Table) -> str:
    """Return the file or directory name of an unversioned Parquet table."""
    return f"{table.name}.parquet"


class Workspace:
    """Read-only input directories and one output directory.

    Tables are resolved from the output directory first, so each job sees earlier jobs' output,
    and then from the input directories in order. The first match shadows the rest, except for
    history tables, where rows added by jobs are unioned with lower-priority layers and only a full
    snapshot overrides the rows for its date. The output directory defaults to a new one under
    ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str | Sequence[str],
        output_dir: str | None = None,
    ):
        self.spark = spark
        self.input_dirs = (
            (input_dir,) if isinstance(input_dir, str) else tuple(input_dir)
        )
        self.output_dir = (output_dir or new_scratch_path(spark, "output")).rstrip("/")
        self.pinned_tables: frozenset[Table] = frozenset()
        self.is_dry_run = False
        if output_dir is not None:
            input_paths = {
                files.qualify_path(spark, directory) for directory in self.input_dirs
            }
            if files.qualify_path(spark, output_dir) in input_paths:
                raise ValueError("the output folder must differ from the input folders")

    def dry_run(self) -> "Workspace":
        """Return a workspace that reads from this one but writes to a separate directory."""
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%d-%H%M%S-%f")
        dry_run_dir = files.join(f"{self.output_dir}_dry_run", timestamp)
        logger.info("dry run: writing to %s", dry_run_dir)
        workspace = Workspace(
            self.spark, (self.output_dir, *self.input_dirs), dry_run_dir
        )
        workspace.is_dry_run = True
        return workspace

    def pinned(self, *snapshot_tables: Table) -> "Workspace":
        """Return a copy of this workspace for a run that must read the snapshots it writes.

        For these tables, an empty run-date snapshot is used rather than an earlier non-empty one.
        """
        workspace = copy.copy(self)
        workspace.pinned_tables = frozenset(snapshot_tables)
        return workspace

    def path(self, *parts: str) -> str:
        """Build a path under the output directory."""
        return files.join(self.output_dir, *parts)

    def versioned(self, table: Table) -> VersionedTable:
        """Return the versioned table in the output directory, which is initially empty."""
        return VersionedTable(self.spark, self.output_dir, table)

    def adopt(self, table: Table) -> VersionedTable:
        """Like ``versioned``, but initialize a new table with the deduplicated input rows."""
        versioned_table = self.versioned(table)
        if not versioned_table.live_versions():
            versioned_table.replace(self.read(table).distinct(), ADOPTED)
        return versioned_table

    def continued(self, table: Table) -> str:
        """Create the output layer of an unversioned history table if needed and return its name."""
        marker_path = self.path(folder_name(table), _CONTINUATION_MARKER)
        if not files.exists(self.spark, marker_path):
            files.touch(self.spark, marker_path)
        return folder_name(table)

    def claim_date(self, table: Table, day: date) -> None:
        """Mark a snapshot date as complete so that its output rows override the input rows."""
        files.touch(
            self.spark, self.path(folder_name(table), _COMPLETE_DATES, day.isoformat())
        )

    def claimed_dates(self, table: Table) -> list[date]:
        """Return the dates marked as complete by ``claim_date``."""
        names = files.list_dir(
            self.spark, self.path(folder_name(table), _COMPLETE_DATES)
        )
        return [date.fromisoformat(name) for name in names]

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in any workspace directory."""
        return any(self._copies(table))

    def layers(self, table: Table) -> list[tuple[TableSource, str]]:
        """Return a table's layers as (source, SQL predicate) pairs, highest priority first."""
        sources = list(self._copies(table))
        if not sources:
            raise MissingTablesError([table.name])
        predicates, overridden_dates = ["true"], []
        for source in sources[:-1]:
            if isinstance(source, str):
                overridden_dates += files.list_dir(
                    self.spark, files.join(source, _COMPLETE_DATES)
                )
            dates_sql = ", ".join(f"DATE '{day}'" for day in overridden_dates)
            predicates.append(
                f"{SNAPSHOT_DATE} NOT IN ({dates_sql})" if dates_sql else "true"
            )
        return list(zip(sources, predicates))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""

        def read_source(source: TableSource) -> DataFrame:
            is_versioned = isinstance(source, VersionedTable)
            return (
                source.read()
                if is_versioned
                else read_files(self.spark, source, table.schema)
            )

        return union_all(
            read_source(source).where(predicate)
            for source, predicate in self.layers(table)
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table doesn't exist yet."""
        return (
            self.read(table)
            if self.exists(table)
            else empty_frame(self.spark, table.schema)
        )

    def read_stream(self, table: Table, max_files_per_batch: int) -> DataFrame:
        """Read an unversioned table's existing and newly arriving files as a stream.

        A stream's sources can't change once checkpointed, so a history table is monitored from the
        start in every directory that may contribute to it, even where it doesn't exist yet.
        """
        paths = [source for source, _ in self.layers(table)]
        if table.is_history:
            dirs = (self.output_dir, *self.input_dirs)
            last_path = paths[-1]
            paths = [
                self._copy_in(d, table) or files.join(d, folder_name(table))
                for d in dirs
            ]
            paths = (
                paths
                if self._continues(last_path)
                else paths[: paths.index(last_path) + 1]
            )
        return union_all(
            stream_files(self.spark, path, table.schema, max_files_per_batch)
            for path in paths
        )

    def prepared(
        self, name: str, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to a table, caching the result on disk by input file fingerprint."""
        df = self.read(table)
        files_df = self.spark.read.format("binaryFile").load(
            [*map(unquote, df.inputFiles())]
        )
        (fingerprint,) = files_df.agg(
            expr("bit_xor(xxhash64(path, length, modificationTime))")
        ).first()
        cache_dir = self.path("prepared", name, f"state{fingerprint}")
        if not files.exists(self.spark, files.join(cache_dir, _WRITTEN_MARKER)):
            self.write_once(f"prepared/{name}/state{fingerprint}", transform(df))
        return self.spark.read.parquet(cache_dir)

    def read_output(self, name: str, schema: StructType) -> DataFrame:
        """Read the output ``name``, or return an empty DataFrame if it doesn't exist."""
        if not files.exists(self.spark, self.path(name)):
            return empty_frame(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def read_partitions(self, name: str, schema: StructType, pattern: str) -> DataFrame:
        """Read the partitions of the output ``name`` whose directories match a glob pattern."""
        return self._read_folders(name, schema, self._folders(name, pattern))

    def read_days(
        self, name: str, schema: StructType, date_col: str, df: DataFrame
    ) -> DataFrame:
        """Read the partitions of the output ``name`` that match the ``date_col`` values in ``df``.

        Files in other partitions are never listed, so the cost doesn't grow with the history.
        """
        paths = self._folders(name, f"{date_col}=*")
        if paths:
            # Safe to collect: one value per date, regardless of the row count.
            dates = {
                value
                for (value,) in df.selectExpr(f"string({date_col})")
                .distinct()
                .collect()
            }
            paths = [path for path in paths if path.rsplit("=", 1)[1] in dates]
        return self._read_folders(name, schema, paths)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the output ``name`` with ``df`` and return the data read back from storage."""
        _overwrite_writer(df, partition_by, "static").parquet(self.path(name))
        return self.read_output(name, df.schema)

    def write_once(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``write``, but return the existing output if a previous attempt completed."""
        marker_path = self.path(name, _WRITTEN_MARKER)
        if not files.exists(self.spark, marker_path):
            self.write(name, df)
            files.touch(self.spark, marker_path)
        return self.read_output(name, df.schema)

    def write_json(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the output ``name`` with ``df`` in JSON Lines format."""
        _overwrite_writer(df, partition_by, "static").json(self.path(name))

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Dynamically overwrite the partitions present in ``df`` once all rows are written."""
        _overwrite_writer(df, partition_by, "dynamic").parquet(self.path(name))

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to the output ``name``."""
        # Use a unique attempt ID to avoid committing files left behind by a killed write.
        attempt_id = secrets.randbelow(2**31)
        writer = df.write.option("mapreduce.job.application.attempt.id", attempt_id)
        writer.partitionBy(*partition_by).mode("append").parquet(self.path(name))

    def _copies(self, table: Table) -> Iterator[TableSource]:
        for directory in (self.output_dir, *self.input_dirs):
            if source := self._copy_in(directory, table):
                yield source
                if not (table.is_history and self._continues(source)):
                    return

    def _continues(self, source: TableSource) -> bool:
        if isinstance(source, VersionedTable):
            return not source.has(ADOPTED)
        return files.exists(self.spark, files.join(source, _CONTINUATION_MARKER))

    def _copy_in(self, directory: str, table: Table) -> TableSource | None:
        paths = files.glob_paths(self.spark, files.join(directory, f"{table.name}*"))
        names = {path.rsplit("/", 1)[1] for path in paths}
        versioned_table = VersionedTable(self.spark, directory, table)
        if table.name in names and versioned_table.live_versions():
            return versioned_table
        extensions = (ext for ext in FORMAT_OPTIONS if f"{table.name}.{ext}" in names)
        return next(
            (files.join(directory, f"{table.name}.{ext}") for ext in extensions), None
        )

    def _folders(self, name: str, pattern: str) -> list[str]:
        return files.glob_paths(self.spark, self.path(name, pattern))

    def _read_folders(
        self, name: str, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*paths).selectExpr(*schema.names)


def _overwrite_writer(
    df: DataFrame, partition_by: Sequence[str], mode: str
) -> DataFrameWriter:
    writer = df.write.partitionBy(*partition_by).mode("overwrite")
    return writer.option("partitionOverwriteMode", mode)
