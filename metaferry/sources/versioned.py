"""Atomic commits for tables stored as plain Parquet files.

Overwriting a Parquet table deletes the old data before the new data is fully written. Mutable
tables therefore use a new directory for each write attempt, which becomes visible only once a
numbered commit file references it. If a job fails mid-write, the previous version stays readable.
"""

import uuid
from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from metaferry import files
from metaferry.errors import ConcurrentWriteError
from metaferry.runtime import empty_frame, union_all
from metaferry.sources.tables import Table

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
DELETE = "delete"

# Maximum number of versions merged on read. Exceeding it triggers compaction.
MAX_LIVE_VERSIONS = 8


class Version(NamedTuple):
    """Metadata for a single write attempt."""

    label: str
    number: int
    mode: str
    attempt: str

    @classmethod
    def of_folder(cls, folder: str) -> "Version":
        """Parse a version from its relative directory path."""
        label, name = folder.split("/")
        number, mode, attempt = name.split("-")
        return cls(label, int(number), mode, attempt)

    @property
    def folder(self) -> str:
        """The version's data directory, relative to the table root."""
        return f"{self.label}/{self.number:08d}-{self.mode}-{self.attempt}"


class VersionedTable:
    """A single-writer, merge-on-read table whose write cost scales with the rows changed.

    A commit's optional label is an idempotency key: committing the same label again is a no-op,
    so job restarts and micro-batch replays are safe. Each commit file lists all live versions
    as of that commit, so reads and writes don't slow down as the history grows.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.spark = spark
        self.table = table
        self.path = files.join(folder, table.name)

    def last_number(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""

        def is_unused(number: int) -> bool:
            return not files.exists(self.spark, self._marker(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def live_versions(self) -> list[Version]:
        """Return the versions that make up the current table state, oldest first."""
        return self._live_at(self.last_number())

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return self._committed(label) is not None

    def read(self) -> DataFrame:
        """Read the current table state. Later commits don't affect the returned DataFrame."""
        data_dfs, tombstone_dfs = [], []
        for version in self.live_versions():
            df = self._rows(version).withColumn("_version", lit(version.number))
            if version.mode in (UPSERT, DELETE) and data_dfs:
                tombstone_dfs.append(df.select(*self.table.key, "_version"))
            if version.mode != DELETE:
                data_dfs.append(df)
        if not data_dfs:
            return empty_frame(self.spark, self.table.schema)
        df = union_all(data_dfs)
        if tombstone_dfs:
            conditions = [
                expr(f"old.{column} <=> new.{column}") for column in self.table.key
            ]
            conditions.append(expr("old._version < new._version"))
            df = df.alias("old").join(
                union_all(tombstone_dfs).alias("new"), conditions, "left_anti"
            )
        return df.drop("_version")

    def change(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        return self._rows(self._committed(label))

    def folder_of(self, version: Version) -> str:
        """Return the full path of a version's data directory."""
        return files.join(self.path, version.folder)

    def superseded_folders(self) -> list[str]:
        """List directories that new reads no longer need and a retention policy may expire."""
        oldest = min((version.number for version in self.live_versions()), default=1)
        return [
            self.folder_of(v)
            for number in range(1, oldest)
            for v in self._listed(number)[-1:]
        ]

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows``. Like all write methods, returns the written rows."""
        return self._commit(REPLACE, self.table.conform(rows), label)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` without checking for existing keys."""
        return self._commit(APPEND, self.table.conform(rows), label)

    def upsert(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same key."""
        return self._commit(UPSERT, self.table.conform(rows), label)

    def delete(self, keys_df: DataFrame, label: str | None = None) -> DataFrame:
        """Delete all rows whose key appears in ``keys_df``."""
        return self._commit(DELETE, keys_df.select(*self.table.key), label)

    def _commit(self, mode: str, rows: DataFrame, label: str | None) -> DataFrame:
        if label and self.has(label):
            return self.change(label)
        number = self.last_number() + 1
        version = Version(label or f"v{number}", number, mode, uuid.uuid4().hex)
        live_versions = (
            [version] if mode == REPLACE else [*self._live_at(number - 1), version]
        )
        rows.write.parquet(self.folder_of(version))
        try:
            files.create(
                self.spark,
                self._marker(number),
                "\n".join(v.folder for v in live_versions),
            )
        except FileExistsError as error:
            message = f"table {self.table.name} was changed by another job"
            raise ConcurrentWriteError(message) from error
        if len(live_versions) > MAX_LIVE_VERSIONS:
            self.replace(self.read())
        return self._rows(version)

    def _committed(self, label: str) -> Version | None:
        names = files.list_dir(
            self.spark, files.join(self.path, files.validate_name(label))
        )
        attempts = (Version.of_folder(f"{label}/{name}") for name in names)
        return next((v for v in attempts if v in self._listed(v.number)), None)

    def _live_at(self, number: int) -> list[Version]:
        # Skip empty commit files: their writer crashed mid-commit and left the table unchanged.
        return next(filter(None, map(self._listed, range(number, 0, -1))), [])

    def _listed(self, number: int) -> list[Version]:
        if not files.exists(self.spark, self._marker(number)):
            return []
        version_dirs = files.read_text(self.spark, self._marker(number)).split()
        return [Version.of_folder(version_dir) for version_dir in version_dirs]

    def _marker(self, number: int) -> str:
        return files.join(self.path, "_commits", f"{number:08d}")

    def _rows(self, version: Version) -> DataFrame:
        return self.spark.read.schema(self.table.schema).parquet(
            self.folder_of(version)
        )
