"""Exceptions that a job raises before modifying any data."""

from collections.abc import Iterable
from datetime import date


class MigrationError(Exception):
    """Base class for the library's exceptions."""


class MissingTablesError(MigrationError):
    """One or more required input tables do not exist."""

    def __init__(self, names: Iterable[str]):
        self.names = tuple(names)
        super().__init__(f"missing required inputs: {', '.join(self.names)}")


class MissingSnapshotError(MigrationError):
    """A snapshot table has no rows dated on or before the run date."""

    def __init__(self, table: str, run_date: date):
        self.table = table
        super().__init__(f"table {table} has no snapshot up to {run_date}")


class ConcurrentWriteError(MigrationError):
    """Another job modified a table while this job was preparing its own write."""
