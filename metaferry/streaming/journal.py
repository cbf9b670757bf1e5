"""Deduplicate a stream without unbounded state, no matter how late duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from metaferry.operators.skew import repartition_for_write, filter_by_keys
from metaferry.runtime import cached
from metaferry.sources.workspace import Workspace

BATCH_ID = "batch_id"


class Journal:
    """A deduplicated table of a stream's rows, partitioned by date and micro-batch.

    A watermark would miss very late duplicates, and deduplicating without one would keep every
    key in the state store indefinitely. Duplicates are identical and share the same ``day``
    value, so a batch is checked only against the date partitions it touches. Rewriting a batch
    overwrites its own partitions, which makes replay after a failure idempotent.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: StructType,
        key: Sequence[str],
        day: str,
    ):
        self.workspace = workspace
        self.name = name
        self.schema = StructType([*schema.fields, StructField(BATCH_ID, LongType())])
        self.key = list(key)
        self.day = day

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a micro-batch against earlier batches, then write and return the new rows.

        The journal is filtered to the batch's keys during the scan, to avoid shuffling it for a
        small batch.
        """
        with cached(batch.distinct()) as rows:
            existing_keys = (
                self.on_days_of(rows).where(col(BATCH_ID) < batch_id).select(*self.key)
            )
            duplicate_keys = filter_by_keys(existing_keys, rows.select(*self.key))
            return self.store(
                rows.join(duplicate_keys, self.key, "left_anti"), batch_id
            )

    def store(self, new_rows: DataFrame, batch_id: int) -> DataFrame:
        """Write rows that are known to be new and distinct, and read them back."""
        with_batch_id = repartition_for_write(new_rows, self.day).withColumn(
            BATCH_ID, lit(batch_id)
        )
        self.workspace.write_partitions(self.name, with_batch_id, [self.day, BATCH_ID])
        partition_glob = f"{self.day}=*/{BATCH_ID}={batch_id}"
        return self.workspace.read_partitions(
            self.name, self.schema, partition_glob
        ).drop(BATCH_ID)

    def on_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the dates in ``df``, including the batch ID column."""
        return self.workspace.read_days(self.name, self.schema, self.day, df)

    def read(self) -> DataFrame:
        """Read all rows stored so far."""
        return self.workspace.read_output(self.name, self.schema).drop(BATCH_ID)
