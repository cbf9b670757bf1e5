"""Assign row numbers within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from metaferry.operators.skew import lookup_join
from metaferry.runtime import materialize


def with_group_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column``, a zero-based row number within each group, sorted by ``order``.

    A window function would sort each group in a single task. Instead, rows are range-partitioned
    evenly regardless of group size and numbered within each partition. Only the partition row
    counts are accumulated per group. The partitions are materialized first because their bounds
    are sampled and must stay stable across both reads and any task retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*group).orderBy("_slice")
    preceding_count = F.sum("_size").over(cumulative_window) - col("_size")
    offsets = materialize(
        partitioned.groupBy(*group, "_slice")
        .agg(count("*").alias("_size"), F.min("_serial").alias("_first"))
        .select(*group, "_slice", (preceding_count - col("_first")).alias("_shift"))
    )
    with_offsets = lookup_join(partitioned, offsets, [*group, "_slice"])
    return with_offsets.selectExpr(*df.columns, f"_serial + _shift AS {output_column}")
