"""Skew-tolerant joins and aggregations for hot keys and long keys with a common prefix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from metaferry.runtime import materialize

KEY_HASH = "_key_hash"

# Number of identical rows that a row represents, until expanded by ``explode_repeats``.
REPEAT_COUNT = "_repeats"

# Maximum number of copies of a row that a task generates in a single explode.
SLICE_ROWS = 10_000

# Keys with at most this many rows can't overload a task, so they need no early deduplication.
HOT_KEY_THRESHOLD = 100


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Return the grouping keys prefixed with their hash as ``KEY_HASH``; groups are unchanged.

    Aggregates such as ``min`` over strings use sort-based aggregation. Spark compares the first
    eight bytes of the first key before comparing full rows, and all resource names share those
    bytes. With a leading hash, the sort prefix resolves almost every comparison.
    """
    return [expr(f"{_hash_sql(keys)} AS {KEY_HASH}"), *keys]


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    Spark broadcasts ``table`` if its measured size is small enough. Otherwise adaptive query
    execution (AQE) splits a hot key across tasks, but only if both sides come directly from the
    join's own shuffles and no downstream operator relies on their partitioning. A plain join next
    to an aggregation on the same key meets neither condition, so one task gets the whole hot key.
    Prefixing the join keys with their hash avoids sharing an aggregation's partitioning, and makes
    sorting as cheap as with ``hash_prefixed_keys``.

    The join is null-safe and keeps the key columns of ``rows``.
    """
    keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    hash_condition = f"{_hash_sql(keys)} = {_hash_sql(list(key_aliases.values()))}"
    key_conditions = [f"{key} <=> {alias}" for key, alias in key_aliases.items()]
    condition = expr(" AND ".join([hash_condition, *key_conditions]))
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def skew_left_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join ``rows`` to ``table``, tolerating skew on either side."""
    return explode_repeats(join_with_counts(rows, table, on))


def join_with_counts(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join to the distinct rows of ``table``, multiplying ``REPEAT_COUNT`` by their counts."""
    if REPEAT_COUNT not in rows.columns:
        rows = rows.withColumn(REPEAT_COUNT, lit(1))
    left_cols = [name for name in rows.columns if name != REPEAT_COUNT]
    value_cols = [name for name in table.columns if name not in on]
    query = join_with_counts_sql("{rows}", "{table}", on, left_cols, value_cols)
    return rows.sparkSession.sql(query, rows=rows, table=table)


def join_with_counts_sql(
    rows: str,
    table: str,
    on: Sequence[str],
    kept: Sequence[str],
    value_cols: Sequence[str],
) -> str:
    """Build ``join_with_counts`` SQL with ``kept`` from ``rows`` and ``value_cols`` from ``table``.

    AQE splits skewed partitions on both sides of an inner join, but only on the left side of a
    left join, so matched and unmatched rows are joined separately; both joins share one shuffle of
    ``rows``. Nothing is broadcast, as duplicates compress so well that file sizes are misleading.
    """
    filtered_table = f"{table} WHERE {' AND '.join(f'{key} IS NOT NULL' for key in on)}"
    condition = " AND ".join(f"l.{key} <=> r.{key}" for key in on)
    left_cols = ", ".join(f"l.{name}" for name in kept)
    keys = ", ".join(on)
    return f"""
        SELECT /*+ MERGE(r) */ {left_cols}, {", ".join(value_cols)}, {REPEAT_COUNT} * r._count AS {REPEAT_COUNT}
        FROM {rows} l JOIN (SELECT *, count(*) AS _count FROM {filtered_table} GROUP BY ALL) r ON {condition}
        UNION ALL
        SELECT /*+ MERGE(r) */ {left_cols}, {", ".join("NULL" for _ in value_cols)}, {REPEAT_COUNT}
        FROM {rows} l ANTI JOIN (SELECT DISTINCT {keys} FROM {filtered_table}) r ON {condition}"""


def explode_repeats(rows: DataFrame) -> DataFrame:
    """Replicate each row ``REPEAT_COUNT`` times and drop that column."""
    return rows.sparkSession.sql(
        explode_repeats_sql(rows.sparkSession, "{rows}"), rows=rows
    )


def explode_repeats_sql(spark: SparkSession, rows: str) -> str:
    """Build ``explode_repeats`` SQL. Rows with large counts are sliced and repartitioned first."""
    # Set the partition count explicitly: slices are small, so AQE would coalesce them all.
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return f"""
        SELECT * EXCEPT ({REPEAT_COUNT}, _skipped, _copy) FROM (
            SELECT *, 0L AS _skipped FROM {rows} WHERE {REPEAT_COUNT} <= {SLICE_ROWS}
            UNION ALL (
                SELECT /*+ REPARTITION({num_partitions}) */ *,
                       explode(sequence(0L, {REPEAT_COUNT} - 1, {SLICE_ROWS}L)) AS _skipped
                FROM {rows} WHERE {REPEAT_COUNT} > {SLICE_ROWS}
            )
        )
        LATERAL VIEW explode(sequence(1L, least({REPEAT_COUNT} - _skipped, {SLICE_ROWS}))) AS _copy"""


def tiled(
    rows: DataFrame, key: str, member: str, bands: dict[str, Column], own: str
) -> DataFrame:
    """Salt one side of a self-join so that each bucket is split across a grid of tiles.

    ``bands`` maps the grid's two axes (the salt columns) to the number of bands on each. A row is
    assigned one band on the ``own`` axis by hashing ``member``, and is replicated along the other.
    When joined on ``key`` and both axes, each pair of rows in a bucket matches in exactly one tile.
    Spark's size estimates ignore the replication, so a merge hint prevents a broadcast join.
    """
    (other_axis,) = bands.keys() - {own}
    # Tiles are small but expensive to process, so AQE must not coalesce their partitions by size.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn(own, pmod(xxhash64(member), bands[own]))
        .withColumn(other_axis, explode(sequence(lit(0), bands[other_axis] - 1)))
        .repartition(num_partitions, key, *bands)
        .hint("merge")
    )


def lookup_distinct_keys(
    requests: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return each distinct requested key with its ``request_count`` and ``table`` row, if any.

    Both sides may have duplicate keys, but those in ``table`` must be exact duplicate rows.
    Deduplicating and joining would take up to four shuffles. A union followed by an aggregation
    takes one, and partial aggregation combines the duplicates before it.
    """
    value_aggs = [
        any_value(name, True).alias(name) for name in table.columns if name not in on
    ]
    return (
        requests.selectExpr(*on, "true AS _is_request")
        .unionByName(table, allowMissingColumns=True)
        .groupBy(*hash_prefixed_keys(*on))
        .agg(count("_is_request").alias("request_count"), *value_aggs)
        .where("request_count > 0")
        .drop(KEY_HASH)
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys`` on all columns of ``keys``. Both sides may be skewed.

    If the distinct keys are small enough to broadcast, ``rows`` is not shuffled.
    """
    return lookup_join(rows, keys.distinct(), keys.columns, "left_semi")


def deduplicate_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicate rows for hot keys only. Other duplicates remain.

    Unlike ``distinct``, this shuffles only the keys and the hot keys' rows, provided the hot keys
    are few enough to broadcast. They are materialized first so that Spark knows their size.
    """
    hot_keys = materialize(
        rows.groupBy(key).count().where(f"count > {HOT_KEY_THRESHOLD}").select(key)
    )
    deduplicated = lookup_join(rows, hot_keys, key, "left_semi").distinct()
    return lookup_join(rows, hot_keys, key, "left_anti").union(deduplicated)


def repartition_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows for a write partitioned by ``columns``.

    A small partition is written to one file, and a large one is split across tasks.
    """
    return rows.hint("rebalance", *columns)


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
