"""Approximate aggregations over the full audit log using fixed-size sketches."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from metaferry.functions.audit import DEFAULT_FILTER, AuditFilter
from metaferry.functions.basics import HOUR, utc_day
from metaferry.operators import access

# log2 of the HyperLogLog bucket counts, giving 1.6% and 0.8% standard error respectively.
_PROJECT_SKETCH_BITS = 12
_DAILY_SKETCH_BITS = 14

# A quantile's rank error is at most the entry count divided by this value.
_QUANTILE_ACCURACY = 2000

# A frequent-items sketch with this many counters overcounts by less than 0.05% of all rows.
_HEAVY_CALLER_COUNTERS = 6000
_MIN_HEAVY_CALLER_SHARE = 0.001

# Pre-merge per-partition sketches into this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def _hll_sketch(column: str, lg_config_k: int) -> Column:
    # Hash values first because the sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), lg_config_k)


def _hll_estimate(sketch: Column) -> Column:
    # Union the sketch with itself because an unmerged sketch's estimate depends on input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_principals_per_project(
    log: DataFrame, audit_filter: AuditFilter = DEFAULT_FILTER
) -> DataFrame:
    """Estimate the distinct principals and accessed object names in each project's catalog."""
    return (
        access.flatten_tracked_entries(log, audit_filter)
        .groupBy("project_id")
        .agg(
            _hll_estimate(_hll_sketch("principal", _PROJECT_SKETCH_BITS)).alias(
                "principal_estimate"
            ),
            _hll_estimate(_hll_sketch("resource_name", _PROJECT_SKETCH_BITS)).alias(
                "name_estimate"
            ),
            F.max("event_time").alias("last_call"),
        )
    )


def daily_activity_sketches(
    log: DataFrame, audit_filter: AuditFilter = DEFAULT_FILTER
) -> DataFrame:
    """Build mergeable daily HLL sketches of principals and resources, at most 16 KB each."""
    return (
        access.flatten_tracked_entries(log, audit_filter)
        .groupBy("log_date")
        .agg(
            _hll_sketch("principal", _DAILY_SKETCH_BITS).alias("principals"),
            _hll_sketch("root", _DAILY_SKETCH_BITS).alias("resources"),
        )
    )


def merge_daily_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge sketches into one row per day. Merging is idempotent, so duplicates have no effect."""
    union_aggs = [
        hll_union_agg(column).alias(column) for column in ("principals", "resources")
    ]
    return daily_sketches.groupBy("log_date").agg(*union_aggs)


def activity_estimates() -> list[Column]:
    """Return aggregates that estimate activity from daily sketches without rescanning the log."""
    return [
        _hll_estimate(hll_union_agg("principals")).alias("principal_estimate"),
        _hll_estimate(hll_union_agg("resources")).alias("resource_estimate"),
    ]


def rolling_activity(daily_sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate activity over the trailing window ending on each day that has a sketch."""
    if window_days < 1:
        raise ValueError(f"the window must span at least one day, not {window_days}")
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {window_days - 1})) AS days_later"
        )
        .groupBy(date_add("log_date", "days_later").alias("log_date"))
        .agg(*activity_estimates(), expr("min(days_later) = 0 AS has_sketch"))
        .where("has_sketch")
        .drop("has_sketch")
    )


def approx_heavy_callers(
    log: DataFrame, share: float = 0.005, audit_filter: AuditFilter = DEFAULT_FILTER
) -> DataFrame:
    """Find principals that account for at least ``share`` of all tracked rows, in a single pass.

    Avoids a shuffle by principal. The sketch never undercounts, so there are no false negatives.
    """
    if not _MIN_HEAVY_CALLER_SHARE <= share <= 1:
        raise ValueError(
            f"share must lie between {_MIN_HEAVY_CALLER_SHARE} and 1, not {share}"
        )
    num_counters = _HEAVY_CALLER_COUNTERS
    # Even with overcounting, fewer than this many principals can reach the share threshold.
    top_k = ceil(2 / share)
    return (
        access.flatten_tracked_entries(log, audit_filter)
        .where("principal IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(principal, {num_counters}) AS sketch"),
            expr("count(*) AS row_count"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            expr("sum(row_count) AS total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (principal, row_estimate)",
            "total_rows",
        )
        .where(col("row_estimate") / col("total_rows") >= share)
    )


def approx_log_delay(log: DataFrame, limit_hours: int = 24) -> DataFrame:
    """Estimate daily log delay quantiles and count entries delayed by more than ``limit_hours``."""
    delay = expr("unix_micros(receive_time) - unix_micros(event_time) AS delay")
    return (
        access.deduplicate_entries(log.select(*access.ENTRY_KEY, delay))
        .groupBy(utc_day("event_time").alias("log_date"))
        .agg(
            count("*").alias("entry_count"),
            count_if(col("delay") > limit_hours * HOUR * 1_000_000).alias("late_count"),
            percentile_approx("delay", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "log_date",
            "entry_count",
            "late_count",
            "quantiles[0] AS p50_micros",
            "quantiles[1] AS p95_micros",
            "quantiles[2] AS p99_micros",
        )
    )
