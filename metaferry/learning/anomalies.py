"""Detect days on which a principal's catalog usage deviates from its own baseline.

The baseline is computed from the principal's other active days. Each day gets four anomaly
scores, which can be interpreted like z-scores:

``volume``
    Call count relative to the principal's daily median. Counts are square-root transformed to
    stabilize variance, then scaled by the principal's day-to-day spread. Detects retry storms,
    crawls and runaway jobs.
``failures``
    Failed calls relative to the failure rate on preceding days. Detects clients that lost
    access or whose resources were cleaned up.
``writes``
    Writes relative to the write rate on preceding days. Detects readers that start writing.
``read_only``
    Read-only rejections relative to their rate on preceding days. Detects the day on which a
    transfer broke a client.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, median, when

from metaferry.functions.audit import READ_ONLY_STATUS
from metaferry.functions.basics import first_match

SIGNALS = ("volume", "failures", "writes", "read_only")

# Minimum number of other active days required for a baseline.
_MIN_BASELINE_DAYS = 3

# Converts the median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826

# Lower bound on the spread of sqrt(count): 0.5 for independent calls, higher for calls in sessions.
_MIN_SPREAD = 0.75

# Rates are smoothed with one pseudo-observation so they are never exactly 0 or 1. Failures and
# writes use a neutral prior; read-only rejections are only likely after a transfer.
_NEUTRAL_PRIOR = 0.5
_READ_ONLY_PRIOR = 0.001


def detect_unusual_access(calls: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return each principal's days scoring at least ``threshold``, with the top-scoring signal."""
    scores = {signal: col(f"{signal}_score") for signal in SIGNALS}
    reason = first_match(
        {signal: score == col("score") for signal, score in scores.items()}
    )
    return (
        score_daily_activity(calls)
        .withColumn("score", greatest(*scores.values()))
        .where(col("score") >= threshold)
        .select(
            "principal",
            "log_date",
            reason.alias("reason"),
            "score",
            "call_count",
            "usual_calls",
            "failed_count",
            "usual_failure_rate",
            "write_count",
            "usual_write_rate",
            "read_only_count",
        )
    )


def score_daily_activity(calls: DataFrame) -> DataFrame:
    """Compute baselines and anomaly scores per principal and active day.

    Scores are null when there is no baseline. The windows operate on daily aggregates, so each
    window partition has at most one row per day in the log.
    """
    daily_df = (
        calls.where("principal IS NOT NULL")
        .groupBy("principal", "log_date")
        .agg(
            expr("count(*) AS call_count"),
            expr("count_if(is_failure) AS failed_count"),
            expr("count_if(is_write) AS write_count"),
            expr(f"count_if(status_code = {READ_ONLY_STATUS}) AS read_only_count"),
        )
    )
    principal_window = Window.partitionBy("principal")
    preceding_window = principal_window.orderBy("log_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_volume_baseline = count("*").over(principal_window) > _MIN_BASELINE_DAYS
    has_rate_baseline = count("*").over(preceding_window) >= _MIN_BASELINE_DAYS

    def compute_baseline_rate(count_col: str, prior: float = _NEUTRAL_PRIOR) -> Column:
        event_count = F.sum(count_col).over(preceding_window)
        total_calls = F.sum("call_count").over(preceding_window)
        return when(has_rate_baseline, (event_count + prior) / (total_calls + 1))

    spread = median(F.abs("excess")).over(principal_window) * _MAD_TO_STDDEV
    return (
        daily_df.withColumns(
            {
                "usual_calls": when(
                    has_volume_baseline, median("call_count").over(principal_window)
                ),
                "usual_failure_rate": compute_baseline_rate("failed_count"),
                "usual_write_rate": compute_baseline_rate("write_count"),
                "usual_read_only_rate": compute_baseline_rate(
                    "read_only_count", _READ_ONLY_PRIOR
                ),
            }
        )
        .withColumn("excess", expr("sqrt(call_count) - sqrt(usual_calls)"))
        .withColumns(
            {
                "volume_score": col("excess") / greatest(spread, lit(_MIN_SPREAD)),
                "failures_score": expr(
                    _deviance_residual_sql("failed_count", "usual_failure_rate")
                ),
                "writes_score": expr(
                    _deviance_residual_sql("write_count", "usual_write_rate")
                ),
                "read_only_score": expr(
                    _deviance_residual_sql("read_only_count", "usual_read_only_rate")
                ),
            }
        )
        .drop("excess")
    )


def _deviance_residual_sql(count_col: str, rate_col: str) -> str:
    """Build SQL for a count's binomial deviance residual; 0 at or below the expected count."""
    non_event_count = f"(call_count - {count_col})"
    deviance = (
        f"{count_col} * ln({count_col} / (call_count * {rate_col}))"
        f" + if({non_event_count} = 0, 0, {non_event_count} * ln({non_event_count} / (call_count * (1 - {rate_col}))))"
    )
    return f"""CASE
        WHEN {count_col} > call_count * {rate_col} THEN sqrt(2 * greatest({deviance}, 0))
        WHEN {rate_col} IS NOT NULL THEN 0
    END"""
