"""Report on the health of the task queues."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, timestamp_micros, unix_micros

from metaferry.functions.basics import HOUR, utc_day
from metaferry.model import RESOURCE_KEY, TAG_TEMPLATE
from metaferry.operators.mapping import with_is_mapped
from metaferry.operators.messages import (
    CLEAN_UP,
    PUBLISH,
    TRANSFER,
    VALID,
    validate_messages,
    valid_tasks,
)
from metaferry.operators.skew import lookup_join
from metaferry.operators.transitions import (
    PROCESSED,
    STATE_TASK_TYPES,
    replay_tasks,
    to_requests,
)
from metaferry.runtime import materialize


def task_error_tally(messages: DataFrame) -> DataFrame:
    """Count enqueued, redelivered and invalid messages per day and task type."""
    # Validate before aggregating to avoid shuffling message bodies.
    deliveries = validate_messages(messages).select(
        utc_day("enqueued_at").alias("enqueue_date"),
        "task_type",
        "task_id",
        (col("verdict") != VALID).alias("is_invalid"),
    )
    return (
        deliveries.groupBy(*deliveries.columns)
        .count()
        .groupBy("enqueue_date", "task_type")
        .agg(
            expr("sum(count) AS deliveries"),
            expr("count(*) AS task_count"),
            expr("count_if(count > 1) AS redelivered_tasks"),
            expr("max(count) AS max_deliveries"),
            expr("count_if(is_invalid) AS invalid_tasks"),
            expr("count_if(is_invalid) / count(*) AS error_share"),
        )
    )


def premature_transfers(
    messages: DataFrame, source_catalog: DataFrame, wait_hours: int = 24
) -> DataFrame:
    """List template transfers enqueued before, or too soon after, the template was published.

    The target catalog takes up to ``wait_hours`` to copy a template that was made public, so a
    transfer within that period may cut over to an incomplete copy. The wait starts only with a
    publish task that changes state when the backlog is replayed in order.
    """
    requests = _queued_requests(messages, *STATE_TASK_TYPES)
    tasks = materialize(requests.where(col("kind") == TAG_TEMPLATE.name).distinct())
    published = (
        replay_tasks(tasks, source_catalog)
        .where((col("task_type") == PUBLISH) & (col("outcome") == PROCESSED))
        .selectExpr("resource_name", "enqueued_at AS published_at")
    )
    safe_from = timestamp_micros(
        unix_micros("published_at") + wait_hours * HOUR * 1_000_000
    )
    return (
        lookup_join(
            tasks.where(col("task_type") == TRANSFER),
            published,
            "resource_name",
            "inner",
        )
        .withColumn("safe_from", safe_from)
        .where("enqueued_at < safe_from")
        .select("task_id", "resource_name", "enqueued_at", "published_at", "safe_from")
    )


def unplanned_tasks(
    messages: DataFrame, latest_rows: DataFrame, mappings: DataFrame
) -> DataFrame:
    """List queued transfers and clean-ups that no plan would contain, before they are consumed.

    Plans include only mapped resources from the latest snapshots. Consumers don't recheck this,
    so a task enqueued outside a plan could delete a resource that has no target copy.
    """
    tasks = _queued_requests(messages, TRANSFER, CLEAN_UP).drop("enqueued_at")
    current_resources = with_is_mapped(
        latest_rows.select(*RESOURCE_KEY).distinct(), mappings
    )
    return (
        lookup_join(tasks, current_resources, RESOURCE_KEY)
        .where("is_mapped IS NOT TRUE")
        .selectExpr(
            *tasks.columns, "nvl2(is_mapped, 'unmapped', 'unknown_resource') AS finding"
        )
        .distinct()
    )


def _queued_requests(messages: DataFrame, *task_types: str) -> DataFrame:
    """Return the valid tasks of the given types as requests, including redeliveries."""
    matching_messages = messages.where(col("task_type").isin(*task_types))
    return to_requests(valid_tasks(validate_messages(matching_messages, task_types)))
