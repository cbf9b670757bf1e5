"""Source catalog state transitions and outcomes for publish, transfer and clean-up requests.

A request is a row with a ``kind`` and a ``resource_name``. Three entry points share the same rules:
``compute_outcomes`` for a job, ``aggregate_request_outcomes`` for a batch of one task type, and
``replay_tasks`` for a mixed backlog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, struct

from metaferry.functions.names import extract_leading_segments, build_source_name
from metaferry.model import RESOURCE_KEY, TAG_TEMPLATE
from metaferry.operators.messages import CLEAN_UP, PUBLISH, TRANSFER, with_kind
from metaferry.operators.resources import get_catalog_rows
from metaferry.operators.skew import (
    KEY_HASH,
    lookup_distinct_keys,
    hash_prefixed_keys,
    lookup_join,
)
from metaferry.runtime import materialize

STATE_TASK_TYPES = (PUBLISH, TRANSFER, CLEAN_UP)

PROCESSED = "processed"
NOT_FOUND = "not_found"
ERROR = "error"

# The catalog column that a processed request sets.
FLAG_BY_TASK_TYPE = {PUBLISH: "is_publicly_readable", TRANSFER: "transferred"}

# The outcome of a request whose change was already applied by an earlier request.
_ALREADY_APPLIED_OUTCOMES = {
    PUBLISH: "already_public",
    TRANSFER: "already_transferred",
    CLEAN_UP: NOT_FOUND,
}

_OUTCOME = f"""CASE
    WHEN is_live IS NOT TRUE THEN
        if(task_type = '{TRANSFER}' AND kind = '{TAG_TEMPLATE.name}', '{ERROR}', '{NOT_FOUND}')
    WHEN task_type = '{PUBLISH}' AND is_public THEN 'already_public'
    WHEN task_type = '{TRANSFER}' AND is_transferred THEN 'already_transferred'
    WHEN task_type = '{CLEAN_UP}' AND NOT is_transferred THEN 'not_transferred'
    ELSE '{PROCESSED}'
END"""

# The HTTP status for each outcome; the queue redelivers on any status other than 200.
_STATUS = f"""CASE
    WHEN outcome = '{ERROR}' THEN 500
    WHEN outcome = '{NOT_FOUND}' AND task_type = '{PUBLISH}' THEN 400
    ELSE 200
END"""


def to_requests(tasks: DataFrame) -> DataFrame:
    """Convert valid tasks to requests, keeping ``task_id`` and ``enqueued_at`` for ordering."""
    return with_kind(tasks).select(
        "task_id",
        "task_type",
        "enqueued_at",
        "kind",
        build_source_name().alias("resource_name"),
    )


def compute_outcomes(
    task_type: str, resources: DataFrame, source_catalog: DataFrame
) -> DataFrame:
    """Compute the ``outcome`` and ``status`` of one request per distinct resource."""
    return _compute_first_outcomes(task_type, resources, source_catalog).drop(
        "request_count"
    )


def aggregate_request_outcomes(
    task_type: str, requests: DataFrame, source_catalog: DataFrame
) -> DataFrame:
    """Aggregate requests of one task type into a ``task_count`` per resource and outcome.

    The catalog state determines the outcome of the first request for a resource. Later requests
    get the same outcome or find the change already applied, so they can be counted without sorting.
    """
    outcome_counts_sql = f"""if(
        outcome = '{PROCESSED}',
        map(outcome, 1L, '{_ALREADY_APPLIED_OUTCOMES[task_type]}', request_count - 1),
        map(outcome, request_count)
    )"""
    return (
        _compute_first_outcomes(task_type, requests, source_catalog)
        .selectExpr(
            *RESOURCE_KEY, f"explode({outcome_counts_sql}) AS (outcome, task_count)"
        )
        .where("task_count > 0")
    )


def replay_tasks(tasks: DataFrame, source_catalog: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``status`` as if the distinct tasks ran sequentially in enqueue order.

    Each transition happens at most once, so a resource's history reduces to three events: its first
    publish, its first transfer, and the first clean-up after it is transferred. Each is a ``min``
    aggregate, and a task's outcome depends on its position relative to them. No per-resource sort
    is needed, so a resource with any number of tasks is processed in parallel.
    """
    sequenced_tasks = tasks.withColumn("turn", struct("enqueued_at", "task_id"))
    histories = materialize(
        sequenced_tasks.unionByName(
            _get_live_state(source_catalog), allowMissingColumns=True
        )
        .groupBy(*hash_prefixed_keys(*RESOURCE_KEY))
        .agg(
            expr(f"min(turn) FILTER (WHERE task_type = '{PUBLISH}') AS published_at"),
            expr(
                f"min(turn) FILTER (WHERE task_type = '{TRANSFER}') AS transferred_at"
            ),
            *(
                bool_or(flag).alias(flag)
                for flag in ("is_live", "is_public", "is_transferred")
            ),
        )
        .drop(KEY_HASH)
    )
    was_transferred = expr("(is_transferred OR transferred_at < turn) IS TRUE")
    deletions = (
        lookup_join(
            sequenced_tasks.where(f"task_type = '{CLEAN_UP}'"), histories, RESOURCE_KEY
        )
        .where(was_transferred)
        .groupBy(*RESOURCE_KEY)
        .agg(F.min("turn").alias("deleted_at"))
    )
    state_before_task = {
        "is_public": expr("(is_public OR published_at < turn) IS TRUE"),
        "is_transferred": was_transferred,
        "is_live": expr("is_live AND (deleted_at < turn) IS NOT TRUE"),
    }
    with_history = lookup_join(
        sequenced_tasks, histories.join(deletions, RESOURCE_KEY, "left"), RESOURCE_KEY
    )
    return _classify_outcomes(
        with_history.withColumns(state_before_task), tasks.columns
    )


def get_changed_resources(outcomes: DataFrame) -> DataFrame:
    """Return the names of changed resources, each at most once per task type."""
    return outcomes.where(col("outcome") == PROCESSED).select("resource_name")


def set_flag(catalog: DataFrame, changed: DataFrame, flag: str) -> DataFrame:
    """Return the catalog with ``flag`` set to true for the changed resources only."""
    joined = lookup_join(
        catalog, changed.withColumn("_changed", lit(True)), "resource_name"
    )
    return joined.withColumn(flag, coalesce("_changed", flag)).drop("_changed")


def count_contents(catalog: DataFrame) -> DataFrame:
    """Count the distinct catalog names at or under each resource as ``name_count``."""
    distinct_names = catalog.select("resource_name").distinct()
    by_resource = distinct_names.groupBy(
        extract_leading_segments("resource_name").alias("resource_name")
    )
    return by_resource.agg(count("*").alias("name_count"))


def cascade_delete(catalog: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the catalog without the given resources and their descendants."""
    # Truncating names to their resource prefix turns the prefix match into an equi-join.
    with_container = catalog.withColumn(
        "_container", extract_leading_segments("resource_name")
    )
    delete_keys = resources.selectExpr("resource_name AS _container")
    return lookup_join(with_container, delete_keys, "_container", "left_anti").drop(
        "_container"
    )


def compute_final_state(source_catalog: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the state of each initially live resource after applying the replay outcomes."""
    processed = outcomes.where(col("outcome") == PROCESSED)
    changes = processed.groupBy(*RESOURCE_KEY).agg(
        *(
            bool_or(col("task_type") == task).alias(f"did_{task}")
            for task in STATE_TASK_TYPES
        )
    )
    return (
        _get_live_state(source_catalog)
        .dropDuplicates(RESOURCE_KEY)
        .join(changes, RESOURCE_KEY, "left")
        .selectExpr(
            *RESOURCE_KEY,
            f"is_public OR did_{PUBLISH} IS TRUE AS is_public",
            f"is_transferred OR did_{TRANSFER} IS TRUE AS is_transferred",
            f"did_{CLEAN_UP} IS TRUE AS is_deleted",
        )
    )


def count_by_outcome(outcomes: DataFrame) -> DataFrame:
    """Count requests per task type and outcome."""
    return outcomes.groupBy("task_type", "outcome").agg(
        count("*").alias("request_count")
    )


def _compute_first_outcomes(
    task_type: str, requests: DataFrame, source_catalog: DataFrame
) -> DataFrame:
    """Compute each resource's request count and the outcome of its first request."""
    with_state = lookup_distinct_keys(
        requests, _get_live_state(source_catalog), RESOURCE_KEY
    )
    with_task_type = with_state.withColumn("task_type", lit(task_type))
    return _classify_outcomes(
        with_task_type, ["task_type", *RESOURCE_KEY, "request_count"]
    )


def _get_live_state(source_catalog: DataFrame) -> DataFrame:
    """Return the flags that determine outcomes for each live resource, including duplicates."""
    flags = ("is_public", "is_transferred", "true AS is_live")
    return get_catalog_rows(source_catalog).selectExpr(*RESOURCE_KEY, *flags)


def _classify_outcomes(
    requests_with_state: DataFrame, keep_cols: list[str]
) -> DataFrame:
    with_outcome = requests_with_state.selectExpr(*keep_cols, f"{_OUTCOME} AS outcome")
    return with_outcome.selectExpr("*", f"{_STATUS} AS status")
