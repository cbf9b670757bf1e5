"""Flatten the nested audit log and extract calls and permission checks.

These functions expose every column. With column pruning, Spark reads, computes and shuffles only
those used downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from metaferry.functions import audit, names
from metaferry.functions.audit import DEFAULT_FILTER, AuditFilter
from metaferry.functions.basics import utc_day
from metaferry.sources.tables import CALLS

# Insert ids may be reused, so the deduplication key also includes the event time.
ENTRY_KEY = ["event_time", "insert_id"]

INTERACTION_COLUMNS = [
    "resource_name",
    "resource_type",
    "method_name",
    "principal",
    "permission_type",
]

SUMMARY_COUNTS = {
    "total_calls": "count(principal)",
    "admin_read_calls": "count_if(permission_type = 'ADMIN_READ')",
    "data_read_calls": "count_if(permission_type = 'DATA_READ')",
    "data_write_calls": "count_if(permission_type = 'DATA_WRITE')",
    "tag_template_calls": "count_if(resource_type = 'TAG_TEMPLATE')",
    "entry_group_calls": "count_if(resource_type = 'ENTRY_GROUP')",
    "entry_calls": "count_if(resource_type = 'ENTRY')",
}


def filter_tracked_entries(
    log_df: DataFrame, audit_filter: AuditFilter = DEFAULT_FILTER
) -> DataFrame:
    """Filter the log to source catalog usage, without flattening or deduplicating."""
    return log_df.where(
        audit_filter.keeps("payload.service_name", "payload.method_name")
    )


def flatten(log_df: DataFrame) -> DataFrame:
    """Flatten the payload into top-level columns and add derived columns.

    ``root`` is the row's root resource, if any, and ``resource_type`` is derived from its method.
    """
    flattened_df = log_df.selectExpr(
        "* EXCEPT (payload)",
        "payload.* EXCEPT (authentication_info, authorization_info)",
        "payload.authentication_info.*",
        "payload.authorization_info.permission_type AS permission_types",
    )
    return flattened_df.withColumns(
        {
            "log_date": utc_day("event_time"),
            "root": names.extract_root_name("resource_name"),
            "resource_type": audit.classify_method("method_name"),
            "principal": audit.normalize_principal(
                "principal_subject", "principal_email"
            ),
            "is_machine": expr(
                "startswith(principal_subject, 'serviceAccount:') IS TRUE"
            ),
            "is_write": audit.is_write("permission_types"),
            "is_failure": audit.is_failure("status_code"),
        }
    )


def flatten_tracked_entries(
    log_df: DataFrame, audit_filter: AuditFilter = DEFAULT_FILTER
) -> DataFrame:
    """Flatten tracked entries. Avoids the shuffle in ``calls`` when duplicates don't matter."""
    return flatten(filter_tracked_entries(log_df, audit_filter))


def deduplicate_entries(flattened_df: DataFrame) -> DataFrame:
    """Deduplicate on ``ENTRY_KEY``. Duplicates in a partition are dropped before the shuffle."""
    return flattened_df.dropDuplicates(ENTRY_KEY)


def calls(log_df: DataFrame, audit_filter: AuditFilter = DEFAULT_FILTER) -> DataFrame:
    """Return deduplicated source catalog calls, including failures, in the ``calls`` schema."""
    return deduplicate_entries(
        flatten_tracked_entries(log_df, audit_filter).selectExpr(*CALLS.schema.names)
    )


def call_aggregates() -> list[Column]:
    """Return the aggregate expressions over calls that most reports share."""
    return [
        expr("count(*) AS call_count"),
        expr("count_if(is_write) AS write_count"),
        expr("max(event_time) AS last_call"),
    ]


def extract_interactions(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per permission check, with its principal, method and resource type.

    Supports batch and streaming DataFrames. Rows are not filtered or deduplicated.
    """
    checks_df = flatten(log_df).selectExpr(
        "*", "explode(permission_types) AS permission_type"
    )
    return checks_df.selectExpr(*extra_columns, *INTERACTION_COLUMNS)


def access_summary(interactions_df: DataFrame) -> DataFrame:
    """Count each principal's interactions by permission type and by resource type.

    ``total_calls`` counts identified callers only, so it is 0 in the null principal's row.
    """
    count_exprs = [
        expr(f"{count_sql} AS {name}") for name, count_sql in SUMMARY_COUNTS.items()
    ]
    return interactions_df.groupBy("principal").agg(*count_exprs)
