"""Validate rows and quarantine invalid ones with a reason instead of dropping them.

Validating operators return every row with a ``reject_reason`` column, which is null for valid
rows. Use ``filter_accepted`` and ``filter_rejected`` to split the result.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from metaferry.functions import names
from metaferry.functions.basics import ColumnOrName
from metaferry.model import SYSTEMS

REJECT_REASON = "reject_reason"


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the valid rows without the ``reject_reason`` column."""
    return validated.where(f"{REJECT_REASON} IS NULL").drop(REJECT_REASON)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their ``reject_reason``."""
    return validated.where(f"{REJECT_REASON} IS NOT NULL")


def validate_rows(df: DataFrame, reject_rules: Mapping[str, Column]) -> DataFrame:
    """Set ``reject_reason`` to the comma-separated names of all matching rules, or null if none."""
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in reject_rules.items())
    )
    return df.withColumn(
        REJECT_REASON, when(reduce(or_, reject_rules.values()), reasons)
    )


def parse_names(df: DataFrame, name: ColumnOrName = "resource_name") -> DataFrame:
    """Parse ``project_id``, ``location`` and ``resource_id`` from a resource name.

    Rows whose name does not match their ``kind`` are rejected as ``bad_name``, with null segments.
    """
    validated = df.withColumn(
        REJECT_REASON, when(~names.matches_kind(name), "bad_name")
    )
    is_valid = col(REJECT_REASON).isNull()
    return validated.withColumns(
        {
            column: when(is_valid, value)
            for column, value in names.parse_segments(name).items()
        }
    )


def validate_resource_rows(resource_rows: DataFrame, run_date: date) -> DataFrame:
    """Validate stored snapshot rows against the rules that discovery applies on write."""
    is_valid_name = names.matches_kind("resource_name")
    reject_rules = {
        "bad_name": ~is_valid_name,
        "name_mismatch": (col("resource_name") != names.build_source_name())
        & is_valid_name,
        "bad_system": ~col("managing_system").isin(*SYSTEMS),
        "future_date": col("created_at") > run_date,
    }
    return validate_rows(resource_rows, reject_rules)
