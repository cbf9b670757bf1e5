"""General-purpose column helpers that are independent of the session time zone and locale."""

import string
from collections.abc import Mapping
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    translate,
    unix_seconds,
    when,
)

ColumnOrName = Column | str

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def first_match(rules: Mapping[object, Column], otherwise: object = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first matching rule."""
    (label, condition), *remaining_rules = rules.items()
    result = when(condition, label)
    for label, condition in remaining_rules:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def map_values(col: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Map values through a small one-to-one lookup. Unmapped values become null."""
    col = as_column(col)
    return first_match({new: col == old for old, new in mapping.items()})


def is_true(flag: ColumnOrName) -> Column:
    """Return whether the flag is true, treating null as false."""
    return as_column(flag).eqNullSafe(True)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z only, so that homoglyphs such as the Kelvin sign remain distinct."""
    text = as_column(text)
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Few addresses contain uppercase letters, and the regex check is much faster than translate.
    return when(text.rlike("[A-Z]"), lowercased).otherwise(text)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(DAY)) / HOUR)


def utc_floor(timestamp: ColumnOrName, seconds: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other fixed interval."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a literal, which allows predicate pushdown."""
    return lit(datetime.combine(day, time.min, timezone.utc))
