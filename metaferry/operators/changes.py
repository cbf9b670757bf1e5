"""Detect changes in resource state between consecutive snapshots.

Comparing adjacent rows with a window would shuffle and sort the whole history twice. Instead,
each kind's snapshot dates are numbered and split into blocks, and a resource's history in a block
is aggregated into three bitmasks: present, transferred and public. This takes one hash aggregation,
which also deduplicates rows, and only the changes are expanded back into rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, count, expr, lag, row_number

from metaferry.model import RESOURCE_KEY, TAG_TEMPLATE, TARGET

# A block's dates use bits 1 to 62 of a mask. Bit 0 repeats the last date of the previous block,
# so that each block can be compared independently.
_DATES_PER_BLOCK = 62

_FLAGS = {
    "present": "true",
    "transferred": f"managing_system = '{TARGET}'",
    "public": "is_publicly_readable",
}


def detect_state_changes(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per resource and snapshot date (``created_at``) on which its state changed.

    ``before`` and ``after`` hold ``is_transferred`` and ``is_public``, or are null where the
    resource is absent. ``ordinal`` numbers the kind's dates from 0 to ``date_count - 1``, and
    ``previous_date`` is the preceding snapshot date. Resources in the first snapshot count as new.
    """
    calendar_df = _build_snapshot_calendar(snapshots_df)
    bit_positions_df = calendar_df.selectExpr(
        "kind",
        "created_at",
        f"""inline(if(
            bit = {_DATES_PER_BLOCK},
            array(struct(block, bit), struct(block + 1 AS block, 0 AS bit)),
            array(struct(block, bit))
        ))""",
    )
    mask_exprs = [
        expr(f"bit_or(if({condition}, shiftleft(1L, bit), 0L)) AS {flag}")
        for flag, condition in _FLAGS.items()
    ]
    changed_bits_sql = " | ".join(f"({flag} ^ shiftleft({flag}, 1))" for flag in _FLAGS)
    # Both broadcasts are bounded by the calendar: at most two rows per kind and day.
    return (
        snapshots_df.join(broadcast(bit_positions_df), ["kind", "created_at"])
        .groupBy(*RESOURCE_KEY, "block")
        .agg(*mask_exprs)
        .selectExpr(
            "*",
            f"{changed_bits_sql} AS flipped",
            f"explode(sequence(1, {_DATES_PER_BLOCK})) AS bit",
        )
        .where("bit_get(flipped, bit) = 1")
        .join(broadcast(calendar_df), ["kind", "block", "bit"])
        .selectExpr(
            *RESOURCE_KEY,
            "created_at",
            "previous_date",
            "ordinal",
            "date_count",
            f"{_decode_state_sql('bit - 1')} AS before",
            f"{_decode_state_sql('bit')} AS after",
        )
    )


def _build_snapshot_calendar(snapshots_df: DataFrame) -> DataFrame:
    kind_window = Window.partitionBy("kind")
    ordered_window = kind_window.orderBy("created_at")
    return (
        snapshots_df.select("kind", "created_at")
        .distinct()
        .withColumns(
            {
                "ordinal": row_number().over(ordered_window) - 1,
                "previous_date": lag("created_at").over(ordered_window),
                "date_count": count("*").over(kind_window),
            }
        )
        .selectExpr(
            "*",
            f"ordinal div {_DATES_PER_BLOCK} AS block",
            f"ordinal % {_DATES_PER_BLOCK} + 1 AS bit",
        )
    )


def _decode_state_sql(bit_sql: str) -> str:
    return f"""if(bit_get(present, {bit_sql}) = 0, NULL, struct(
        bit_get(transferred, {bit_sql}) = 1 AS is_transferred,
        if(kind = '{TAG_TEMPLATE.name}', bit_get(public, {bit_sql}) = 1, NULL) AS is_public
    ))"""
