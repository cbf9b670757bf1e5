"""DataFrame helpers for tables with large text columns."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    floor,
    getbit,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    substr,
    to_json,
    transform,
    xxhash64,
)

from metaferry.runtime import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_BYTES = 64 * 1024 * 1024

# Per-row memory overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 96

# The bitmap filter has one bit per key hash slot, so it uses at most 32 MB for any table size.
SIEVE_SLOTS = 1 << 28

# Number of bits in one Spark bitmap.
_BITMAP_SLOTS = 1 << 15


def coalesce_text(column: str | Column) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def split_words(text: str | Column) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(coalesce_text(text), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` or its lambdas use it.

    A named column has no such guarantee: predicate pushdown inlines its expression at every
    reference, and inside a lambda it is then evaluated once per array element.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def total(values: Column, term_fn: Callable[[Column], Column]) -> Column:
    """Sum an integer-valued expression over the elements of an array."""
    return aggregate(
        values, lit(0).cast("long"), lambda acc, value: acc + term_fn(value)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a variant of ``name`` that doesn't collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def document_key() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even with null or duplicate ids."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64(coalesce_text("text"))}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def join_narrow_table(
    rows: DataFrame, table: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join a narrow ``table`` to wide ``rows``, shuffling the wide side only when necessary.

    ``on`` maps the join keys of ``table`` to expressions over ``rows``; comparison is null-safe.
    Non-key columns of ``table`` replace columns of the same name. ``how`` is ``left``,
    ``left_anti``, ``left_semi`` or ``inner``.

    ``table`` is materialized, sized row by row, and broadcast if it fits in ``BROADCAST_BYTES``.
    Otherwise, a bitmap filter on its keys selects the rows that may match. Only those are
    shuffled, with skewed keys split by adaptive query execution. If the join type keeps unmatched
    rows, the rest are read in a second scan.
    """
    lookup_df = materialize(table)
    key_aliases = {key: unique_column_name(rows, f"_attached_{key}") for key in on}
    join_condition = reduce(
        and_, [on[key].eqNullSafe(col(name)) for key, name in key_aliases.items()]
    )
    rows = rows.drop(*(name for name in lookup_df.columns if name not in on))

    def join_with_hint(left_df: DataFrame, strategy: str) -> DataFrame:
        right_df = lookup_df.withColumnsRenamed(key_aliases).hint(strategy)
        return left_df.join(right_df, join_condition, how).drop(*key_aliases.values())

    if _estimate_broadcast_size(lookup_df) <= BROADCAST_BYTES:
        return join_with_hint(rows, "broadcast")
    candidates_df, unmatched_df = _split_by_bitmap_filter(rows, lookup_df, on)
    if how in ("inner", "left_semi"):
        return join_with_hint(candidates_df, "merge")
    return join_with_hint(candidates_df, "merge").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _estimate_broadcast_size(table: DataFrame) -> int:
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _split_by_bitmap_filter(
    rows: DataFrame, table: DataFrame, on: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key shares a hash slot with a key of ``table``, and the rest.

    The false positive rate equals the fraction of occupied slots: one in 27 for a table of ten
    million keys, one in three for a hundred million.
    """

    def get_bitmap_position(keys: list[Column]) -> tuple[Column, Column]:
        slot = pmod(xxhash64(*keys), lit(SIEVE_SLOTS)).cast("int")
        return floor(slot / _BITMAP_SLOTS), slot % _BITMAP_SLOTS

    bucket_col, bitmap_col = (
        unique_column_name(rows, f"_sieve_{name}") for name in ("number", "bitmap")
    )
    bucket, bit = get_bitmap_position([col(key) for key in on])
    bitmaps_df = table.groupBy(bucket.alias(bucket_col)).agg(
        bitmap_construct_agg(bit).alias(bitmap_col)
    )
    # Cast to the table's key types, since equal numbers of different types hash differently.
    bucket, bit = get_bitmap_position(
        [on[key].try_cast(table.schema[key].dataType) for key in on]
    )
    byte = substr(col(bitmap_col), shiftright(bit, 3) + 1, lit(1))
    is_set = getbit(conv(F.hex(byte), 16, 10).cast("int"), bit % 8).eqNullSafe(1)
    joined_df = rows.join(broadcast(bitmaps_df), bucket == col(bucket_col), "left")
    return joined_df.where(is_set).drop(bucket_col, bitmap_col), joined_df.where(
        ~is_set
    ).drop(bucket_col, bitmap_col)
