"""Assemble WARC records into captures by joining on their concurrent-to ids.

The records of a capture may appear in any order and in different files, and crawlers differ on
which record references the other. The logic is therefore independent of record location.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from metaferry.operators.skew import hash_prefixed_keys, lookup_join
from metaferry.runtime import materialize


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of ``warc.read_records`` into one nested row per capture.

    Returns ``capture_id``, the ``response`` (or revisit) record, and the arrays ``requests``,
    ``metadata`` and ``others``. A record is grouped with the response it references first, the
    response that references it, or the response of a request it references. Records whose response
    is missing form a capture with a null ``response``, and an unlinked record forms its own
    capture. Records are deduplicated, and a record referenced by several responses is assigned to
    the one with the smallest id.
    """
    records_df = materialize(records)
    record_type = col("record_type")
    first_reference = get("concurrent_to", 0)
    is_response = coalesce(record_type.isin("response", "revisit"), lit(False))
    response_links_df = records_df.where(is_response).select(
        explode("concurrent_to"), "record_id"
    )
    request_links_df = records_df.where(record_type == "request").select(
        "record_id", first_reference
    )
    owners_df = (
        response_links_df.union(request_links_df)
        .toDF("handle", "owner")
        .groupBy(*hash_prefixed_keys("handle"))
        .agg(F.min("owner").alias("owner"))
        .select("handle", "owner")
    )
    join_key = when(is_response, col("record_id")).otherwise(
        coalesce(first_reference, "record_id")
    )
    capture_id = when(is_response, col("handle")).otherwise(coalesce("owner", "handle"))
    record = struct(*records_df.drop("concurrent_to").columns)

    def collect_records(condition):
        return sort_array(collect_set(when(condition, record)))

    is_other = ~is_response & ~coalesce(
        record_type.isin("request", "metadata"), lit(False)
    )
    return (
        lookup_join(records_df.withColumn("handle", join_key), owners_df, "handle")
        .withColumn("capture_id", capture_id)
        .groupBy(*hash_prefixed_keys("capture_id"))
        .agg(
            F.min(when(is_response, record)).alias("response"),
            collect_records(record_type == "request").alias("requests"),
            collect_records(record_type == "metadata").alias("metadata"),
            collect_records(is_other).alias("others"),
        )
        .select("capture_id", "response", "requests", "metadata", "others")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` that a revisit refers to.

    The column is null for other captures, and when that response is missing from the archives.
    """
    captures_df = materialize(captures.drop("original"))
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    originals_df = captures_df.where(~is_revisit).select(
        col("capture_id").alias("_refers_to"),
        struct("response", "metadata").alias("original"),
    )
    revisits_df = captures_df.where(is_revisit).withColumn(
        "_refers_to", col("response.refers_to")
    )
    resolved_df = lookup_join(revisits_df, originals_df, "_refers_to").drop(
        "_refers_to"
    )
    return resolved_df.unionByName(
        captures_df.where(~is_revisit), allowMissingColumns=True
    )


def get_field_value(records: Column, name: str) -> Column:
    """Return a field's first value in an array of records, such as a capture's ``metadata``."""
    matching_fields = F.filter(
        flatten(records["fields"]), lambda field: field["name"] == name
    )
    return get(matching_fields, 0)["value"]
