"""Column expressions for project ancestry: an array of ``(type, id)`` structs, nearest first."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    concat,
    concat_ws,
    get,
    lit,
    transform,
    when,
)

from metaferry.functions.basics import ColumnOrName


def format_ancestry(ancestry: ColumnOrName = "ancestry") -> Column:
    """Format ancestors as ``TYPE:id`` joined by ``/``, skipping any with a null type or id."""
    labels = transform(
        ancestry, lambda node: concat(node["type"], lit(":"), node["id"])
    )
    return concat_ws("/", labels)


def get_organization_id(ancestry: ColumnOrName = "ancestry") -> Column:
    """Return the id of the nearest organization ancestor, or null if there is none."""
    ids = transform(
        ancestry, lambda node: when(node["type"] == "ORGANIZATION", node["id"])
    )
    return get(array_compact(ids), 0)
