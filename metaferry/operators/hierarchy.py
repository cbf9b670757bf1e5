"""Traverse a parent-child hierarchy of any depth, handling missing parents and cycles."""

from functools import reduce
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from metaferry.operators.quality import REJECT_REASON
from metaferry.operators.skew import lookup_join
from metaferry.runtime import materialize, union_all

NODE_TYPES = ("project", "folder", "organization")

# Terminal states of a walk. Its ``ending`` is null while it is still active.
ROOT = "root"
MISSING_PARENT = "missing_parent"
LOOP = "loop"
UNKNOWN_TYPE = "unknown_type"

# Each pass appends this many walks from the previous pass, so their length grows fourfold.
_JOINS_PER_PASS = 3

_IS_UNKNOWN = f"node -> node.type NOT IN {NODE_TYPES}"


def walk_up(nodes: DataFrame) -> DataFrame:
    """Return each node's ancestor path as ``node_id``, ``path``, ``ending`` and ``next_id``.

    ``path`` lists the distinct ``(id, type)`` nodes visited, starting with the node itself.
    ``next_id`` is the last node's parent: null at a root, absent from the table for a missing
    parent, and already on the path in a cycle.

    Walks are self-joined (pointer jumping), so the number of passes is logarithmic in the depth.
    Only nodes with children are iterated over. The far more numerous leaves are attached to
    their parent's completed walk in one final join.
    """
    initial_df = nodes.selectExpr(
        "node_id",
        "array(struct(node_id AS id, node_type AS type)) AS path",
        f"if(parent_id IS NULL, '{ROOT}', NULL) AS ending",
        "parent_id AS next_id",
    )
    parent_ids_df = nodes.selectExpr("parent_id AS node_id").distinct()
    active_df = materialize(initial_df.join(parent_ids_df, "node_id", "left_semi"))
    completed_dfs: list[DataFrame] = []
    while True:
        known = union_all([active_df, *completed_dfs])
        for _ in range(_JOINS_PER_PASS):
            active_df = _extend_walks(active_df, known)
        walks = materialize(_truncate_cycles(active_df))
        completed_dfs.append(walks.where("ending IS NOT NULL"))
        active_df = walks.where("ending IS NULL")
        if active_df.isEmpty():
            return _truncate_cycles(_extend_walks(initial_df, union_all(completed_dfs)))


def _extend_walks(walks: DataFrame, known: DataFrame) -> DataFrame:
    """Extend each active walk with the known walk of its next node."""
    # Completed walks join on their own id and ignore the match; null keys would cause skew.
    keyed_df = walks.selectExpr("*", "if(ending IS NULL, next_id, node_id) AS via")
    lookup_df = known.selectExpr(
        "node_id AS via", "struct(path, ending, next_id) AS onward"
    )
    return lookup_join(keyed_df, lookup_df, "via").selectExpr(
        "node_id",
        "if(ending IS NULL AND onward IS NOT NULL, concat(path, onward.path), path) AS path",
        f"coalesce(ending, if(onward IS NULL, '{MISSING_PARENT}', onward.ending)) AS ending",
        "if(ending IS NULL AND onward IS NOT NULL, onward.next_id, next_id) AS next_id",
    )


def _truncate_cycles(walks: DataFrame) -> DataFrame:
    """Terminate walks that would revisit a node, truncating them at the first repeated node."""
    flagged_df = walks.selectExpr(
        "*",
        "if(array_contains(path.id, next_id), size(array_distinct(path.id)), NULL) AS cut",
    )
    return flagged_df.selectExpr(
        "node_id",
        "if(cut IS NULL, path, slice(path, 1, cut)) AS path",
        f"if(cut IS NULL, ending, '{LOOP}') AS ending",
        "coalesce(get(path, cut).id, next_id) AS next_id",
    )


def closure(nodes: DataFrame) -> DataFrame:
    """Build the transitive closure: one row per node and ancestor, with their distance."""
    ancestors_df = walk_up(nodes).selectExpr(
        "node_id",
        "path[0].type AS node_type",
        "posexplode(path) AS (distance, ancestor)",
    )
    return ancestors_df.where("distance > 0").selectExpr(
        "node_id",
        "ancestor.id AS ancestor_id",
        "node_type",
        "ancestor.type AS ancestor_type",
        "distance",
    )


def faults(nodes: DataFrame) -> DataFrame:
    """Return the nodes whose ancestry can't be resolved, with the first fault on each path.

    ``culprit_id`` is the node of unknown type, the missing parent, or the minimum id in the cycle.

    Uses pointer jumping like ``walk_up``, but without storing paths. Each walk tracks only its
    ``ending``, its current or final node (``at``), and the minimum id visited (``least``).
    """
    initial_df = nodes.selectExpr(
        "node_id",
        "node_type",
        f"""CASE
            WHEN node_type NOT IN {NODE_TYPES} THEN '{UNKNOWN_TYPE}'
            WHEN parent_id IS NULL THEN '{ROOT}'
        END AS ending""",
        f"if(node_type IN {NODE_TYPES}, parent_id, node_id) AS at",
        "node_id AS least",
    )
    parent_ids_df = nodes.selectExpr("parent_id AS node_id").distinct()
    walks = materialize(initial_df.join(parent_ids_df, "node_id", "left_semi"))
    # Any walk still active after more steps than there were active walks must be in a cycle.
    walk_length, max_length = 1, inf
    while walk_length < max_length and (
        active_count := walks.where("ending IS NULL").count()
    ):
        max_length = min(max_length, walk_length + active_count)
        walks = materialize(reduce(_jump_pointers, [walks] * _JOINS_PER_PASS, walks))
        walk_length *= _JOINS_PER_PASS + 1
    # The first jump moves each active walk onto its cycle; the second traverses the full cycle.
    on_cycle_df = _jump_pointers(initial_df, walks).withColumn("least", col("at"))
    return (
        _jump_pointers(on_cycle_df, walks)
        .where(f"ending IS DISTINCT FROM '{ROOT}'")
        .selectExpr(
            "node_id",
            "node_type",
            f"coalesce(ending, '{LOOP}') AS fault",
            "if(ending IS NULL, least, at) AS culprit_id",
        )
    )


def _jump_pointers(walks: DataFrame, known: DataFrame) -> DataFrame:
    """Advance each active walk in ``faults`` using the known walk of its current node."""
    keyed_df = walks.selectExpr("*", "if(ending IS NULL, at, node_id) AS via")
    lookup_df = known.selectExpr(
        "node_id AS via", "struct(ending, at, least) AS onward"
    )
    return lookup_join(keyed_df, lookup_df, "via").selectExpr(
        "node_id",
        "node_type",
        f"coalesce(ending, if(onward IS NULL, '{MISSING_PARENT}', onward.ending)) AS ending",
        "if(ending IS NULL AND onward IS NOT NULL, onward.at, at) AS at",
        "least(least, onward.least) AS least",
    )


def placements(nodes: DataFrame) -> DataFrame:
    """Return each node's ``ancestry`` by ``project_id``, with a reject reason if unresolved."""
    ancestors_sql = "slice(path, 2, size(path))"
    reject_reason_sql = f"if(exists({ancestors_sql}, {_IS_UNKNOWN}), '{UNKNOWN_TYPE}', nullif(ending, '{ROOT}'))"
    return walk_up(nodes).selectExpr(
        "node_id AS project_id",
        f"""transform(
            filter({ancestors_sql}, node -> node.type IN ('folder', 'organization')),
            node -> struct(if(node.type = 'folder', 'FOLDER', 'ORGANIZATION') AS type, node.id)
        ) AS ancestry""",
        f"{reject_reason_sql} AS {REJECT_REASON}",
    )


def with_ancestry(projects: DataFrame, ancestry_df: DataFrame) -> DataFrame:
    """Add the ancestor folders and organizations of each ``project_id``, nearest first.

    ``ancestry_df`` is the output of ``placements``. A project is rejected if its node is missing,
    or if its ancestor path has a missing parent, a cycle or a node of unknown type.
    """
    reject_reason = expr(f"if(ancestry IS NULL, 'missing_node', {REJECT_REASON})")
    return lookup_join(projects, ancestry_df, "project_id").withColumn(
        REJECT_REASON, reject_reason
    )
