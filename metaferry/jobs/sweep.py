"""Remove orphans left by the clean-up consumer, whose deletes don't cascade to child rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from metaferry.functions import names
from metaferry.operators.skew import lookup_join
from metaferry.sources.tables import BOOLEAN, INT, SOURCE_CATALOG, STRING, Table, struct
from metaferry.sources.workspace import Workspace
from metaferry.streaming.consumers import consume_clean_up_tasks

ORPHANED_CONTENTS = Table(
    "orphaned_contents",
    struct(
        resource_name=STRING,
        search_result_type=INT,
        parent_name=STRING,
        removed=BOOLEAN,
    ),
    key=("resource_name",),
)


def sweep_orphaned_contents(workspace: Workspace) -> DataFrame:
    """Consume the clean-up tasks, then remove the child rows of the resources they deleted.

    Returns every row whose parent resource is missing. Orphans whose parent was not deleted by a
    task are only reported, since their removal was never requested. Orphans are recorded before
    the catalog is updated and stay recorded after removal, so a restart gives the same result as
    an uninterrupted run.
    """
    deleted_df = (
        consume_clean_up_tasks(workspace).where("processed > 0").select("resource_name")
    )
    catalog_store = workspace.versioned(SOURCE_CATALOG)
    orphan_store = workspace.versioned(ORPHANED_CONTENTS)
    catalog_df = catalog_store.read()
    already_removed_df = orphan_store.read().where("removed")
    orphans_df = orphan_store.replace(
        find_orphans(catalog_df, deleted_df).union(already_removed_df).distinct()
    )
    to_remove_df = lookup_join(
        orphans_df.where("removed"),
        _select_parent_names(catalog_df),
        "parent_name",
        "left_anti",
    )
    catalog_store.replace(
        lookup_join(
            catalog_df,
            to_remove_df.select("resource_name"),
            "resource_name",
            "left_anti",
        )
    )
    return orphans_df


def find_orphans(catalog_df: DataFrame, deleted_df: DataFrame) -> DataFrame:
    """Return rows with a missing parent, flagged ``removed`` if the parent is in ``deleted_df``."""
    children_df = catalog_df.select(
        "resource_name",
        "search_result_type",
        names.extract_root_name("resource_name").alias("parent_name"),
    ).where("parent_name != resource_name")
    orphans_df = lookup_join(
        children_df, _select_parent_names(catalog_df), "parent_name", "left_anti"
    )
    deleted_parents_df = (
        _select_parent_names(deleted_df).distinct().withColumn("removed", lit(True))
    )
    return lookup_join(orphans_df, deleted_parents_df, "parent_name").fillna(
        {"removed": False}
    )


def _select_parent_names(df: DataFrame) -> DataFrame:
    return df.selectExpr("resource_name AS parent_name")
