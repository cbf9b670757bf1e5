"""Parse and build resource names of the form ``projects/P/locations/L/<collection>/I``.

A name is valid if it *starts* with those six non-empty segments, called its root. Trailing
segments, such as an entry inside a group, are ignored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

from metaferry.functions.basics import ColumnOrName, as_column, first_match, is_true
from metaferry.model import ENTRY_GROUP, GLOBAL_LOCATION, SOURCE, TAG_TEMPLATE, TARGET

SEGMENT_COLUMNS = ["project_id", "location", "resource_id"]

_COLLECTIONS = {
    ENTRY_GROUP.name: "entryGroups",
    TAG_TEMPLATE.name: "tagTemplates|aspectTypes",
}
_ROOT_PATTERN_TEMPLATE = "^projects/[^/]++/locations/[^/]++/(?:{})/[^/]"
_ANY_ROOT_PATTERN = _ROOT_PATTERN_TEMPLATE.format("|".join(_COLLECTIONS.values()))


def parse_kind(name: ColumnOrName) -> Column:
    """Parse the resource kind from a name; null if the name is invalid."""
    name = as_column(name)
    return first_match(
        {
            kind: name.rlike(_ROOT_PATTERN_TEMPLATE.format(collections))
            for kind, collections in _COLLECTIONS.items()
        }
    )


def matches_kind(name: ColumnOrName, kind: ColumnOrName = "kind") -> Column:
    """Return whether the name is valid and its collection matches the resource kind."""
    name = as_column(name)
    is_group, is_template = (
        name.rlike(_ROOT_PATTERN_TEMPLATE.format(collections))
        for collections in _COLLECTIONS.values()
    )
    return is_true(
        when(as_column(kind) == ENTRY_GROUP.name, is_group).otherwise(is_template)
    )


def extract_root_name(name: ColumnOrName) -> Column:
    """Extract the root resource name, dropping trailing segments; null if the name is invalid."""
    return when(
        as_column(name).rlike(_ANY_ROOT_PATTERN), extract_leading_segments(name)
    )


def extract_leading_segments(name: ColumnOrName) -> Column:
    """Extract the first six segments of a name without checking that they form a valid root."""
    return substring_index(name, "/", 6)


def parse_segments(name: ColumnOrName) -> dict[str, Column]:
    """Parse the project, location and id from an already validated name, keyed by column name."""
    name = as_column(name)
    return {
        column: substring_index(substring_index(name, "/", position), "/", -1)
        for column, position in zip(SEGMENT_COLUMNS, (2, 4, 6))
    }


def _build_resource_name(
    project: ColumnOrName,
    location: ColumnOrName,
    collection: Column,
    resource_id: ColumnOrName,
) -> Column:
    return concat(
        lit("projects/"), project, lit("/locations/"), location, collection, resource_id
    )


def build_source_name(
    kind: ColumnOrName = "kind",
    project_id: ColumnOrName = "project_id",
    location: ColumnOrName = "location",
    resource_id: ColumnOrName = "resource_id",
) -> Column:
    """Build a resource's name in the source catalog."""
    is_group = as_column(kind) == ENTRY_GROUP.name
    collection = when(is_group, "/entryGroups/").otherwise("/tagTemplates/")
    return _build_resource_name(project_id, location, collection, resource_id)


def build_target_name(
    kind: ColumnOrName = "kind",
    project_id: ColumnOrName = "project_id",
    location: ColumnOrName = "location",
    resource_id: ColumnOrName = "resource_id",
) -> Column:
    """Build a resource's preferred name in the target catalog.

    Entry groups keep their name. Tag templates become aspect types, which are always global.
    """
    is_group = as_column(kind) == ENTRY_GROUP.name
    target_location = when(is_group, as_column(location)).otherwise(GLOBAL_LOCATION)
    collection = when(is_group, "/entryGroups/").otherwise("/aspectTypes/")
    return _build_resource_name(project_id, target_location, collection, resource_id)


def build_fallback_name(
    preferred_name: ColumnOrName, location: ColumnOrName = "location"
) -> Column:
    """Build the name that the target catalog assigns when the preferred name is already in use."""
    return concat(preferred_name, lit("_"), location)


def managing_system(transferred: ColumnOrName) -> Column:
    """Return the system that manages a resource. A null flag means not transferred."""
    return when(as_column(transferred), TARGET).otherwise(SOURCE)


def get_name_for_system(
    system: ColumnOrName = "managing_system",
    source_name: ColumnOrName = "resource_name",
    target_name: ColumnOrName = "target_resource_name",
) -> Column:
    """Return the source or target name depending on the system; null for an unknown system."""
    system = as_column(system)
    return when(system == SOURCE, as_column(source_name)).when(
        system == TARGET, as_column(target_name)
    )
