"""Domain model for a migration: source and target systems, resource kinds, and scopes."""

import re
from dataclasses import dataclass

SOURCE = "SOURCE"
TARGET = "TARGET"
SYSTEMS = (SOURCE, TARGET)

SOURCE_SERVICE = "oldcatalog.api.example"
TARGET_SERVICE = "newcatalog.api.example"

GLOBAL_LOCATION = "global"

# Composite key that identifies a resource in a DataFrame containing both kinds.
RESOURCE_KEY = ["kind", "resource_name"]


@dataclass(frozen=True)
class Kind:
    """A kind of catalog resource and its identifiers in tables, messages and searches."""

    name: str
    slug: str
    message_type: str
    search_result_type: int
    has_visibility: bool

    @property
    def id_column(self) -> str:
        """The name of the resource id column in this kind's snapshot table."""
        return f"{self.slug}_id"


ENTRY_GROUP = Kind("ENTRY_GROUP", "entry_group", "EntryGroup", 3, has_visibility=False)
TAG_TEMPLATE = Kind(
    "TAG_TEMPLATE", "tag_template", "TagTemplate", 2, has_visibility=True
)
KINDS = (ENTRY_GROUP, TAG_TEMPLATE)

_SCOPE_TEXT = re.compile(r"(organization|folder|project)s/([0-9]+)")


@dataclass(frozen=True)
class Scope:
    """The organization, folder or project that a job is limited to."""

    type: str
    number: str

    @classmethod
    def parse(cls, text: str) -> "Scope":
        """Parse ``organizations/N``, ``folders/N`` or ``projects/N``, or raise ValueError."""
        match = _SCOPE_TEXT.fullmatch(text)
        if match is None:
            raise ValueError(
                f"scope must be organizations/N, folders/N or projects/N, not {text!r}"
            )
        return cls(match[1].upper(), match[2])

    @property
    def slug(self) -> str:
        """The scope formatted for use in a directory name."""
        return f"{self.type.lower()}-{self.number}"
