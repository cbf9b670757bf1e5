"""Filter and classify API audit log entries."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
)

from metaferry.functions.basics import ColumnOrName, as_column, first_match, is_true
from metaferry.model import SOURCE_SERVICE

# Source catalog API methods whose callers are affected by a transfer.
TRACKED_METHODS = (
    "GetEntryGroup",
    "CreateEntryGroup",
    "UpdateEntryGroup",
    "DeleteEntryGroup",
    "GetEntry",
    "CreateEntry",
    "UpdateEntry",
    "DeleteEntry",
    "GetTagTemplate",
    "CreateTagTemplate",
    "UpdateTagTemplate",
    "DeleteTagTemplate",
    "CreateTagTemplateField",
    "UpdateTagTemplateField",
    "RenameTagTemplateField",
    "DeleteTagTemplateField",
    "CreateTag",
    "UpdateTag",
    "DeleteTag",
    "ListTags",
    "ReconcileTags",
    "ListEntryGroups",
    "ListEntries",
    "LookupEntry",
    "SearchEntries",
    "ModifyEntryOverview",
    "ModifyEntryContacts",
    "RenameTagTemplateFieldEnumValue",
    "GetIamPolicy",
    "SetIamPolicy",
)

# Source catalog API methods that are intentionally not tracked.
EXCLUDED_METHODS = (
    "StarEntry",
    "UnstarEntry",
    "TestIamPermission",
    "ListRelationships",
    "TestUpdateTagPermission",
    "ExportMetadata",
    "ImportEntries",
    "SetConfig",
    "RetrieveConfig",
    "RetrieveEffectiveConfig",
)

# Method name suffixes that identify the object type a method operates on.
METHOD_CLASSES = {
    "TAG_TEMPLATE": ("TagTemplate", "TagTemplates", "TagTemplateField"),
    "ENTRY_GROUP": ("EntryGroup", "EntryGroups", "ListEntries"),
    "TAG": ("Tag", "Tags"),
    "ENTRY": ("Entry",),
}

# Status code returned when the source catalog rejects a write to a transferred resource.
READ_ONLY_STATUS = 9

_SERVICE_ACCOUNT_PATTERN = r"^serviceAccount:[^@]+@([^@]+)\.iam\.example\z"


@dataclass(frozen=True)
class AuditFilter:
    """Filter for the audit log entries that count as source catalog usage."""

    service: str = SOURCE_SERVICE
    method_prefix: str = "oldcatalog.v1.Catalog."
    methods: tuple[str, ...] = TRACKED_METHODS
    excluded_methods: tuple[str, ...] = EXCLUDED_METHODS
    excluded_version: str = "oldcatalog.v2"

    def keeps(self, service: ColumnOrName, method: ColumnOrName) -> Column:
        """Build the filter from an equality and an IN list to allow predicate pushdown."""
        qualified = self._qualify(
            [name for name in self.methods if name not in self.excluded_methods]
        )
        tracked_methods = [
            name for name in qualified if self.excluded_version not in name
        ]
        return (as_column(service) == self.service) & as_column(method).isin(
            tracked_methods
        )

    def verdict(self, service: ColumnOrName, method: ColumnOrName) -> Column:
        """Return ``tracked`` for entries that pass the filter, otherwise the exclusion reason."""
        method = as_column(method)
        return first_match(
            {
                "other_service": ~as_column(service).eqNullSafe(self.service),
                "no_method": method.isNull(),
                "v2": method.contains(self.excluded_version),
                "excluded": method.isin(self._qualify(self.excluded_methods)),
                "tracked": method.isin(self._qualify(self.methods)),
            },
            otherwise="unlisted",
        )

    def _qualify(self, methods: Iterable[str]) -> list[str]:
        return [self.method_prefix + name for name in methods]


DEFAULT_FILTER = AuditFilter()


def normalize_principal(subject: ColumnOrName, email: ColumnOrName) -> Column:
    """Return the caller in IAM policy member format, or null if the entry has no caller."""
    return coalesce(subject, concat(lit("user:"), email))


def classify_method(method_col: str) -> Column:
    """Return the object type that the method in ``method_col`` acts on, or ``''`` if unknown."""
    cases = " ".join(
        f"WHEN endswith({method_col}, '{suffix}') THEN '{label}'"
        for label, suffixes in METHOD_CLASSES.items()
        for suffix in suffixes
    )
    return expr(f"CASE {cases} ELSE '' END")


def is_write(permission_types: ColumnOrName) -> Column:
    """Return whether a call required any write permission."""
    types = as_column(permission_types)
    return is_true(
        array_contains(types, "DATA_WRITE") | array_contains(types, "ADMIN_WRITE")
    )


def is_failure(status_code: ColumnOrName) -> Column:
    """Return whether a call failed. A status code of 0 or null means success."""
    return is_true(as_column(status_code) != 0)


def extract_service_account_project(principal: ColumnOrName) -> Column:
    """Extract the project that owns a service account; null for any other principal."""
    return nullif(regexp_extract(principal, _SERVICE_ACCOUNT_PATTERN, 1), lit(""))
