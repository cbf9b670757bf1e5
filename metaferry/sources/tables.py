"""Explicit schemas for all tables. Schemas are never inferred from files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from metaferry.model import KINDS, Kind

SNAPSHOT_DATE = "created_at"

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a schema from keyword arguments, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema.

    ``required`` columns must be non-null on write. A table with a ``key`` is updated in place
    by that key and stored as a ``VersionedTable``. If ``is_history`` is set, job output is
    unioned with the rows in the input directories instead of shadowing them.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    is_history: bool = False

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the table's columns. A null in a required column fails the job."""
        return df.selectExpr(*(self._checked(field) for field in self.schema))

    def _checked(self, field: StructField) -> str:
        expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
        if field.name in self.required:
            expr = (
                f"coalesce({expr}, raise_error('{self.name}.{field.name} is required'))"
            )
        return f"{expr} AS {field.name}"


ANCESTRY = ArrayType(struct(type=STRING, id=STRING))
BINDINGS = ArrayType(struct(role=STRING, members=ArrayType(STRING)))

SERVICE_RECORDS = Table(
    "service_records",
    struct(parent_full_resource_name=STRING, project_path=STRING, display_name=STRING),
)

HIERARCHY_NODES = Table(
    "hierarchy_nodes",
    struct(node_id=STRING, node_type=STRING, parent_id=STRING, display_name=STRING),
    required=("node_id", "node_type"),
)

SOURCE_CATALOG = Table(
    "source_catalog",
    struct(
        resource_name=STRING,
        search_result_type=INT,
        transferred=BOOLEAN,
        is_publicly_readable=BOOLEAN,
        bindings=BINDINGS,
        description=STRING,
        modify_time=TIMESTAMP,
    ),
    required=("resource_name", "search_result_type"),
    key=("resource_name",),
)

TARGET_CATALOG = Table(
    "target_catalog",
    struct(
        resource_name=STRING,
        transfer_status=STRING,
        bindings=BINDINGS,
        create_time=TIMESTAMP,
    ),
    required=("resource_name",),
)

_PROJECT = struct(
    project_id=STRING,
    project_number=BIGINT,
    source_api_enabled=BOOLEAN,
    target_api_enabled=BOOLEAN,
    ancestry=ANCESTRY,
    created_at=DATE,
)
PROJECT_SNAPSHOTS = Table(
    "project_snapshots", _PROJECT, tuple(_PROJECT.names), is_history=True
)


def _snapshot_table(kind: Kind) -> Table:
    string_cols = (
        "resource_name",
        "project_id",
        "location",
        kind.id_column,
        "managing_system",
    )
    visibility = {"is_publicly_readable": BOOLEAN} if kind.has_visibility else {}
    schema = struct(**dict.fromkeys(string_cols, STRING), **visibility, created_at=DATE)
    return Table(
        f"{kind.slug}_snapshots", schema, (*string_cols, SNAPSHOT_DATE), is_history=True
    )


def _mapping_table(kind: Kind) -> Table:
    schema = struct(source_resource_name=STRING, target_resource_name=STRING)
    key = ("source_resource_name",)
    return Table(
        f"{kind.slug}_mappings", schema, tuple(schema.names), key, is_history=True
    )


SNAPSHOTS = {kind: _snapshot_table(kind) for kind in KINDS}
MAPPINGS = {kind: _mapping_table(kind) for kind in KINDS}

IAM_POLICIES = Table(
    "iam_policies",
    struct(resource_name=STRING, policy_system=STRING, bindings=BINDINGS),
    required=("resource_name", "policy_system", "bindings"),
    key=("resource_name", "policy_system"),
    is_history=True,
)

AUDIT_LOG = Table(
    "audit_log",
    struct(
        insert_id=STRING,
        event_time=TIMESTAMP,
        receive_time=TIMESTAMP,
        project_id=STRING,
        payload=struct(
            service_name=STRING,
            method_name=STRING,
            resource_name=STRING,
            authentication_info=struct(
                principal_subject=STRING, principal_email=STRING
            ),
            authorization_info=ArrayType(
                struct(permission_type=STRING, granted=BOOLEAN)
            ),
            user_agent=STRING,
            status_code=INT,
        ),
    ),
    required=("insert_id", "event_time", "receive_time", "project_id"),
)

EXPORTED_LOG = Table(
    "exported_audit_log",
    StructType([*AUDIT_LOG.schema.fields, StructField("log_date", DATE)]),
)

CALLS = Table(
    "calls",
    struct(
        insert_id=STRING,
        event_time=TIMESTAMP,
        project_id=STRING,
        principal=STRING,
        method_name=STRING,
        resource_type=STRING,
        root=STRING,
        user_agent=STRING,
        status_code=INT,
        is_machine=BOOLEAN,
        is_write=BOOLEAN,
        is_failure=BOOLEAN,
        log_date=DATE,
    ),
)

# Tracks the log files already loaded into CALLS.
CALL_FILES = Table("call_files", struct(log_file=STRING))

TASK_MESSAGES = Table(
    "task_messages",
    struct(task_id=BIGINT, task_type=STRING, enqueued_at=TIMESTAMP, body=STRING),
    required=("task_id", "task_type", "enqueued_at"),
    is_history=True,
)

ALL = (
    SERVICE_RECORDS,
    HIERARCHY_NODES,
    SOURCE_CATALOG,
    TARGET_CATALOG,
    PROJECT_SNAPSHOTS,
    *SNAPSHOTS.values(),
    *MAPPINGS.values(),
    IAM_POLICIES,
    AUDIT_LOG,
    CALLS,
    TASK_MESSAGES,
)
