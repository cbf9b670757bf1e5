"""Define the schemas of JSON task messages, and build and validate message bodies.

Parsing is strict. Every field is parsed as a VARIANT, which preserves its JSON type, so a
number is never coerced to a string or a string to a boolean.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, lit

from metaferry.model import KINDS, SYSTEMS, TAG_TEMPLATE

PROJECTS = "projects"
RESOURCES = "resources"
NAMES = "names"
POLICIES = "policies"
PUBLISH = "publish"
TRANSFER = "transfer"
CLEAN_UP = "clean_up"

VALID = "valid"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class FieldType:
    """A field's allowed JSON types, target SQL type and optional validation regex."""

    json_types: tuple[str, ...]
    sql_type: str
    pattern: str | None = None


TEXT = FieldType(("STRING",), "STRING")
FLAG = FieldType(("BOOLEAN",), "BOOLEAN")
NUMBER = FieldType(("BIGINT", "STRING"), "BIGINT", r"^[0-9]{1,18}\z")
DATE = FieldType(("STRING",), "DATE", r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


@dataclass(frozen=True)
class Field:
    """A message body field, either top-level or nested in the ``resource`` object.

    ``required`` is a SQL condition on the other fields. ``rename`` overrides the output column
    name, and ``default`` is the SQL value used when the field is missing.
    """

    name: str
    type: FieldType = TEXT
    choices: tuple[str, ...] = ()
    required: str = "true"
    default: str = "NULL"
    in_resource: bool = False
    rename: str | None = None

    @property
    def column(self) -> str:
        """The field's output column name."""
        return self.rename or self.name


def _resource_fields(in_resource: bool) -> tuple[Field, ...]:
    return (
        Field("project_id", in_resource=in_resource),
        Field("location", in_resource=in_resource),
        Field("resource_name", in_resource=in_resource, rename="resource_id"),
    )


_CREATED_AT = Field("created_at", DATE)
_SINGLE_RESOURCE_FIELDS = (
    Field("resource_type", choices=tuple(kind.message_type for kind in KINDS)),
    *_resource_fields(in_resource=True),
)

BODY_SCHEMAS: dict[str, tuple[Field, ...]] = {
    PROJECTS: (
        Field("project_id"),
        Field("project_number", NUMBER),
        Field("source_api_enabled", FLAG, required="false", default="false"),
        Field("target_api_enabled", FLAG, required="false", default="false"),
        _CREATED_AT,
    ),
    RESOURCES: (
        Field("scope"),
        Field("resource_type", choices=tuple(kind.slug for kind in KINDS)),
        Field("next_page_token", required="false"),
        Field("is_transferred", FLAG, required="false", default="false"),
        Field("is_public", FLAG, required=f"resource_type = '{TAG_TEMPLATE.slug}'"),
        _CREATED_AT,
    ),
    NAMES: _SINGLE_RESOURCE_FIELDS,
    POLICIES: (
        *_SINGLE_RESOURCE_FIELDS,
        Field("system", choices=SYSTEMS, in_resource=True, rename="policy_system"),
        _CREATED_AT,
    ),
    PUBLISH: _resource_fields(in_resource=False),
    TRANSFER: _SINGLE_RESOURCE_FIELDS,
    CLEAN_UP: _SINGLE_RESOURCE_FIELDS,
}


def to_message_bodies(
    items: DataFrame, task_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Project the typed columns of work items onto the body schema for ``task_type``."""
    fields = BODY_SCHEMAS[task_type]
    body_exprs = [
        f"{field.column} AS {field.name}" for field in fields if not field.in_resource
    ]
    resource_exprs = [
        f"{field.column} AS {field.name}" for field in fields if field.in_resource
    ]
    if resource_exprs:
        body_exprs.append(f"struct({', '.join(resource_exprs)}) AS resource")
    return items.selectExpr(*body_exprs, *keep)


def validate_messages(
    messages: DataFrame, task_types: Sequence[str] = tuple(BODY_SCHEMAS)
) -> DataFrame:
    """Add a ``verdict`` and the typed columns of ``task_types`` to each message.

    The verdict is the first of ``unknown_type``, ``bad_json``, ``missing_field``, ``bad_value``
    and ``valid`` that applies. Malformed bodies never fail the job. Supports both batch and
    streaming DataFrames.
    """
    field_conditions = _build_field_conditions(task_types)
    fields = {field.column: field for field in field_conditions}
    # Each column starts as a raw VARIANT and is then cast to its SQL type (null if malformed).
    # A separate column tracks its JSON type, which is null if the field is missing.
    raw = _parse_body(messages, field_conditions).selectExpr(
        *messages.columns,
        "doc IS NOT NULL AS is_object",
        "doc.resource IS NOT NULL AND nested IS NULL AS resource_is_no_object",
        *(
            f"{_raw_value_sql(column, field_conditions)} AS {column}"
            for column in fields
        ),
    )
    with_json_types = raw.selectExpr(
        "*", *(f"{_json_type_sql(c)} AS {c}_json_type" for c in fields)
    )
    typed = with_json_types.selectExpr(
        f"* EXCEPT ({', '.join(fields)})",
        *(f"{_typed_value_sql(field)} AS {column}" for column, field in fields.items()),
    )
    verdict_expr = f"""CASE
        WHEN NOT {_is_in_sql("task_type", task_types)} THEN 'unknown_type'
        WHEN NOT is_object THEN 'bad_json'
        WHEN {_any_field_error_sql(field_conditions, _is_missing_sql)} THEN 'missing_field'
        WHEN {_any_field_error_sql(field_conditions, _is_invalid_sql)} THEN 'bad_value'
        ELSE '{VALID}'
    END AS verdict"""
    value_exprs = [
        f"coalesce({name}, {field.default}) AS {name}" for name, field in fields.items()
    ]
    # The generator blocks predicate pushdown, which could otherwise reparse the body per field.
    result_expr = (
        f"inline_outer(array(struct({', '.join([verdict_expr, *value_exprs])})))"
    )
    return typed.selectExpr(*messages.columns, result_expr)


def valid_tasks(validated: DataFrame) -> DataFrame:
    """Return the valid messages with their typed columns."""
    return validated.where(col("verdict") == VALID).drop("verdict")


def invalid_tasks(validated: DataFrame) -> DataFrame:
    """Return the rejected messages with their original columns and verdict."""
    rejected = validated.where(col("verdict") != VALID)
    return rejected.select("task_id", "task_type", "enqueued_at", "body", "verdict")


def with_kind(tasks: DataFrame) -> DataFrame:
    """Add the resource ``kind`` to each valid task."""
    if "resource_type" not in tasks.columns:
        return tasks.withColumn("kind", lit(TAG_TEMPLATE.name))
    when_clauses = " ".join(
        f"WHEN resource_type IN ('{kind.slug}', '{kind.message_type}') THEN '{kind.name}'"
        for kind in KINDS
    )
    kind = f"CASE WHEN task_type = '{PUBLISH}' THEN '{TAG_TEMPLATE.name}' {when_clauses} END"
    return tasks.withColumn("kind", expr(kind))


def _build_field_conditions(task_types: Sequence[str]) -> dict[Field, str]:
    """Map each field to a SQL condition matching the task types that declare it."""
    return {
        field: _is_in_sql(
            "task_type", [other for other in task_types if field in BODY_SCHEMAS[other]]
        )
        for task_type in task_types
        for field in BODY_SCHEMAS[task_type]
    }


def _parse_body(messages: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Parse top-level fields into ``doc``, which is null unless the body is a single JSON object.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the body is
    wrapped in an array with a sentinel and accepted only if that sentinel is the second element.

    Also parses the declared ``resource`` fields into ``nested``, which is null unless
    ``resource`` is an object. Undeclared fields are ignored at both levels and never validated.
    """
    top_level_fields = {field.name for field in fields if not field.in_resource}
    nested_fields = {field.name for field in fields if field.in_resource}
    body_schema = f"{_variant_schema(top_level_fields)}, resource STRING"
    nested = lit(None)
    if nested_fields:
        nested = from_json(
            "body", f"resource STRUCT<{_variant_schema(nested_fields)}>", _STRICT_JSON
        ).resource
    wrapped_body = expr("""concat('[', body, ',{"_seal":"', seal, '"}]')""")
    parsed = from_json(
        wrapped_body, f"ARRAY<STRUCT<{body_schema}, _seal STRING>>", _STRICT_JSON
    )
    return (
        messages.withColumn("seal", expr("string(xxhash64(body))"))
        .withColumns({"parsed": parsed, "nested": nested})
        .selectExpr(
            *messages.columns,
            "nested",
            "if(get(parsed, 1)._seal = seal, parsed[0], NULL) AS doc",
        )
    )


def _variant_schema(field_names: Iterable[str]) -> str:
    return ", ".join(f"{name} VARIANT" for name in sorted(field_names))


def _raw_value_sql(column: str, field_conditions: Mapping[Field, str]) -> str:
    """Build SQL that reads a column's VARIANT from the field path for the row's task type."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {'nested' if field.in_resource else 'doc'}.{field.name}"
        for field, condition in field_conditions.items()
        if field.column == column
    )
    return f"CASE {when_clauses} END"


def _json_type_sql(variant: str) -> str:
    return f"CASE WHEN NOT is_variant_null({variant}) THEN schema_of_variant({variant}) END"


def _typed_value_sql(field: Field) -> str:
    value = field.column
    if field.type.pattern:
        value = f"regexp_extract(string({value}), r'{field.type.pattern}', 0)"
    has_allowed_type = _is_in_sql(f"{field.column}_json_type", field.type.json_types)
    return f"CASE WHEN {has_allowed_type} THEN try_cast({value} AS {field.type.sql_type}) END"


def _any_field_error_sql(
    field_conditions: Mapping[Field, str], error_sql: Callable[[Field], str]
) -> str:
    return " OR ".join(
        f"{condition} AND ({error_sql(field)})"
        for field, condition in field_conditions.items()
    )


def _is_missing_sql(field: Field) -> str:
    is_missing = f"{field.required} AND {field.column}_json_type IS NULL"
    return (
        f"{is_missing} AND NOT resource_is_no_object"
        if field.in_resource
        else is_missing
    )


def _is_invalid_sql(field: Field) -> str:
    is_valid = f"{field.column} IS NOT NULL"
    if field.choices:
        is_valid += f" AND {_is_in_sql(field.column, field.choices)}"
    is_malformed = f"{field.column}_json_type IS NOT NULL AND NOT ({is_valid})"
    return (
        f"{is_malformed} OR resource_is_no_object"
        if field.in_resource
        else is_malformed
    )


def _is_in_sql(column: str, values: Sequence[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"
