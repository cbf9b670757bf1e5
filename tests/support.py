"""Test data builders and result comparison helpers. All names and addresses are fictitious."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metaferry import ENTRY_GROUP, TAG_TEMPLATE, Inputs, Workspace
from metaferry.queries.presets import FOLDER, ORGANIZATION
from metaferry.sources import tables

TODAY = date(2025, 3, 31)
YESTERDAY = date(2025, 3, 30)
NOON = datetime(2025, 3, 28, 12, tzinfo=timezone.utc)

GROUPS = tables.SNAPSHOTS[ENTRY_GROUP]
TEMPLATES = tables.SNAPSHOTS[TAG_TEMPLATE]
GROUP_MAPPINGS = tables.MAPPINGS[ENTRY_GROUP]
TEMPLATE_MAPPINGS = tables.MAPPINGS[TAG_TEMPLATE]

# Ancestors that put a project in scope for the preset queries.
ORGANIZATION_ANCESTOR = ("ORGANIZATION", ORGANIZATION.split("/")[1])
FOLDER_ANCESTOR = ("FOLDER", FOLDER.split("/")[1])

_id_counter = count(1)


def to_arrow(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Tuples may omit trailing columns."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows, schema: str | StructType) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def append_parquet_file(data_dir: Path, table: tables.Table, rows) -> None:
    """Append one Parquet file to a table, simulating an export or an incoming batch."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores names with a leading underscore, so a stream never reads a partial file.
    pq.write_table(to_arrow(rows, table.schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{next(_id_counter):06d}.parquet"
    )


class LakeFixture:
    """A workspace whose input tables are populated by the test."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.input = root / "input"
        self.output = root / "output"
        self.input.mkdir(parents=True)
        self.workspace = Workspace(spark, str(self.input), str(self.output))

    def add(self, table: tables.Table, *rows) -> None:
        append_parquet_file(self.input, table, rows)

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.workspace, TODAY)

    def answer(self, query) -> Counter:
        """Run a preset query and return its rows. Missing input tables are created empty."""
        for table in tables.ALL:
            if not (self.input / f"{table.name}.parquet").exists():
                self.add(table)
        return collect_rows(query(self.spark, str(self.input)))

    def stored(self, name: str, *columns: str) -> Counter:
        """Read columns of an output table with DuckDB, independently of metaferry."""
        source = f"read_parquet('{self.output / name}/**/*.parquet', hive_partitioning = true)"
        with duckdb.connect() as conn:
            return Counter(
                conn.sql(f"SELECT {', '.join(columns)} FROM {source}").fetchall()
            )

    def messages(self, subdir: str) -> list[dict]:
        files = sorted((self.output / "messages" / subdir).rglob("*.json"))
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]


def group_name(resource_id: str, project: str = "p1", location: str = "us") -> str:
    return f"projects/{project}/locations/{location}/entryGroups/{resource_id}"


def template_name(resource_id: str, project: str = "p1", location: str = "us") -> str:
    return f"projects/{project}/locations/{location}/tagTemplates/{resource_id}"


def aspect_name(resource_id: str, project: str = "p1") -> str:
    return f"projects/{project}/locations/global/aspectTypes/{resource_id}"


def group_row(resource_id, system="SOURCE", day=YESTERDAY, project="p1", location="us"):
    return (
        group_name(resource_id, project, location),
        project,
        location,
        resource_id,
        system,
        day,
    )


def template_row(
    resource_id,
    system="SOURCE",
    public=True,
    day=YESTERDAY,
    project="p1",
    location="us",
):
    name = template_name(resource_id, project, location)
    return name, project, location, resource_id, system, public, day


def project_row(
    project="p1", project_number=1, ancestry=(("ORGANIZATION", "1"),), day=YESTERDAY
):
    return project, project_number, True, True, list(ancestry), day


def bindings(**members_by_role) -> list[dict]:
    return [
        {"role": role, "members": members} for role, members in members_by_role.items()
    ]


def audit_log_row(
    method="GetEntry",
    principal="user:ann",
    resource=None,
    at=NOON,
    permissions=("DATA_READ",),
    project="p1",
    status=None,
    insert_id=None,
    delay=timedelta(seconds=1),
) -> dict:
    """Build an audit log row for the legacy catalog."""
    return {
        "insert_id": insert_id or f"entry-{next(_id_counter)}",
        "event_time": at,
        "receive_time": at + delay,
        "project_id": project,
        "payload": {
            "service_name": "oldcatalog.api.example",
            "method_name": f"oldcatalog.v1.Catalog.{method}",
            "resource_name": resource,
            "authentication_info": {"principal_subject": principal},
            "authorization_info": [{"permission_type": name} for name in permissions],
            "status_code": status,
        },
    }


def task_row(task_id: int, task_type: str, body, minute: int = 0) -> tuple:
    serialized_body = json.dumps(body) if isinstance(body, dict) else body
    return task_id, task_type, NOON + timedelta(minutes=minute), serialized_body


def task_body(
    resource_id: str, resource_type: str | None = "EntryGroup", **extra_fields
) -> dict:
    """Build a single-resource task body, or a publish task body if ``resource_type`` is None."""
    resource = {
        "project_id": "p1",
        "location": "us",
        "resource_name": resource_id,
        **extra_fields,
    }
    return (
        {"resource_type": resource_type, "resource": resource}
        if resource_type
        else resource
    )


def table_to_tuples(table: pa.Table) -> list[tuple]:
    """Return an Arrow table's rows, with timestamps in UTC and lists and structs as tuples."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
                timezone.utc
            )
        if isinstance(value, (list, dict)):
            return tuple(
                map(normalize, value.values() if isinstance(value, dict) else value)
            )
        return value

    return [normalize(row) for row in table.to_pylist()]


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame, or only the given columns, as a multiset of tuples."""
    return Counter(table_to_tuples((df.select(*columns) if columns else df).toArrow()))


def expected_rows(*expected) -> Counter:
    """Build a multiset of expected rows, treating non-tuple values as single-column rows."""
    return Counter(row if isinstance(row, tuple) else (row,) for row in expected)


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    conn = duckdb.connect()
    for table in tables.ALL:
        path = data_dir / f"{table.name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
            )
    return conn


def assert_matches_sql(result_df: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert equality with a non-empty DuckDB result, up to row order and float tolerance."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql).arrow().read_all()
    assert expected.num_rows, "two empty results prove nothing"
    assert result_df.columns == expected.column_names

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual_sorted = sorted(table_to_tuples(result_df.toArrow()), key=non_float_key)
    expected_sorted = sorted(table_to_tuples(expected), key=non_float_key)
    assert list(map(non_float_key, actual_sorted)) == list(
        map(non_float_key, expected_sorted)
    )
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        for a, b in zip(actual_row, expected_row):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (
                actual_row,
                expected_row,
            )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_in(owner, name: str, when=lambda *args, **kwargs: True, after: bool = False):
    """Inject a crash before or after ``owner.name`` runs and assert that the block raises it."""
    original = getattr(owner, name)

    def inject_crash(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("killed by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_crash)
        with pytest.raises(Exception, match="killed by the test"):
            yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
